"""A sparse suffix array that indexes only suffixes starting at minimisers, each with a bounded context.

A *window* is an n-gram of ``window_size`` words, and a *seed* is a shorter n-gram. A window's minimiser is its seed
with the smallest hash (Roberts et al., 2004). It depends only on the window's words, so identical windows have the
same minimiser at the same offset, and comparing just the minimisers finds every duplicate window.
"""

from dataclasses import dataclass

import numpy as np

from tablewright.llm.arrays import segment_ids, concat_ranges, run_start_mask
from tablewright.llm.words import Words, hash_phrases


@dataclass(frozen=True)
class Minimisers:
    """Minimisers for a batch of texts. The windows sharing one extend ``left`` words before it and ``right`` after."""

    word_hashes: np.ndarray
    texts: np.ndarray
    words: np.ndarray
    seeds: np.ndarray
    left: np.ndarray
    right: np.ndarray

    @classmethod
    def of(cls, words: Words, window_size: int, seed_size: int) -> "Minimisers":
        hashes = words.hashes()
        context_size = window_size - seed_size
        seed_starts = np.arange(max(len(hashes) - seed_size + 1, 0))
        seeds = hash_phrases(hashes, seed_starts, seed_size)
        # Pack the position into the low 32 bits so that hash ties resolve to the leftmost seed.
        rolling_min = seeds >> 32 << 32 | seed_starts.view(np.uint64)
        span = 1
        while span <= context_size:
            step = min(span, context_size + 1 - span)
            rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
            span = span + step

        window_counts = np.maximum(words.counts - window_size + 1, 0)
        starts = concat_ranges(words.bounds[:-1], window_counts)
        min_positions = (rolling_min[starts] & 2**32 - 1).view(np.int64)
        run_starts = np.flatnonzero(run_start_mask(min_positions))
        positions = min_positions[run_starts]
        left = min_positions[run_starts] - starts[run_starts]
        right = context_size - left + np.diff(run_starts, append=len(min_positions)) - 1
        return cls(
            hashes,
            segment_ids(window_counts)[run_starts],
            positions,
            seeds[positions].view(np.int64),
            left,
            right,
        )


def find_repeated_windows(
    seeds: np.ndarray,
    left_context: np.ndarray,
    right_context: np.ndarray,
    order_keys: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: windows that duplicate one with a lower order key, and windows that are first occurrences.

    ``left_context`` and ``right_context`` hold each suffix's context as non-zero word fingerprints, ordered outwards
    from the seed and zero-padded. ``order_keys`` must be non-decreasing. In both masks, column ``n`` is the window
    with ``n`` words before the seed. Two suffixes share that window when they match on ``n`` words to the left and
    the remaining words to the right, i.e. when they fall in the same run of matches in both sort orders.
    """
    size, context_size = left_context.shape
    left_ranks, left_lcp = _rank_and_lcp(seeds, left_context)
    right_ranks, right_lcp = _rank_and_lcp(seeds, right_context)
    left_sizes = np.count_nonzero(left_context, axis=1)
    right_sizes = np.count_nonzero(right_context, axis=1)
    is_repeated, is_first = np.zeros((2, size, context_size + 1), bool)
    for left in range(context_size + 1):
        rows = np.flatnonzero(
            (left_sizes >= left) & (right_sizes >= context_size - left)
        )
        left_runs = np.cumsum(left_lcp < left)[left_ranks[rows]]
        right_runs = np.cumsum(right_lcp < context_size - left)[right_ranks[rows]]
        _, first_indices, group_ids = np.unique(
            left_runs * (size + 1) + right_runs, return_index=True, return_inverse=True
        )
        is_repeated[rows, left] = (
            order_keys[rows] > order_keys[rows[first_indices[group_ids]]]
        )
        is_first[rows, left] = ~is_repeated[rows, left]
    return is_repeated, is_first


def _rank_and_lcp(
    seeds: np.ndarray, contexts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort by seed and context, and return each suffix's rank and the longest common prefix (LCP) array.

    Each LCP value compares a context with the previous one in sort order, and is negative where the seeds differ.
    """
    rows = np.hstack(
        [np.ascontiguousarray(seeds).view(np.uint32).reshape(-1, 2), contexts]
    )
    order = np.argsort(rows.view(f"S{rows.shape[1] * rows.itemsize}").ravel())
    differs = np.ones((len(rows), rows.shape[1] + 1), bool)
    differs[1:, :-1] = rows[order[1:]] != rows[order[:-1]]
    return np.argsort(order), differs.argmax(axis=1) - 2
