"""A log-frequency Bloom filter (Talbot and Osborne, 2007).

Each count is quantised to level ``1 + floor(log2(count))``, and its key is inserted once per level up to that one.
A lookup probes the levels in order and stops at the first miss. Levels are therefore never underestimated, and
overestimating by ``d`` levels requires ``d`` consecutive false positives. Each probe touches a single 64-bit word.
"""

import numpy as np

from tablewright.llm.arrays import GOLDEN_GAMMA, mix64

_BITS_PER_PROBE = 5
_MAX_LEVEL = 63
_LEVEL_SALTS = np.arange(_MAX_LEVEL + 1, dtype=np.uint64) * GOLDEN_GAMMA

# Midpoint of the count range covered by each level.
_TYPICAL_COUNTS = np.concatenate([[0.0], (3 * 2.0 ** np.arange(_MAX_LEVEL) - 1) / 2])


def build_filter(
    keys: np.ndarray, counts: np.ndarray, bits_per_entry: int
) -> np.ndarray:
    """Build a filter from 64-bit keys and their counts. Return its word array, sized by the total number of levels."""
    levels = np.frexp(counts)[1]
    words = np.zeros(int(levels.sum()) * bits_per_entry // 64 + 1, np.uint64)
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        np.bitwise_or.at(words, *_probe(keys, level, len(words)))
    return words


def estimate_counts(
    words: np.ndarray,
    keys: np.ndarray,
    offsets: np.ndarray | None = None,
    filter_ids: np.ndarray | int = 0,
) -> np.ndarray:
    """Estimate each key's count as the midpoint of its level's range, or 0 if the key is not found.

    ``words`` may hold several concatenated filters delimited by ``offsets``. ``filter_ids`` selects one for each key.
    """
    offsets = np.array([0, len(words)]) if offsets is None else offsets
    filter_ids = np.broadcast_to(filter_ids, len(keys))
    starts = offsets[filter_ids]
    sizes = np.diff(offsets).view(np.uint64)[filter_ids]
    levels = np.zeros(len(keys), np.int64)
    active = np.arange(len(keys))
    for level in range(1, _MAX_LEVEL + 1):
        word_indices, masks = _probe(keys[active], level, sizes[active])
        active = active[words[starts[active] + word_indices] & masks == masks]
        if not len(active):
            break
        levels[active] = level
    return _TYPICAL_COUNTS[levels]


def _probe(
    keys: np.ndarray, level: int, word_count: np.ndarray | int
) -> tuple[np.ndarray, np.ndarray]:
    hashes = mix64(keys + _LEVEL_SALTS[level])
    masks = np.zeros(len(keys), np.uint64)
    for i in range(_BITS_PER_PROBE):
        masks |= np.uint64(1) << (hashes >> 6 * i & 63)
    return ((hashes >> 32) * word_count >> 32).view(np.int64), masks
