"""A suffix array over one corpus shard, with vectorised binary search for batches of phrases."""

from collections.abc import Iterator

import numpy as np

from tablewright.llm.arrays import run_start_mask


class SuffixArray:
    """A suffix array over a sequence of non-negative symbols that ends in a unique sentinel."""

    def __init__(self, symbols: np.ndarray):
        self.symbols = symbols.astype(np.int64)
        self.order = _sort_suffixes(self.symbols)

    def search(
        self, phrases: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """Find the prefix matches of every suffix of ``phrases``. Each phrase must end in a negative symbol.

        For each match length from 1, yield the length, the start offsets of the suffixes that still match, and for
        each of those the range ``low:high`` of ``order`` that lists all of its occurrences.
        """
        starts = np.arange(len(phrases))
        low = np.zeros_like(starts)
        high = np.full_like(starts, len(self.order))
        length = 0
        while True:
            targets = phrases[starts + length]
            low = self._first_at_least(targets, length, low, high)
            high = self._first_at_least(targets + 1, length, low, high)
            starts, low, high = starts[low < high], low[low < high], high[low < high]
            if not len(starts):
                return
            length += 1
            yield length, starts, low, high

    def _first_at_least(
        self, targets: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            mid = (low[active] + high[active]) >> 1
            is_below = self.symbols[self.order[mid] + depth] < targets[active]
            low[active[is_below]], high[active[~is_below]] = (
                mid[is_below] + 1,
                mid[~is_below],
            )
            active = active[low[active] < high[active]]
        return low


def _sort_suffixes(symbols: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, re-sorting only those still tied (Larsson and Sadakane, 2007)."""
    size = len(symbols)
    symbol_bits = max(int(symbols.max()).bit_length(), 1)
    depth = 63 // symbol_bits
    padded = np.concatenate([symbols, np.zeros(depth, np.int64)])
    keys = np.zeros(size, np.int64)
    for shift in range(depth):
        keys = keys << symbol_bits | padded[shift : shift + size]

    order, ranks = np.empty((2, size), np.int64)
    positions, tied = np.arange(size), np.arange(size)
    while len(tied):
        sort_indices = np.argsort(keys)
        tied = tied[sort_indices]
        is_run_start = run_start_mask(keys[sort_indices])
        order[positions] = tied
        ranks[tied] = np.maximum.accumulate(positions * is_run_start)
        still_tied = ~(is_run_start & np.append(is_run_start[1:], True))
        positions = positions[still_tied]
        tied = tied[still_tied]
        keys = ranks[tied] * size + ranks[tied + depth]
        depth *= 2
    return order
