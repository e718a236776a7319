"""Vectorized NumPy helpers for variable-length segments."""

from itertools import pairwise

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit values with the bijective SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * _MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MULTIPLIERS[1]
    values ^= values >> 31
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and every row that differs from the previous one in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [values[1:] != values[:-1] for values in columns]
    )
    return is_start


def run_slices(values: np.ndarray) -> list[slice]:
    """Return a slice for each run of consecutive equal values."""
    return [
        slice(*bounds)
        for bounds in pairwise(
            [*np.flatnonzero(run_start_mask(values)).tolist(), len(values)]
        )
    ]


def split_by_size(sizes: np.ndarray, budget: int) -> list[slice]:
    """Split into contiguous slices whose total size, excluding each slice's last item, is below ``budget``."""
    return run_slices(lengths_to_offsets(sizes)[:-1] // budget)


def count_values(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    run_starts = np.flatnonzero(run_start_mask(sorted_values))
    return sorted_values[run_starts], np.diff(run_starts, append=len(sorted_values))


def lookup_sorted(
    sorted_keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray
) -> np.ndarray:
    """Look up each query key's value by binary search, returning 0 for missing keys."""
    if not len(sorted_keys):
        return np.zeros(len(query_keys), values.dtype)
    indices = np.searchsorted(sorted_keys, query_keys).clip(max=len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == query_keys, values[indices], 0)
