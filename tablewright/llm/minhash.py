"""Word shingling, MinHash signatures, and similarity thresholds for LSH banding and candidate pruning."""

import math
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa

from tablewright.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    split_by_size,
    concat_ranges,
    mix64,
)
from tablewright.llm.words import Words, hash_phrases

SIGNATURE_TYPE = np.dtype("<u2")

# Batch size that keeps the shingles in the CPU cache while all permutations are applied.
_CACHED_SHINGLES = 2**16


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and recall settings for MinHash LSH.

    Texts are candidates if their signatures match on a whole band of ``band_values`` values. The number of bands
    limits the false negative rate for pairs exactly at the threshold to ``miss_chance``. Candidates are compared
    ``step`` values at a time and pruned once their probability of meeting the threshold falls below ``tolerance``.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    miss_chance: float = 4e-6
    band_values: int = 5
    step: int = 32
    tolerance: float = 1e-6

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("The similarity threshold must be above 0 and at most 1")

    @property
    def bands(self) -> int:
        band_miss_probability = max(
            1 - self.threshold**self.band_values, self.miss_chance
        )
        return math.ceil(math.log(self.miss_chance) / math.log(band_miss_probability))

    @property
    def signature_values(self) -> int:
        return self.bands * self.band_values

    def least_agreement(self, n_compared: int) -> int:
        """Return the minimum number of matches among ``n_compared`` values for a pair to remain a candidate.

        Under a uniform prior, the posterior similarity after ``m`` matches is Beta(m + 1, n_compared - m + 1). Its
        mass above the threshold equals the CDF of Binomial(n_compared + 1, threshold) at ``m``.
        """
        trials, p = n_compared + 1, self.threshold
        pmf = (
            math.comb(trials, matches) * p**matches * (1 - p) ** (trials - matches)
            for matches in range(trials)
        )
        return next(
            (
                matches
                for matches, cdf in enumerate(accumulate(pmf))
                if cdf >= self.tolerance
            ),
            n_compared,
        )


def shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return shingle hashes, including duplicates, and per-text offsets. A text under ``width`` words is one shingle."""
    words = Words.of(texts, fold_case=True)
    lengths = np.minimum(words.counts, width)
    counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
    starts = concat_ranges(words.bounds[:-1], counts)
    return hash_phrases(
        words.hashes(), starts, np.repeat(lengths, counts)
    ), lengths_to_offsets(counts)


def compute_signatures(
    hashes: np.ndarray, offsets: np.ndarray, signature_length: int
) -> np.ndarray:
    """Compute one row of MinHash values per text, truncated to their low 16 bits. Texts without shingles get zeros."""
    multipliers = (
        mix64(
            np.arange(1, signature_length + 1, dtype=np.uint64) * GOLDEN_GAMMA
        ).astype(np.uint32)
        | 1
    )
    signatures = np.zeros((signature_length, len(offsets) - 1), np.uint32)
    nonempty_ids = np.flatnonzero(np.diff(offsets))
    for batch_slice in split_by_size(np.diff(offsets)[nonempty_ids], _CACHED_SHINGLES):
        text_ids = nonempty_ids[batch_slice]
        batch_hashes = hashes[offsets[text_ids[0]] : offsets[text_ids[-1] + 1]].astype(
            np.uint32
        )
        starts = offsets[text_ids] - offsets[text_ids[0]]
        signatures[:, text_ids] = [
            np.minimum.reduceat(batch_hashes * multiplier, starts)
            for multiplier in multipliers
        ]
    return signatures.T.astype(SIGNATURE_TYPE, order="C")
