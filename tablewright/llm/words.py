"""Vectorised word splitting and hashing that avoids creating a Python object per word."""

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablewright.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)
from tablewright.llm.batches import pack_binary, unpack_binary


def _build_byte_table(pattern: bytes) -> bytes:
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


# Lookup tables of word bytes: everything except ASCII whitespace, or except ASCII whitespace and punctuation.
NON_SPACE = _build_byte_table(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = _build_byte_table(rb"[0-9A-Za-z\x80-\xFF]")

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_GOLDEN_GAMMA_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))


@dataclass(frozen=True)
class Words:
    """Word offsets for a batch of texts. Text ``i`` spans the word indices ``bounds[i]:bounds[i + 1]``.

    ``data`` holds the concatenated bytes of the texts, each followed by one space.
    """

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    stops: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, alphabet: bytes = NON_SPACE, fold_case: bool = False
    ) -> "Words":
        """Split texts into runs of ``alphabet`` bytes, optionally lowercasing ASCII. Null texts have no words."""
        texts = texts.fill_null("").cast(pa.string())
        delimited = pc.binary_join_element_wise(
            pc.ascii_lower(texts) if fold_case else texts, "", " "
        )
        data, text_starts = unpack_binary(delimited, np.uint8)
        is_word_byte = np.frombuffer(data.tobytes().translate(alphabet), bool)
        starts, stops = (
            np.flatnonzero(np.diff(is_word_byte, prepend=False)).reshape(-1, 2).T.copy()
        )
        return cls(
            data, text_starts, starts, stops, np.searchsorted(starts, text_starts)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def spellings(self) -> pa.Array:
        """Return the bytes of each word."""
        offsets = np.append(np.column_stack([self.starts, self.stops]), len(self.data))
        return pack_binary(self.data, offsets).take(np.arange(0, len(offsets) - 1, 2))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over 8-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=1)
        block_counts = (self.stops - self.starts + 7) >> 3
        block_indices = concat_ranges(0, block_counts)
        offsets = np.repeat(self.starts, block_counts) + 8 * block_indices
        blocks = (
            uint64_view[offsets]
            & _LOW_BYTE_MASKS[
                np.minimum(np.repeat(self.stops, block_counts) - offsets, 8)
            ]
        )
        block_hashes = mix64(
            blocks + (block_indices + 1).view(np.uint64) * GOLDEN_GAMMA
        )
        sums = np.diff(_prefix_sums(block_hashes)[lengths_to_offsets(block_counts)])
        return mix64(sums + (self.stops - self.starts).view(np.uint64))

    def without(
        self, text_indices: np.ndarray, word_starts: np.ndarray, word_stops: np.ndarray
    ) -> pa.Array:
        """Return all texts with the word ranges ``word_starts:word_stops`` and their trailing whitespace removed."""
        text_stops = self.text_starts[1:] - 1
        span_starts = self.starts[word_starts]
        span_sizes = (
            np.minimum(
                np.append(self.starts, len(self.data))[word_stops],
                text_stops[text_indices],
            )
            - span_starts
        )
        keep_mask = np.ones(len(self.data), bool)
        keep_mask[text_stops] = keep_mask[concat_ranges(span_starts, span_sizes)] = (
            False
        )
        sizes = text_stops - self.text_starts[:-1]
        np.subtract.at(sizes, text_indices, span_sizes)
        return pack_binary(self.data[keep_mask], lengths_to_offsets(sizes))


def hash_phrases(
    word_hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Return a 64-bit rolling hash of each word n-gram, at a cost independent of its length."""
    sums = _prefix_sums(
        word_hashes * np.cumprod(np.full(len(word_hashes), GOLDEN_GAMMA))
    )
    inverse_powers = np.cumprod(np.full(len(word_hashes), _GOLDEN_GAMMA_INVERSE))
    return mix64((sums[starts + lengths] - sums[starts]) * inverse_powers[starts])


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, out=sums[1:])
    return sums
