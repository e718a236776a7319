"""Tokenise documents and split the token ids into pieces that fit a training sequence."""

import json
import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer

from tablewright.llm.arrays import lengths_to_offsets, segment_ids, concat_ranges
from tablewright.llm.batches import map_chunks, pack_binary, unpack_binary

TOKEN_TYPE = np.dtype("<u4")

# Limits for the per-worker token id cache: the maximum number of words, and the maximum bytes per word.
_REMEMBERED_WORDS, _REMEMBERED_BYTES = 400_000, 64
_RUN_WORDS, _TEXTS_PER_CALL = 100, 50

# In UTF-8, every whitespace character begins with a control byte, a space, or one of these four bytes.
_MAY_START_WHITESPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR")
    return str(Path(directory) / name)


def tokenize_documents(
    docs: DataFrame, tokenizer_path: str, max_length: int = 2048, eos_token_id: int = 0
) -> DataFrame:
    """Tokenise each text in full, append ``eos_token_id``, and return one row per piece.

    Only documents longer than ``max_length`` tokens are split, and only their first piece may be shorter than that.
    The columns are doc_id, piece (0-based), start (token offset in the document), length, and token_ids as
    little-endian uint32 values. A null or empty text yields one piece containing ``eos_token_id``. Every row is
    treated as a document, even if its id is null or duplicated, and other columns are ignored.

    The tokenizer file, in ``tokenizers`` format, is read on the driver and need not exist on the executors.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )

    def tokenize_chunk(chunk: pa.RecordBatch) -> list:
        # Workers reuse broadcast values across tasks, so storing the encoder there preserves it and its word cache.
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(broadcast.value["definition"])
        ids, offsets = broadcast.value["encoder"].encode(chunk["text"].fill_null(""))
        token_counts = np.diff(offsets) + 1
        piece_counts = -(-token_counts // max_length)
        rows = segment_ids(piece_counts)
        pieces = concat_ranges(0, piece_counts)
        stops = token_counts[rows] - (piece_counts[rows] - 1 - pieces) * max_length
        lengths = np.minimum(stops, max_length)
        token_ids = pack_binary(
            np.insert(ids, offsets[1:], eos_token_id), lengths_to_offsets(lengths)
        )
        return [chunk["doc_id"].take(rows), pieces, stops - lengths, lengths, token_ids]

    texts = docs.select(
        col("doc_id").cast("bigint"),
        make_valid_utf8(col("text").cast("string")).alias("text"),
    )
    return map_chunks(
        texts,
        tokenize_chunk,
        "doc_id bigint, piece int, start bigint, length bigint, token_ids binary",
    )


class Encoder:
    """Encodes texts as token ids without adding special tokens, truncating or padding.

    A plain byte-level tokenizer never merges across the space before a word or the end of a run of letters. For such
    tokenizers, texts are split at those boundaries and each distinct word is encoded once, which is several times faster.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = _preserves_word_boundaries(json.loads(definition))
        self._added = {
            token_id: token.content
            for token_id, token in self._tokenizer.get_added_tokens_decoder().items()
        }
        # A byte-level token string has one character per byte.
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        self._token_bytes = np.array([len(token or "") for token in tokens])
        self._token_bytes[list(self._added)] = [
            len(content.encode()) for content in self._added.values()
        ]
        self._known: dict[bytes, bytes] = {}
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if not self._by_word:
            return unpack_binary(
                pa.array(self._one_by_one(texts.to_pylist()), pa.large_binary()),
                TOKEN_TYPE,
            )
        data, text_offsets = unpack_binary(texts, np.uint8)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
        is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
        spaces = np.flatnonzero(data[:-1] == ord(" "))
        is_boundary[spaces[~_MAY_START_WHITESPACE[data[spaces + 1]]]] = True
        for token in self._added.values():
            for row in np.flatnonzero(
                pc.match_substring_regex(texts, re.escape(token))
            ):
                is_boundary[text_offsets[row] : text_offsets[row + 1]] = False
        is_boundary[text_offsets] = True

        boundaries = np.flatnonzero(is_boundary)
        words = pack_binary(data, boundaries).dictionary_encode()
        encoded_words = self._remembered(
            words.dictionary.to_numpy(zero_copy_only=False)
        )
        ids, word_offsets = unpack_binary(
            pa.array(encoded_words, pa.large_binary()).take(words.indices), TOKEN_TYPE
        )
        return ids, word_offsets[np.searchsorted(boundaries, text_offsets)]

    def _remembered(self, words: np.ndarray) -> np.ndarray:
        encoded = np.fromiter(map(self._known.get, words), object, len(words))
        misses = np.flatnonzero(~encoded.astype(bool))
        has_space = np.fromiter(map(_has_single_leading_space, words[misses]), bool)
        encoded[misses[has_space]] = self._in_runs(words[misses[has_space]])
        encoded[misses[~has_space]] = np.array(
            self._one_by_one([word.decode() for word in words[misses[~has_space]]]),
            object,
        )
        to_cache = misses[: _REMEMBERED_WORDS - len(self._known)]
        self._known.update(
            pair
            for pair in zip(words[to_cache], encoded[to_cache])
            if len(pair[0]) <= _REMEMBERED_BYTES
        )
        return encoded

    def _in_runs(self, words: np.ndarray) -> np.ndarray:
        """Encode words in concatenated runs to reduce tokenizer calls. Leading spaces prevent merges across words."""
        runs = [
            b"".join(words[start : start + _RUN_WORDS]).decode()
            for start in range(0, len(words), _RUN_WORDS)
        ]
        ids = np.frombuffer(b"".join(self._one_by_one(runs)), TOKEN_TYPE)
        offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]),
            lengths_to_offsets(list(map(len, words))),
        )
        return pack_binary(ids, offsets).to_numpy(zero_copy_only=False)

    def _one_by_one(self, texts: list[str]) -> list[bytes]:
        batches = (
            texts[start : start + _TEXTS_PER_CALL]
            for start in range(0, len(texts), _TEXTS_PER_CALL)
        )
        return [
            np.array(encoding.ids, TOKEN_TYPE).tobytes()
            for batch in batches
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]


def _has_single_leading_space(word: bytes) -> bool:
    return (
        len(word) > 1 and word.startswith(b" ") and not _MAY_START_WHITESPACE[word[1]]
    )


def _preserves_word_boundaries(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    alters_text = definition.get("normalizer") or pre_tokenizer.get("add_prefix_space")
    return is_byte_level and not alters_text
