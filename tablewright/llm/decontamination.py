"""Detect benchmark text in training documents and remove contaminated documents.

Each task splits its documents into shards, builds a word-level suffix array per shard, and binary-searches it for
every suffix of every benchmark item. Documents never span shards, so the corpus is never shuffled. The benchmark
is split by its measured size into bounded blocks, which are broadcast; each block requires one scan of the corpus.

Words are runs of ASCII letters, digits and non-ASCII characters, with A to Z lower-cased. They are compared by
their bytes, never by hashes. A benchmark has ``item_id`` and ``text``; items with no id or no words are ignored.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_union,
    coalesce,
    col,
    concat,
    greatest,
    lit,
    min_by,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from tablewright.frames import union_all
from tablewright.llm.arrays import segment_ids, concat_ranges
from tablewright.llm.batches import append_columns, build_list_array, map_chunks
from tablewright.llm.corpus import isolate_inputs, restore_columns
from tablewright.llm.suffix_array import SuffixArray
from tablewright.llm.words import ALPHANUMERIC, Words
from tablewright.scratch import stage

BLOCK_BYTES = 8 * 2**20

_MATCHES_SCHEMA = "array<struct<start: int, length: int>>"
_NO_WORD = -1


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_hit_percent: int = 5,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add columns describing each document's verbatim overlap with the benchmark.

    A match is at least ``window`` consecutive words of an item, or the entire item if it is shorter.

    - n_words: total word count; n_hit: words covered by a match; longest_match: longest match length, or 0
    - matches: the start (0-based word index) and length of each match; item_ids: matched item ids, ascending
    - contaminated: true if there is a match and at least ``min_hit_percent`` percent of the words are covered

    Null and empty texts have no words and are never flagged. Each row is evaluated independently on its full text,
    so null ids and duplicate rows are allowed. Items with the same id count as one. An empty benchmark flags nothing.
    """
    id_array_type = f"array<{benchmark.schema['item_id'].dataType.simpleString()}>"
    empty_columns = {
        "matches": array().cast(_MATCHES_SCHEMA),
        "item_ids": array().cast(id_array_type),
    }
    matches_df = isolate_inputs(docs, text="string").withColumns(empty_columns)
    for block_index, block in enumerate(_broadcast_blocks(benchmark, block_bytes)):
        if block_index:
            matches_df = stage(matches_df.drop("n_words"), "matches").frame
        schema = (
            f"n_words bigint, new_matches {_MATCHES_SCHEMA}, new_ids {id_array_type}"
        )
        merged = {
            "matches": concat("matches", "new_matches"),
            "item_ids": array_union("item_ids", "new_ids"),
        }
        block_matches_df = append_columns(
            matches_df, partial(_document_matches, block, window), schema
        )
        matches_df = block_matches_df.withColumns(merged).drop("new_matches", "new_ids")

    n_hit = col("n_hit")
    matches_df = matches_df.withColumns(
        {name: sort_array(name) for name in empty_columns}
    ).withColumns(
        {
            "n_hit": _count_covered_words(col("matches")),
            "longest_match": coalesce(array_max("matches.length"), lit(0)),
        }
    )
    flagged_df = matches_df.withColumn(
        "contaminated", (n_hit > 0) & (100 * n_hit >= min_hit_percent * col("n_words"))
    )
    return restore_columns(
        flagged_df,
        docs,
        "n_words",
        "n_hit",
        "longest_match",
        "matches",
        "item_ids",
        "contaminated",
    )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Drop the rows flagged by ``find_contamination`` with the given options, leaving all columns unchanged."""
    flagged_df = find_contamination(
        isolate_inputs(docs, text="string"), benchmark, **options
    )
    return restore_columns(flagged_df.filter(~col("contaminated")), docs)


def find_longest_matches(
    docs: DataFrame, benchmark: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return the longest verbatim match for each item that shares at least one word with the corpus.

    The columns are item_id, length, item_start, and the doc_id and doc_start of one occurrence. Starts are 0-based
    word indices. Ties are broken by the earliest position in the item.
    """
    texts = docs.select(col("doc_id").cast("bigint"), col("text").cast("string"))
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    schema = (
        f"item_id {id_type}, length int, item_start int, doc_id bigint, doc_start int"
    )
    shard_matches_df = union_all(
        map_chunks(texts, partial(_item_matches, block), schema)
        for block in _broadcast_blocks(benchmark, block_bytes)
    )
    location_columns = ["item_start", "doc_id", "doc_start"]
    longest_match = min_by(
        struct("length", *location_columns), struct(-col("length"), *location_columns)
    )
    return (
        shard_matches_df.groupBy("item_id")
        .agg(longest_match.alias("best"))
        .select("item_id", "best.*")
    )


def _broadcast_blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[Broadcast]:
    """Broadcast each benchmark block as a tuple of item ids, vocabulary, word ids and item offsets."""
    items = stage(
        benchmark.select("item_id", col("text").cast("string")).dropna().distinct(),
        "benchmark",
    )
    block_count = max(math.ceil(items.size_bytes / block_bytes), 1)
    for block_index in range(block_count):
        block = items.frame.filter(
            pmod(xxhash64("item_id", "text"), lit(block_count)) == block_index
        ).toArrow()
        words = Words.of(block["text"].combine_chunks(), ALPHANUMERIC, fold_case=True)
        encoded = words.spellings().dictionary_encode()
        payload = (
            block["item_id"].combine_chunks(),
            encoded.dictionary,
            encoded.indices.to_numpy(),
            words.bounds,
        )
        yield benchmark.sparkSession.sparkContext.broadcast(payload)


class _Shard:
    """A document chunk and a benchmark block, encoded with the documents' vocabulary and a sentinel after each text."""

    def __init__(self, texts: pa.Array, block: Broadcast):
        words = Words.of(texts, ALPHANUMERIC, fold_case=True)
        encoded = words.spellings().dictionary_encode()
        sentinels = len(encoded.dictionary) + np.arange(len(texts))
        self.suffixes = SuffixArray(
            np.insert(encoded.indices.to_numpy(), words.bounds[1:], sentinels)
        )
        self.doc_lengths = words.counts
        self.doc_at = segment_ids(words.counts + 1)
        self.doc_place_at = concat_ranges(0, words.counts + 1)

        self.item_ids, vocabulary, item_word_ids, item_offsets = block.value
        shard_word_ids = np.full(len(vocabulary), _NO_WORD)
        block_word_ids = (
            pc.index_in(encoded.dictionary, vocabulary).fill_null(_NO_WORD).to_numpy()
        )
        shard_word_ids[block_word_ids[block_word_ids >= 0]] = np.flatnonzero(
            block_word_ids >= 0
        )
        self.phrases = np.insert(
            shard_word_ids[item_word_ids], item_offsets[1:], _NO_WORD
        )
        self.item_lengths = np.diff(item_offsets)
        self.item_at, self.item_place_at = segment_ids(
            self.item_lengths + 1
        ), concat_ranges(0, self.item_lengths + 1)


def _document_matches(block: Broadcast, window: int, chunk: pa.RecordBatch) -> list:
    shard = _Shard(chunk["text"], block)
    min_lengths = np.minimum(shard.item_lengths, window)[shard.item_at]
    match_lengths = np.zeros(len(shard.doc_at), np.int64)
    doc_item_pairs = [np.zeros((0, 2), np.int64)]
    for length, starts, low, high in shard.suffixes.search(shard.phrases):
        is_match = min_lengths[starts] <= length
        if is_match.any():
            match_lengths[
                _find_occurrences(shard, low[is_match], high[is_match])[1]
            ] = length
        is_min_length = min_lengths[starts] == length
        if is_min_length.any():
            items = shard.item_at[starts[is_min_length]]
            doc_item_pairs.append(
                _doc_item_pairs(shard, items, low[is_min_length], high[is_min_length])
            )

    positions = np.flatnonzero(match_lengths)
    max_ends = np.maximum.accumulate(positions + match_lengths[positions])
    positions = positions[np.diff(max_ends, prepend=0) > 0]
    matches = pa.StructArray.from_arrays(
        [shard.doc_place_at[positions], match_lengths[positions]], ["start", "length"]
    )
    docs, items = np.unique(np.concatenate(doc_item_pairs), axis=0).T
    item_ids = build_list_array(shard.item_ids.take(items), docs, len(chunk))
    return [
        shard.doc_lengths,
        build_list_array(matches, shard.doc_at[positions], len(chunk)),
        item_ids,
    ]


def _find_occurrences(
    shard: _Shard, low: np.ndarray, high: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the phrase id (its ``low`` bound) and position of each distinct occurrence of equal-length phrases."""
    low, first_indices = np.unique(low, return_index=True)
    counts = high[first_indices] - low
    return np.repeat(low, counts), shard.suffixes.order[concat_ranges(low, counts)]


def _doc_item_pairs(
    shard: _Shard, items: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Return (document, item) pairs that share a phrase, deduplicating repeats of the phrase on both sides."""
    doc_phrases, positions = _find_occurrences(shard, low, high)
    doc_phrases, docs = np.unique(
        np.column_stack([doc_phrases, shard.doc_at[positions]]), axis=0
    ).T
    item_phrases, items = np.unique(np.column_stack([low, items]), axis=0).T
    starts = np.searchsorted(doc_phrases, item_phrases)
    counts = np.searchsorted(doc_phrases, item_phrases, "right") - starts
    return np.column_stack(
        [docs[concat_ranges(starts, counts)], np.repeat(items, counts)]
    )


def _item_matches(block: Broadcast, chunk: pa.RecordBatch) -> list:
    shard = _Shard(chunk["text"], block)
    lengths, item_starts, positions = np.zeros((3, len(shard.item_ids)), np.int64)
    for length, starts, low, _ in shard.suffixes.search(shard.phrases):
        items, first_indices = np.unique(shard.item_at[starts], return_index=True)
        lengths[items], item_starts[items] = (
            length,
            shard.item_place_at[starts[first_indices]],
        )
        positions[items] = shard.suffixes.order[low[first_indices]]
    items = np.flatnonzero(lengths)
    doc_ids = chunk["doc_id"].take(shard.doc_at[positions[items]])
    return [
        shard.item_ids.take(items),
        lengths[items],
        item_starts[items],
        doc_ids,
        shard.doc_place_at[positions[items]],
    ]


def _count_covered_words(matches: Column) -> Column:
    """Count the words covered by at least one match. ``matches`` must be sorted by start."""

    def make_state(total: Column, max_end: Column) -> Column:
        return struct(total.cast("bigint").alias("total"), max_end.alias("reach"))

    def merge_match(acc: Column, match: Column) -> Column:
        max_end = greatest(acc["reach"], match["start"] + match["length"])
        return make_state(
            acc["total"] + max_end - greatest(acc["reach"], match["start"]), max_end
        )

    return aggregate(matches, make_state(lit(0), lit(0)), merge_match)["total"]
