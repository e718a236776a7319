"""Remove blocks of lines that a document shares with an earlier document.

A line shingle (the ``run`` column) is the shortest sequence of lines that starts or ends at a given line and meets
the minimum block size. Every larger block is covered by its shingles, so it is enough to pair a document with the
first document containing each shingle. This keeps the number of pairs per shingle linear rather than quadratic.
Pairs are aligned on line hashes, so the full texts are shuffled only once, to remove the lines.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    flatten,
    isnull,
    length,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tablewright.llm.arrays import GOLDEN_GAMMA, lengths_to_offsets, segment_ids, mix64
from tablewright.llm.batches import map_batches
from tablewright.llm.corpus import (
    DOCUMENT_KEY,
    join_on_document_key,
    isolate_inputs,
    add_document_key,
    restore_columns,
)
from tablewright.llm.patience import find_common_blocks
from tablewright.operators.joins import join_dimension
from tablewright.scratch import stage

_LINE_WHITESPACE = " \t\v\f\r"
_SOURCE_KEY = ("source_id", "source_variant")
_GOLDEN_GAMMA_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))


def remove_shared_lines(docs: DataFrame, min_block_chars: int = 40) -> DataFrame:
    """Align overlapping documents with patience diff and remove common blocks from the one with the larger id.

    Texts are split on line feeds, and lines are compared by hash after trimming ASCII whitespace. A block of
    consecutive lines is removed if it has at least ``min_block_chars`` characters, is not blank, and appears in any
    earlier document, regardless of its position or frequency. Alignment always uses the original texts.

    Adds n_lines, n_removed_lines, ``removed`` (zero-based line numbers) and source_ids (the documents those lines
    were found in). Null text stays null and has no lines, and a full duplicate becomes empty. Rows with a null id
    pass through unchanged. Rows with the same id and text are one document and get the same result. Empty input
    produces empty output.
    """
    texts = add_document_key(docs)
    lines = col("lines")
    line_hashes = stage(_hash_lines(texts), "outlines").frame
    pairs = stage(
        _find_overlapping_docs(line_hashes, min_block_chars), "overlaps"
    ).frame
    sources = line_hashes.toDF(*_SOURCE_KEY, "source_hashes", "source_sizes")
    referenced_sources = sources.join(
        pairs.select(*_SOURCE_KEY).distinct(), list(_SOURCE_KEY), "left_semi"
    )
    pairs_with_hashes = join_dimension(
        pairs, referenced_sources, _SOURCE_KEY, "inner"
    ).join(line_hashes, list(DOCUMENT_KEY))

    schema = "doc_id bigint, variant int, source_id bigint, lines array<int>"
    aligned = map_batches(
        pairs_with_hashes, partial(_align_pairs, min_block_chars), schema
    ).filter(size(lines) > 0)
    removals = aligned.groupBy(*DOCUMENT_KEY).agg(
        sort_array(array_distinct(flatten(collect_list(lines)))).alias("removed"),
        sort_array(collect_set("source_id")).alias("source_ids"),
    )

    texts_with_removals = join_on_document_key(texts, removals).withColumn(
        "lines", split("text", "\n")
    )
    retained_indices = array_except(sequence(lit(0), size(lines) - 1), "removed")
    retained_text = array_join(
        transform(retained_indices, lambda index: lines[index]), "\n"
    )
    added_columns = {
        "n_lines": coalesce(array_size(lines), lit(0)),
        "n_removed_lines": coalesce(array_size("removed"), lit(0)),
        "removed": coalesce("removed", array()),
        "source_ids": coalesce("source_ids", array()),
    }
    text = when(isnull("removed"), col("text")).otherwise(retained_text)
    return restore_columns(
        texts_with_removals.withColumns({"text": text, **added_columns}),
        docs,
        *added_columns
    )


def drop_shared_lines(docs: DataFrame, **options) -> DataFrame:
    """Apply ``remove_shared_lines``, drop documents that became blank, and return only the input columns."""
    deduplicated_docs = remove_shared_lines(
        isolate_inputs(docs, doc_id="bigint", text="string"), **options
    )
    return restore_columns(
        deduplicated_docs.filter(
            (col("n_removed_lines") == 0) | col("text").rlike(r"\S")
        ),
        docs,
    )


def _hash_lines(texts: DataFrame) -> DataFrame:
    """Return one row per document with the hash and length of each trimmed line."""
    lines = transform(
        split("text", "\n"), lambda line: btrim(line, lit(_LINE_WHITESPACE))
    )
    doc_lines = texts.dropna(subset=["doc_id", "text"]).select(
        *DOCUMENT_KEY, lines.alias("lines")
    )
    hashes = transform("lines", lambda line: xxhash64(line)).alias("hashes")
    sizes = transform("lines", lambda line: length(line)).alias("sizes")
    return doc_lines.select(*DOCUMENT_KEY, hashes, sizes).dropDuplicates(
        list(DOCUMENT_KEY)
    )


def _find_overlapping_docs(outlines: DataFrame, min_block_chars: int) -> DataFrame:
    """Pair each document with the earlier documents (source_id, source_variant) where its shingles first occur."""
    shingle_rows = map_batches(
        outlines,
        partial(_shingle_rows, min_block_chars),
        "doc_id bigint, variant int, run bigint",
    )
    occurrences = stage(shingle_rows, "runs").frame
    doc_key = struct(*DOCUMENT_KEY)
    shingle_stats = occurrences.groupBy("run").agg(
        count("*").alias("times"), F.min(doc_key).alias("source")
    )
    # Staging decouples the aggregation's partitioning from the join's, so Spark can split skewed join keys.
    shared_shingles = stage(
        shingle_stats.filter("times > 1").drop("times"), "shared-runs"
    ).frame
    duplicates = occurrences.join(shared_shingles, "run").filter(
        doc_key != col("source")
    )
    return (
        duplicates.select(*DOCUMENT_KEY, "source.*")
        .toDF(*DOCUMENT_KEY, *_SOURCE_KEY)
        .distinct()
    )


def _shingle_rows(min_block_chars: int, outlines: pa.RecordBatch) -> list:
    hashes, sizes = (
        outlines[name].flatten().to_numpy() for name in ("hashes", "sizes")
    )
    row_ids = segment_ids(outlines["sizes"].value_lengths().to_numpy())
    starts, stops, keys = _line_shingles(hashes, sizes, min_block_chars)
    in_same_doc = row_ids[starts] == row_ids[stops - 1]
    return [
        *(outlines[name].take(row_ids[starts[in_same_doc]]) for name in DOCUMENT_KEY),
        keys[in_same_doc],
    ]


def _line_shingles(
    hashes: np.ndarray, sizes: np.ndarray, min_block_chars: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, stop and rolling hash of each line shingle. Prefix sums give each hash in constant time."""
    char_offsets = lengths_to_offsets(sizes)
    line_indices = np.arange(len(sizes))
    min_chars = max(min_block_chars, 1)
    forward_stops = np.searchsorted(char_offsets, char_offsets[:-1] + min_chars)
    backward_starts = (
        np.searchsorted(char_offsets, char_offsets[1:] - min_chars, "right") - 1
    )
    forward_mask = forward_stops <= len(sizes)
    backward_mask = (backward_starts >= 0) & (
        forward_stops[backward_starts] != line_indices + 1
    )
    starts = np.concatenate(
        [line_indices[forward_mask], backward_starts[backward_mask]]
    )
    stops = np.concatenate(
        [forward_stops[forward_mask], line_indices[backward_mask] + 1]
    )

    powers, inverse_powers = (
        np.full(len(sizes), base).cumprod()
        for base in (GOLDEN_GAMMA, _GOLDEN_GAMMA_INVERSE)
    )
    prefix_sums = np.zeros(len(char_offsets), np.uint64)
    np.cumsum(mix64(hashes.view(np.uint64)) * powers, out=prefix_sums[1:])
    return (
        starts,
        stops,
        ((prefix_sums[stops] - prefix_sums[starts]) * inverse_powers[starts]).view(
            np.int64
        ),
    )


def _align_pairs(min_block_chars: int, pairs: pa.RecordBatch) -> list:
    pair_rows = zip(
        *(pairs[name] for name in ("source_hashes", "source_sizes", "hashes", "sizes"))
    )
    removed_lines = [
        _find_common_lines(
            *(field.values.to_numpy() for field in pair), min_block_chars
        )
        for pair in pair_rows
    ]
    return [pairs["doc_id"], pairs["variant"], pairs["source_id"], removed_lines]


def _find_common_lines(
    source_hashes: np.ndarray,
    source_sizes: np.ndarray,
    hashes: np.ndarray,
    sizes: np.ndarray,
    min_block_chars: int,
) -> list[int]:
    """Return the line indices of all blocks that meet the minimum size and also appear in the source."""
    source_lines = source_hashes.tolist()
    is_common = np.zeros(len(hashes), bool)
    for block in find_common_blocks(source_lines, hashes.tolist()):
        is_common[block.start : block.stop] = sizes[
            block.start : block.stop
        ].sum() >= max(min_block_chars, 1)

    # Alignment preserves order and uses each line once, so moved and repeated blocks are matched by their shingles.
    if not set(source_lines).isdisjoint(hashes[~is_common].tolist()):
        starts, stops, keys = _line_shingles(hashes, sizes, min_block_chars)
        in_source = np.isin(
            keys, _line_shingles(source_hashes, source_sizes, min_block_chars)[2]
        )
        start_counts, stop_counts = (
            np.bincount(endpoints[in_source], minlength=len(hashes) + 1)
            for endpoints in (starts, stops)
        )
        is_common |= np.cumsum(start_counts - stop_counts)[:-1] > 0
    return np.flatnonzero(is_common).tolist()
