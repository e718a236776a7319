"""Deduplicate long passages across a corpus using a sparse suffix array.

1. Scan the documents for minimisers, and aggregate to keep the seeds that occur more than once.
2. Scan again to extract the suffixes at those seeds, resolving duplicates within each batch before the shuffle.
3. Group the remaining suffixes by seed, sort them, and compare the left and right contexts of adjacent suffixes.
4. Salt skewed seeds into blocks, then deduplicate each block's first-occurrence windows across blocks.
5. Join the duplicate spans back to their documents and remove them.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    isnotnull,
    rank,
    struct,
    xxhash64,
)

from tablewright.llm.arrays import (
    lengths_to_offsets,
    lookup_sorted,
    concat_ranges,
    run_start_mask,
    mix64,
)
from tablewright.llm.batches import (
    append_columns,
    build_list_array,
    map_chunks,
    map_groups,
    columns_to_numpy,
    pack_binary,
    concat_by_name,
    unpack_binary,
)
from tablewright.llm.corpus import (
    DOCUMENT_KEY,
    join_on_document_key,
    add_document_key,
    restore_columns,
)
from tablewright.llm.sparse_suffixes import Minimisers, find_repeated_windows
from tablewright.llm.words import Words
from tablewright.scratch import stage

_SUFFIX_BATCH_SIZE = 2**15
_SPAN_SCHEMA = "doc_id bigint, variant int, start int, stop int"


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    seed_words: int = 20,
    block_suffixes: int = 512,
) -> DataFrame:
    """Remove from ``text`` every window of ``min_words`` words that also starts earlier in the corpus.

    Occurrences are ordered by doc_id and then position. The first is kept, and duplicates within a document are also
    removed. Words are split on ASCII whitespace and compared by case-sensitive hash. A passage is removed along with
    its trailing whitespace; all other characters are preserved. Adds n_words, n_removed_words and ``removed``, which
    holds the start and stop of each removed span as 0-based word offsets into the original text.

    Null text stays null, and fully duplicated text becomes empty. Rows with a null id are excluded from matching and
    pass through unchanged. Rows with the same id and text count as one document and get the same result. Empty input
    returns an empty DataFrame. ``seed_words`` and ``block_suffixes`` trade shuffle volume against group size and do
    not affect the result.
    """
    if not 0 < seed_words < min_words:
        raise ValueError("A seed must have at least one word, and fewer than a passage")
    finder = _DuplicateSpanFinder(min_words, seed_words)
    keyed_docs = add_document_key(docs)

    docs_with_id = keyed_docs.select(*DOCUMENT_KEY, "text").filter(isnotnull("doc_id"))
    seeds = stage(
        map_chunks(
            docs_with_id,
            finder.list_seeds,
            "doc_id bigint, variant int, seed bigint, times int",
        ),
        "seeds",
    )
    seed_counts = (
        seeds.frame.groupBy("seed")
        .agg(F.sum("times").alias("times"))
        .filter("times > 1")
    )
    # Stage the counts so they no longer share the join's partitioning, which lets Spark split skewed seeds.
    repeated_seeds = stage(
        seed_counts.select("seed", ceil(col("times") / block_suffixes).alias("blocks")),
        "recurring",
    )
    seeds_by_doc = seeds.frame.join(repeated_seeds.frame, "seed").groupBy(*DOCUMENT_KEY)
    candidate_docs = join_on_document_key(
        keyed_docs,
        seeds_by_doc.agg(collect_list(struct("seed", "blocks")).alias("recurring")),
        "inner",
    )

    suffix_schema = f"{_SPAN_SCHEMA}, block bigint, seed bigint, split boolean, before binary, after binary"
    suffixes = map_chunks(candidate_docs, finder.cut_suffixes, suffix_schema)
    spans = map_groups(
        suffixes, "block", finder.compare_suffixes, f"{_SPAN_SCHEMA}, contest bigint"
    )
    dedup_window = Window.partitionBy(
        coalesce("contest", xxhash64("doc_id", "start"))
    ).orderBy(*DOCUMENT_KEY, "start")
    duplicate_spans = spans.withColumn("place", rank().over(dedup_window)).filter(
        "contest IS NULL OR place > 1"
    )
    spans_by_doc = duplicate_spans.groupBy(*DOCUMENT_KEY).agg(
        collect_list(struct("start", "stop")).alias("cuts")
    )

    schema = "rest string, n_words bigint, n_removed_words bigint, removed array<struct<start: int, stop: int>>"
    result = append_columns(
        join_on_document_key(keyed_docs, spans_by_doc), _remove_spans, schema
    ).withColumn("text", col("rest"))
    return restore_columns(result, docs, "n_words", "n_removed_words", "removed")


@dataclass(frozen=True)
class _DuplicateSpanFinder:
    """Arrow batch kernels for finding duplicate spans. Rows with a null seed are already confirmed duplicates."""

    window: int
    seed: int

    def list_seeds(self, chunk: pa.RecordBatch) -> list:
        minimisers = Minimisers.of(Words.of(chunk["text"]), self.window, self.seed)
        run_starts = np.flatnonzero(run_start_mask(minimisers.texts, minimisers.seeds))
        doc_keys = [
            chunk[name].take(minimisers.texts[run_starts]) for name in DOCUMENT_KEY
        ]
        return [
            *doc_keys,
            minimisers.seeds[run_starts],
            np.diff(run_starts, append=len(minimisers.seeds)),
        ]

    def cut_suffixes(self, chunk: pa.RecordBatch) -> list:
        words = Words.of(chunk["text"])
        minimisers = Minimisers.of(words, self.window, self.seed)
        fingerprints = np.maximum(minimisers.word_hashes.astype(np.uint32), 1)
        seeds, block_counts = (
            field.to_numpy() for field in chunk["recurring"].flatten().flatten()
        )
        seeds, first_indices = np.unique(seeds, return_index=True)
        block_counts = lookup_sorted(
            seeds, block_counts[first_indices], minimisers.seeds
        )

        parts = []
        repeated_indices = np.flatnonzero(block_counts)
        for indices in np.array_split(
            repeated_indices, len(repeated_indices) // _SUFFIX_BATCH_SIZE + 1
        ):
            doc_indices, positions, left_lengths, right_lengths = (
                minimisers.texts[indices],
                minimisers.words[indices],
                minimisers.left[indices],
                minimisers.right[indices],
            )
            suffixes = {
                name: chunk[name].take(doc_indices) for name in DOCUMENT_KEY
            } | {"start": positions - words.bounds[doc_indices]}
            suffixes |= {
                "block": minimisers.seeds[indices]
                + _hash_positions(suffixes) % block_counts[indices],
                "seed": minimisers.seeds[indices],
                "split": block_counts[indices] > 1,
                "before": pack_binary(
                    fingerprints[
                        np.repeat(positions - 1, left_lengths)
                        - concat_ranges(0, left_lengths)
                    ],
                    lengths_to_offsets(left_lengths),
                ),
                "after": pack_binary(
                    fingerprints[concat_ranges(positions + self.seed, right_lengths)],
                    lengths_to_offsets(right_lengths),
                ),
            }
            sorted_suffixes, spans, first_seen_mask = self._settle(
                pa.record_batch(suffixes)
            )
            unresolved = sorted_suffixes.filter(first_seen_mask.any(axis=1))
            parts += [
                spans | {"block": _hash_positions(spans)},
                dict(zip(unresolved.column_names, unresolved.columns)),
            ]
        return concat_by_name(*parts)

    def compare_suffixes(self, batch: pa.RecordBatch) -> list:
        known_duplicates = batch.filter(batch["seed"].is_null())
        sorted_suffixes, spans, first_seen_mask = self._settle(
            batch.filter(batch["seed"].is_valid())
        )
        (is_split,) = columns_to_numpy(sorted_suffixes, "split")
        candidates = self._contenders(
            sorted_suffixes.filter(is_split), first_seen_mask[is_split]
        )
        return concat_by_name(
            {name: known_duplicates[name] for name in spans}, spans, candidates
        )

    def _settle(
        self, suffixes: pa.RecordBatch
    ) -> tuple[pa.RecordBatch, dict, np.ndarray]:
        """Return the suffixes in corpus order, their merged duplicate spans, and a mask of first-occurrence windows."""
        sorted_suffixes = suffixes.sort_by(
            [(name, "ascending") for name in (*DOCUMENT_KEY, "start")]
        )
        *doc_keys, positions, seeds = columns_to_numpy(
            sorted_suffixes, *DOCUMENT_KEY, "start", "seed"
        )
        duplicate_mask, first_seen_mask = find_repeated_windows(
            seeds,
            *self._contexts(sorted_suffixes),
            np.cumsum(run_start_mask(*doc_keys, positions)),
        )

        rows = np.flatnonzero(duplicate_mask.any(axis=1))
        starts = (
            positions[rows]
            - (self.window - self.seed)
            + duplicate_mask[rows, ::-1].argmax(axis=1)
        )
        stops = positions[rows] - duplicate_mask[rows].argmax(axis=1) + self.window
        is_span_start = run_start_mask(*(values[rows] for values in doc_keys))
        is_span_start[1:] |= starts[1:] > stops[:-1]
        spans = {
            name: sorted_suffixes[name].take(rows[is_span_start])
            for name in DOCUMENT_KEY
        }
        return (
            sorted_suffixes,
            spans
            | {
                "start": starts[is_span_start],
                "stop": stops[np.roll(is_span_start, -1)],
            },
            first_seen_mask,
        )

    def _contenders(self, suffixes: pa.RecordBatch, window_mask: np.ndarray) -> dict:
        """Return one span per selected window, with a content hash in ``contest`` for deduplication across blocks."""
        rows, left_lengths = np.nonzero(window_mask)
        positions, seeds = columns_to_numpy(suffixes, "start", "seed")
        hashes = seeds[rows].view(np.uint64)
        for context, context_lengths in zip(
            self._contexts(suffixes),
            (left_lengths, self.window - self.seed - left_lengths),
        ):
            for offset, fingerprints in enumerate(context.T):
                hashes = mix64(hashes + fingerprints[rows] * (offset < context_lengths))
        spans = {name: suffixes[name].take(rows) for name in DOCUMENT_KEY}
        starts = positions[rows] - left_lengths
        return spans | {
            "start": starts,
            "stop": starts + self.window,
            "contest": hashes.view(np.int64),
        }

    def _contexts(self, suffixes: pa.RecordBatch) -> np.ndarray:
        contexts = np.zeros((2, len(suffixes), self.window - self.seed), np.uint32)
        for context, name in zip(contexts, ("before", "after")):
            fingerprints, offsets = unpack_binary(suffixes[name], np.uint32)
            context[np.arange(context.shape[1]) < np.diff(offsets)[:, None]] = (
                fingerprints
            )
        return contexts


def _hash_positions(positions: dict) -> np.ndarray:
    """Hash each (doc_id, start) position in the corpus."""
    doc_hashes = mix64(positions["doc_id"].to_numpy().view(np.uint64))
    return mix64(doc_hashes + positions["start"].astype(np.uint64)).view(np.int64)


def _remove_spans(chunk: pa.RecordBatch) -> list:
    words = Words.of(chunk["text"])
    starts, stops = (field.to_numpy() for field in chunk["cuts"].flatten().flatten())
    doc_offsets = words.bounds[pc.list_parent_indices(chunk["cuts"]).to_numpy()]
    start_counts, stop_counts = (
        np.bincount(doc_offsets + endpoints, minlength=len(words.starts) + 1)
        for endpoints in (starts, stops)
    )

    removed_indices = np.flatnonzero(np.cumsum(start_counts - stop_counts))
    doc_indices = np.searchsorted(words.bounds, removed_indices, "right") - 1
    is_span_start = run_start_mask(
        doc_indices, removed_indices - np.arange(len(removed_indices))
    )
    span_starts = removed_indices[is_span_start]
    span_stops = removed_indices[np.roll(is_span_start, -1)] + 1
    span_docs = doc_indices[is_span_start]
    spans = [
        span_starts - words.bounds[span_docs],
        span_stops - words.bounds[span_docs],
    ]
    removed_spans = build_list_array(
        pa.StructArray.from_arrays(spans, ["start", "stop"]), span_docs, len(chunk)
    )

    remaining_text = pc.if_else(
        chunk["text"].is_valid(),
        words.without(span_docs, span_starts, span_stops),
        None,
    )
    return [
        remaining_text,
        words.counts,
        np.bincount(doc_indices, minlength=len(chunk)),
        removed_spans,
    ]
