"""Scoring documents with an n-gram language model whose counts live in a log-frequency Bloom filter.

Every n-gram of the training text is counted; none is pruned. The range of n-gram hashes is divided into shards of
bounded size, and each shard's task sums its counts and builds its own part of the filter. To score, a filter that is
small enough is broadcast. A larger one stays where it is, and the n-grams are sent to it, with the same results.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, octet_length, pmod, xxhash64
from pyspark.sql.types import StructType

from tablewright.frames import as_schema
from tablewright.functions.columns import estimate_row_bytes
from tablewright.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    lookup_sorted,
    segment_ids,
    concat_ranges,
    run_start_mask,
    run_slices,
    count_values,
)
from tablewright.llm.batches import (
    CHUNK_BYTES,
    append_columns,
    map_chunks,
    map_groups,
    pack_binary,
    unpack_binary,
)
from tablewright.llm.bloom_counts import build_filter, estimate_counts
from tablewright.llm.corpus import (
    DOCUMENT_KEY,
    isolate_inputs,
    add_document_key,
    restore_columns,
)
from tablewright.llm.words import Words, hash_phrases
from tablewright.scratch import stage

_SCORE_TYPES = {
    "n_tokens": "bigint",
    "n_known": "bigint",
    "base_score": "double",
    "score": "double",
}
_SCORE_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in _SCORE_TYPES.items()
)
_SHARD_COLUMNS = ("shard", "filter", "words", "word_counts")
_SHARDS_PER_BROADCAST = 6

# End-of-text token, also used as the context for a text's first word.
_END_TOKEN_HASH = GOLDEN_GAMMA

# Maps sorted n-gram keys to their estimated counts and, for unigrams, their exact counts.
CountReader = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class Smoothing:
    """Smoothing parameters for converting counts to probabilities.

    The unigram probability is ``(count + added) / (tokens + added * (distinct tokens + 1))``. Each higher-order
    relative frequency is interpolated with weight ``trust * c / (c + half_trust_count)``, for context count ``c``.
    """

    added: float = 0.1
    trust: float = 0.5
    half_trust_count: float = 20.0


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``shards`` has one row per hash range, with its filter and exact unigram counts."""

    shards: DataFrame
    shard_count: int
    size_bytes: int
    order: int
    tokens: int
    distinct_tokens: int


def train_language_model(
    docs: DataFrame,
    order: int = 2,
    bits_per_entry: int = 10,
    shard_bytes: int = 8 * 2**20,
) -> LanguageModel:
    """Train a model by counting the n-grams of up to ``order`` tokens in the full ``text`` of every row.

    Texts are split on ASCII whitespace, A to Z are lowercased, and an end token is appended. Tokens are identified
    by 63-bit hashes. Null text is treated as empty, and duplicate rows are counted each time. Ten bits per entry give
    a false positive rate of about 2% per probe. Each shard holds the n-grams of about ``shard_bytes`` of text.
    """
    if order < 1:
        raise ValueError("The order of a language model must be at least 1")
    texts = docs.select(col("text").cast("string"))
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    shard_count = max(math.ceil(text_bytes * max(order - 1, 1) / shard_bytes), 1)

    partial_counts = map_chunks(
        texts,
        partial(_count_ngrams, order, shard_count),
        "shard bigint, keys binary, counts binary",
    )
    schema = "shard bigint, filter binary, words binary, word_counts binary, tokens bigint, distinct_tokens bigint"
    shards = map_groups(
        partial_counts,
        "shard",
        partial(_build_shards, bits_per_entry),
        schema,
        groups=shard_count,
    )
    staged = stage(
        shards,
        "language-model",
        tokens=F.sum("tokens"),
        distinct=F.sum("distinct_tokens"),
    )
    totals = staged.metrics["tokens"] or 0, staged.metrics["distinct"] or 0
    return LanguageModel(
        staged.frame.select(*_SHARD_COLUMNS),
        shard_count,
        staged.size_bytes,
        order,
        *totals,
    )


def score_documents(
    docs: DataFrame,
    model: LanguageModel,
    smoothing: Smoothing = Smoothing(),
    max_broadcast_bytes: int = 192 * 2**20,
) -> DataFrame:
    """Add token counts and log10 probabilities for the full ``text`` of every row.

    - n_tokens: the word count plus the end token; n_known: how many of those tokens occur in the training text
    - base_score: the baseline log probability from exact unigram counts
    - score: the log probability under the n-gram model, with all counts read from the filter

    Null or empty text is one end token. Rows are scored independently, so null ids and duplicate rows are allowed.
    A model trained on an empty corpus has only the unknown token in its vocabulary and scores every text as 0.
    """
    score_fn = partial(
        _score_chunk, model.order, model.tokens, model.distinct_tokens, smoothing
    )
    if model.size_bytes <= max_broadcast_bytes:
        score_with_broadcast = partial(score_fn, read=_broadcast_reader(model))
        # Use small chunks to leave worker memory for the filter.
        scored = append_columns(
            isolate_inputs(docs, text="string"),
            score_with_broadcast,
            _SCORE_SCHEMA,
            CHUNK_BYTES // 4,
        )
    else:
        scored = _score_with_shuffle(add_document_key(docs), model, score_fn)
    return restore_columns(scored, docs, *_SCORE_TYPES)


def _extract_ngrams(
    texts: pa.Array, order: int
) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Return each token's text index and, per order, the n-gram end positions and keys. Odd keys are unigrams."""
    words = Words.of(texts, fold_case=True)
    tokens = np.insert(words.hashes(), words.bounds, _END_TOKEN_HASH)
    positions = concat_ranges(0, words.counts + 1)
    ends_by_order = [
        np.flatnonzero(positions >= length - 2) for length in range(1, order + 1)
    ]
    higher_order_keys = [
        hash_phrases(tokens, ends + 2 - length, length) << 1
        for length, ends in enumerate(ends_by_order[1:], 2)
    ]
    return (
        segment_ids(words.counts + 1),
        ends_by_order,
        [tokens[1:] | 1, *higher_order_keys],
    )


def _shard_ids(keys: np.ndarray, shard_count: int) -> np.ndarray:
    return ((keys >> 32) * shard_count >> 32).view(np.int64)


def _count_ngrams(order: int, shard_count: int, chunk: pa.RecordBatch) -> list:
    """Pre-aggregate a chunk's n-gram counts into one row per shard, so each distinct key is shuffled only once."""
    keys, counts = count_values(
        np.concatenate(_extract_ngrams(chunk["text"], order)[2])
    )
    shard_ids = _shard_ids(keys, shard_count)
    offsets = np.append(np.flatnonzero(run_start_mask(shard_ids)), len(keys))
    return [
        shard_ids[offsets[:-1]],
        pack_binary(keys, offsets),
        pack_binary(counts.astype(np.uint32), offsets),
    ]


def _build_shards(bits_per_entry: int, partial_counts: pa.RecordBatch) -> list:
    shard_rows = []
    for shard_slice in run_slices(partial_counts["shard"].to_numpy()):
        shard = partial_counts[shard_slice]
        keys = unpack_binary(shard["keys"], np.uint64)[0]
        counts = unpack_binary(shard["counts"], np.uint32)[0]
        sort_order = np.argsort(keys)
        keys = keys[sort_order]
        run_starts = np.flatnonzero(run_start_mask(keys))
        keys = keys[run_starts]
        counts = np.add.reduceat(counts[sort_order], run_starts, dtype=np.int64)
        is_unigram = keys & 1 == 1
        payload = (
            build_filter(keys, counts, bits_per_entry),
            keys[is_unigram],
            counts[is_unigram],
        )
        totals = int(counts[is_unigram].sum()), int(is_unigram.sum())
        shard_rows.append(
            (
                shard["shard"][0].as_py(),
                *(values.tobytes() for values in payload),
                *totals,
            )
        )
    return list(zip(*shard_rows))


def _bundle_shards(shards: Iterable[Sequence]) -> tuple[np.ndarray, ...]:
    """Concatenate shard rows for batched lookups. Unigram counts have low cardinality and are dictionary-encoded."""
    shard_ids, *payload = zip(*sorted(shards))
    bits, unigram_keys, counts = (
        np.frombuffer(b"".join(buffers), np.uint64) for buffers in payload
    )
    counts, codes = np.unique(np.append(counts.view(np.int64), 0), return_inverse=True)
    filter_offsets = lengths_to_offsets(
        [len(shard_filter) // bits.itemsize for shard_filter in payload[0]]
    )
    return (
        np.array(shard_ids),
        filter_offsets,
        bits,
        unigram_keys,
        codes[:-1].astype(np.min_scalar_type(len(counts))),
        counts,
    )


def _lookup_counts(
    bundles: Iterable[tuple], shard_count: int, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    shard_ids = _shard_ids(keys, shard_count)
    estimates = np.zeros(len(keys))
    exact_counts = np.zeros(len(keys), np.int64)
    for bundle_shard_ids, filter_offsets, bits, unigram_keys, codes, counts in bundles:
        starts = np.searchsorted(shard_ids, bundle_shard_ids)
        sizes = np.searchsorted(shard_ids, bundle_shard_ids, "right") - starts
        key_indices = concat_ranges(starts, sizes)
        unigram_indices = key_indices[keys[key_indices] & 1 == 1]
        estimates[key_indices] = estimate_counts(
            bits, keys[key_indices], filter_offsets, segment_ids(sizes)
        )
        exact_counts[unigram_indices] = counts[
            lookup_sorted(unigram_keys, codes, keys[unigram_indices])
        ]
    return estimates, exact_counts


def _broadcast_reader(model: LanguageModel) -> CountReader:
    """Build a count reader, broadcasting shards in small batches so the driver never holds the whole filter."""
    sc = model.shards.sparkSession.sparkContext
    shard_count = model.shard_count
    shard_rows = model.shards.toLocalIterator()
    broadcasts = []
    while batch := list(islice(shard_rows, _SHARDS_PER_BROADCAST)):
        broadcasts.append(sc.broadcast(_bundle_shards(batch)))
    return lambda keys: _lookup_counts(
        (bundle.value for bundle in broadcasts), shard_count, keys
    )


def _score_with_shuffle(
    docs: DataFrame, model: LanguageModel, score_fn: Callable
) -> DataFrame:
    """Score documents by shuffling one row of distinct n-grams per document group to each shard for count lookup."""
    order = model.order
    shard_count = model.shard_count

    def build_requests(group: pa.Table) -> pa.Table:
        shard_ids, keys, _ = _count_ngrams(
            order, shard_count, pa.concat_batches(group.to_batches())
        )
        group_ids = pa.repeat(group["group"][0], len(shard_ids))
        return pa.table(
            {"group": group_ids, "shard": shard_ids, "keys": keys.cast("binary")}
        )

    def probe_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bundles = []
        for batch in batches:
            for rows in (
                batch[shard_slice]
                for shard_slice in run_slices(batch["shard"].to_numpy())
            ):
                if rows["filter"][0].is_valid:
                    bundles, rows = [
                        _bundle_shards(
                            [[rows[name][0].as_py() for name in _SHARD_COLUMNS]]
                        )
                    ], rows[1:]
                keys, offsets = unpack_binary(rows["keys"], np.uint64)
                counts = [
                    pack_binary(values, offsets).cast("binary")
                    for values in _lookup_counts(bundles, shard_count, keys)
                ]
                yield pa.record_batch(
                    [rows["group"], rows["shard"], *counts],
                    ["group", "shard", "estimates", "exact"],
                )

    def score_group(group: pa.Table, group_responses: pa.Table) -> pa.Table:
        group_responses = pa.concat_batches(
            group_responses.sort_by("shard").to_batches()
        )
        counts = (
            unpack_binary(group_responses["estimates"], np.float64)[0],
            unpack_binary(group_responses["exact"], np.int64)[0],
        )
        scores = score_fn(pa.concat_batches(group.to_batches()), lambda _: counts)
        return pa.table([*group.columns, *scores], [*group.column_names, *_SCORE_TYPES])

    total_bytes = docs.agg(F.sum(estimate_row_bytes(docs))).first()[0] or 1
    grouped = docs.withColumn(
        "group",
        pmod(xxhash64(*DOCUMENT_KEY), lit(math.ceil(total_bytes / CHUNK_BYTES))),
    )
    requests = grouped.groupBy("group").applyInArrow(
        build_requests, "group bigint, shard bigint, keys binary"
    )
    # A shard's model row has a null group, so it sorts before the lookup requests for that shard.
    colocated = requests.unionByName(
        model.shards, allowMissingColumns=True
    ).repartition("shard")
    response_schema = "group bigint, shard bigint, estimates binary, exact binary"
    responses = colocated.sortWithinPartitions("shard", "group").mapInArrow(
        probe_shards, response_schema
    )
    schema = StructType([*grouped.schema, *as_schema(_SCORE_SCHEMA)])
    return (
        grouped.groupBy("group")
        .cogroup(responses.groupBy("group"))
        .applyInArrow(score_group, schema)
    )


def _score_chunk(
    order: int,
    tokens: int,
    distinct_tokens: int,
    smoothing: Smoothing,
    chunk: pa.RecordBatch,
    read: CountReader,
) -> list[np.ndarray]:
    text_ids, ends_by_order, keys = _extract_ngrams(chunk["text"], order)
    distinct_keys, key_indices = np.unique(np.concatenate(keys), return_inverse=True)
    estimates, exact_counts = read(distinct_keys)
    unigram_indices, *higher_order_indices = np.split(
        key_indices, np.cumsum([len(ends) for ends in ends_by_order[:-1]])
    )

    def smooth_unigrams(counts: np.ndarray) -> np.ndarray:
        return (counts + smoothing.added) / (
            tokens + smoothing.added * (distinct_tokens + 1)
        )

    lower_order_counts = np.minimum(estimates[unigram_indices], tokens)
    probabilities = smooth_unigrams(lower_order_counts)
    for ends, ngram_indices in zip(ends_by_order[1:], higher_order_indices):
        # For the chunk's first token, index -1 intentionally wraps to the last token, which is an end token.
        context_counts = lower_order_counts[ends - 1]
        # An n-gram cannot be more frequent than its prefix or suffix. Capping it corrects many false positives.
        counts = np.minimum(
            estimates[ngram_indices],
            np.minimum(context_counts, lower_order_counts[ends]),
        )
        weights = (
            smoothing.trust
            * context_counts
            / np.maximum(context_counts + smoothing.half_trust_count, 1)
        )
        probabilities[ends] += weights * (
            counts / np.maximum(context_counts, 1) - probabilities[ends]
        )
        lower_order_counts[ends] = counts

    def sum_by_text(values: np.ndarray | None) -> np.ndarray:
        return np.bincount(text_ids, values, len(chunk))

    known_counts = sum_by_text(exact_counts[unigram_indices] > 0).astype(np.int64)
    return [
        sum_by_text(None),
        known_counts,
        sum_by_text(np.log10(smooth_unigrams(exact_counts[unigram_indices]))),
        sum_by_text(np.log10(probabilities)),
    ]
