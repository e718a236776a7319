"""Logistic regression over hashed text features."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, octet_length, pmod, xxhash64

from tablewright.llm.arrays import lengths_to_offsets, segment_ids, mix64, count_values
from tablewright.llm.batches import (
    append_columns,
    map_chunks,
    pack_binary,
    unpack_binary,
)
from tablewright.llm.corpus import isolate_inputs, restore_columns
from tablewright.llm.words import ALPHANUMERIC, Words

BUCKET_BITS = 20
BUCKETS = 2**BUCKET_BITS

_MINIBATCH_SIZE = 32
_MIN_STEPS = 300
_SAMPLE_RANGE = 2**40


@dataclass(frozen=True)
class Features:
    """A sparse matrix in CSR format: row ``i`` has the buckets and values in ``bounds[i]:bounds[i + 1]``."""

    bounds: np.ndarray
    buckets: np.ndarray
    values: np.ndarray

    @classmethod
    def counted(
        cls, row_ids: np.ndarray, hashes: np.ndarray, row_count: int
    ) -> "Features":
        """Build a feature matrix by counting hashes per row and bucket."""
        cell_keys, counts = count_values(
            row_ids << BUCKET_BITS | (hashes >> 64 - BUCKET_BITS).view(np.int64)
        )
        offsets = np.searchsorted(cell_keys, np.arange(row_count + 1) << BUCKET_BITS)
        return cls(
            offsets,
            (cell_keys & BUCKETS - 1).astype(np.int32),
            counts.astype(np.float32),
        )

    def rows(self, start: int, stop: int) -> "Features":
        offsets = self.bounds[start : stop + 1]
        return Features(
            offsets - offsets[0],
            self.buckets[offsets[0] : offsets[-1]],
            self.values[offsets[0] : offsets[-1]],
        )

    def per_cell(self, row_values: np.ndarray) -> np.ndarray:
        return np.repeat(row_values, np.diff(self.bounds))

    def probabilities(self, weights: np.ndarray, bias: float) -> np.ndarray:
        row_sizes = np.diff(self.bounds)
        margins = bias + np.bincount(
            segment_ids(row_sizes), weights[self.buckets] * self.values, len(row_sizes)
        )
        return 0.5 + 0.5 * np.tanh(margins / 2)


Featuriser = Callable[[pa.Array], Features]


def style_features(texts: pa.Array) -> Features:
    """Extract length-normalized style features: the square root of each word's and word shape's relative frequency.

    A shape encodes the classes of a word's first two bytes, its last byte, and whether it repeats the previous word.
    """
    words = Words.of(texts)
    hashes = words.hashes()
    row_ids = segment_ids(words.counts)
    is_repeated = np.zeros(len(hashes), bool)
    is_repeated[1:] = (hashes[1:] == hashes[:-1]) & (row_ids[1:] == row_ids[:-1])
    first_byte, second_byte, last_byte = (
        words.data[positions].astype(np.uint64)
        for positions in (words.starts, words.starts + 1, words.stops - 1)
    )
    shapes = np.where(
        is_repeated,
        1,
        1 << 16 | first_byte >> 5 << 12 | second_byte >> 5 << 8 | last_byte,
    )
    features = Features.counted(
        np.tile(row_ids, 2), np.concatenate([hashes, mix64(shapes)]), len(texts)
    )
    return Features(
        features.bounds,
        features.buckets,
        np.sqrt(features.values / features.per_cell(words.counts), dtype=np.float32),
    )


def vocabulary_features(texts: pa.Array) -> Features:
    """Extract binary bag-of-words features, ignoring case and punctuation, without length normalization."""
    words = Words.of(texts, ALPHANUMERIC, fold_case=True)
    features = Features.counted(segment_ids(words.counts), words.hashes(), len(texts))
    return Features(features.bounds, features.buckets, np.ones_like(features.values))


@dataclass(frozen=True)
class LinearScorer:
    """A linear model with one weight per hash bucket, so its size is fixed regardless of the corpus."""

    featuriser: Featuriser
    weights: np.ndarray
    bias: float


def sample_training_data(texts: DataFrame, max_rows: int, max_bytes: int) -> DataFrame:
    """Deterministically sample at most ``max_rows`` distinct rows, at a rate targeting ``max_bytes`` of text."""
    row_count, text_bytes = texts.agg(count("*"), F.sum(octet_length("text"))).first()
    fraction = min(1.0, max_rows / max(row_count, 1), max_bytes / (text_bytes or 1))
    sample_hash = pmod(xxhash64("text"), lit(_SAMPLE_RANGE))
    candidates = (
        texts.filter(sample_hash < fraction * _SAMPLE_RANGE)
        .distinct()
        .withColumn("draw", sample_hash)
    )
    sample = candidates.orderBy("draw", *texts.columns).limit(max_rows).drop("draw")
    return sample.repartition(texts.sparkSession.sparkContext.defaultParallelism)


def fit_scorer(
    examples: DataFrame,
    featuriser: Featuriser,
    min_evidence: float = 0.0,
    epochs: int = 4,
    step_size: float = 0.5,
) -> LinearScorer:
    """Fit a scorer with AdaGrad on ``sample_training_data`` output containing ``text`` and a ``target`` probability.

    Use a positive ``min_evidence`` when a few predictive features determine the target. Only buckets associated with
    high targets by at least that log-likelihood ratio then get a weight. With no examples, every score is 0.5.
    """
    features, targets = _collect_features(examples, featuriser)
    base_rate = (targets.sum() + 0.5) / (len(targets) + 1)
    if min_evidence:
        is_selected = (
            _log_likelihood_ratios(features, targets, base_rate)[features.buckets]
            >= min_evidence
        )
        features = Features(
            lengths_to_offsets(is_selected)[features.bounds],
            features.buckets[is_selected],
            features.values[is_selected],
        )

    weights = np.zeros(BUCKETS)
    grad_sq_sums = np.full(BUCKETS, 0.1)
    bias = float(np.log(base_rate / (1 - base_rate)))
    bias_grad_sq_sum = 1.0
    batch_starts = range(0, len(targets), _MINIBATCH_SIZE)
    for start in np.resize(
        batch_starts, max(epochs * len(batch_starts), _MIN_STEPS) if batch_starts else 0
    ):
        batch = features.rows(start, start + _MINIBATCH_SIZE)
        errors = (
            batch.probabilities(weights, bias)
            - targets[start : start + _MINIBATCH_SIZE]
        )
        gradients = batch.per_cell(errors) * batch.values
        np.add.at(grad_sq_sums, batch.buckets, gradients**2)
        np.add.at(
            weights,
            batch.buckets,
            -step_size * gradients / np.sqrt(grad_sq_sums[batch.buckets]),
        )
        bias_grad_sq_sum += errors @ errors
        bias -= step_size * errors.sum() / np.sqrt(bias_grad_sq_sum)
    return LinearScorer(featuriser, weights.astype(np.float32), float(bias))


def score_texts(docs: DataFrame, scorers: Mapping[str, LinearScorer]) -> DataFrame:
    """Add a probability column per named scorer, scoring each full ``text`` in one scan. Null is scored as empty."""
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(
        [scorer.weights for scorer in scorers.values()]
    )
    models = [(scorer.featuriser, scorer.bias) for scorer in scorers.values()]

    def score_chunk(chunk: pa.RecordBatch) -> list[np.ndarray]:
        return [
            featuriser(chunk["text"]).probabilities(weights, bias)
            for (featuriser, bias), weights in zip(models, broadcast_weights.value)
        ]

    schema = ", ".join(f"{name} double" for name in scorers)
    return restore_columns(
        append_columns(isolate_inputs(docs, text="string"), score_chunk, schema),
        docs,
        *scorers,
    )


def _collect_features(
    examples: DataFrame, featuriser: Featuriser
) -> tuple[Features, np.ndarray]:
    def extract_features(chunk: pa.RecordBatch) -> list:
        features = featuriser(chunk["text"])
        return [
            pack_binary(features.buckets, features.bounds),
            pack_binary(features.values, features.bounds),
            chunk["target"],
            chunk["turn"],
        ]

    with_sort_key = examples.select(
        "text", "target", xxhash64("target", "text").alias("turn")
    )
    features_df = map_chunks(
        with_sort_key,
        extract_features,
        "buckets binary, values binary, target double, turn bigint",
    )
    table = features_df.toArrow().sort_by("turn")
    buckets, offsets = unpack_binary(table["buckets"].combine_chunks(), np.int32)
    values, _ = unpack_binary(table["values"].combine_chunks(), np.float32)
    return Features(offsets, buckets, values), table["target"].to_numpy()


def _log_likelihood_ratios(
    features: Features, targets: np.ndarray, base_rate: float
) -> np.ndarray:
    """Compute each bucket's log-likelihood ratio for its rows having a mean target above the base rate."""
    row_counts = np.bincount(features.buckets, minlength=BUCKETS)
    target_sums = np.bincount(features.buckets, features.per_cell(targets), BUCKETS)
    rate = (target_sums / np.maximum(row_counts, 1)).clip(base_rate, 1 - 1e-9)
    return target_sums * np.log(rate / base_rate) + (row_counts - target_sums) * np.log(
        (1 - rate) / (1 - base_rate)
    )
