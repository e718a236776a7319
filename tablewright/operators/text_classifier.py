"""A lightweight text classifier, trained on existing labels, that labels the remaining rows without a model call.

It is multinomial naive Bayes over hashed words and word pairs. Training is one count by feature and label,
and scoring is a join with those weights and a sum, so both stay within Spark codegen and neither builds a
vector per row. Feature hashing bounds the size of the classifier regardless of vocabulary size.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_max,
    array_position,
    array_prepend,
    coalesce,
    col,
    get,
    lit,
    log,
    pmod,
    posexplode_outer,
    stack,
    when,
    xxhash64,
)

from tablewright.frames import collect_bounded
from tablewright.functions.columns import column, literal_at
from tablewright.operators.joins import join_dimension
from tablewright.operators.lexicon import words
from tablewright.scratch import Staged, measure, stage
from tablewright.session import run_concurrently

FEATURES = 2**18
MAX_LABELS = 1_000

# Every text has this feature exactly once, so its weights are the class priors.
_PRIOR_FEATURE = -1

# Weights are scaled to integers, so identical texts get identical scores regardless of summation order.
_WEIGHT_SCALE = 1_000_000


class Hyperparameters(NamedTuple):
    """Words up to ``pair_reach`` apart are paired, which distinguishes "not very good" from "very good"."""

    smoothing: float = 1.0
    pair_reach: int = 0


# Ties go to the earliest candidate, so the most expressive settings come first.
PARAM_GRID = tuple(
    Hyperparameters(smoothing, reach) for reach in (2, 0) for smoothing in (0.1, 1.0)
)


@dataclass(frozen=True)
class TextClassifier:
    """A trained classifier. ``weights`` has a row per observed feature, with one log probability per label."""

    labels: list[str]
    weights: Staged
    settings: Hyperparameters

    @classmethod
    def train(
        cls,
        examples: DataFrame,
        text_col: str,
        label_col: str,
        settings: Hyperparameters = Hyperparameters(),
    ) -> "TextClassifier":
        """Train on the rows where the string column ``label_col`` is not null."""
        labelled = (
            examples.filter(column(label_col).isNotNull())
            .select(column(text_col), column(label_col))
            .toDF("text", "label")
        )
        feature_counts = (
            _extract_features(labelled, "text", settings, "label")
            .groupBy("_feature", "label")
            .count()
        )
        staged = stage(
            feature_counts, "feature-counts", seen=approx_count_distinct("_feature")
        )
        is_prior = col("_feature") == _PRIOR_FEATURE
        per_label = staged.frame.groupBy("label").agg(
            F.sum(when(is_prior, col("count"))).alias("texts"),
            F.sum("count").alias("features"),
        )
        totals = sorted(collect_bounded(per_label, MAX_LABELS, "distinct labels"))

        alpha = settings.smoothing

        def compute_weight(total) -> Column:
            count = F.sum(when(col("label") == total.label, col("count")).otherwise(0))
            log_likelihood = log(
                (count + alpha) / (total.features + alpha * staged.metrics["seen"])
            )
            return (
                when(is_prior, math.log(total.texts)).otherwise(log_likelihood)
                * _WEIGHT_SCALE
            ).cast("long")

        labels = [total.label for total in totals]
        metadata = {"labels": labels, "settings": settings._asdict()}
        weights = (
            array(*map(compute_weight, totals))
            .cast("array<bigint>")
            .alias("_weights", metadata=metadata)
        )
        return cls(
            labels,
            stage(staged.frame.groupBy("_feature").agg(weights), "weights"),
            settings,
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TextClassifier":
        """Load a saved classifier."""
        weights = spark.read.parquet(str(path))
        metadata = weights.schema["_weights"].metadata
        return cls(
            metadata["labels"],
            measure(weights),
            Hyperparameters(**metadata["settings"]),
        )

    def save(self, path: str) -> None:
        """Save the classifier to a new path for later scoring."""
        self.weights.frame.write.parquet(str(path))

    def predict(self, df: DataFrame, text_col: str, *keys: str) -> DataFrame:
        """Return the keys, which must uniquely identify a row, and the most likely label as ``predicted``.

        The prediction is null only if the classifier had no training data.
        """
        weighted = join_dimension(
            _extract_features(df, text_col, self.settings, *keys),
            self.weights,
            ["_feature"],
        )
        label_scores = [
            F.sum(get("_weights", index)) for index in range(len(self.labels))
        ]
        scored = weighted.groupBy(*map(column, keys)).agg(
            array(*label_scores).cast("array<bigint>").alias("_scores")
        )
        best_index = array_position("_scores", array_max("_scores")).cast("int") - 1
        return scored.select(
            *map(column, keys), literal_at(self.labels, best_index).alias("predicted")
        )


def tune_hyperparameters(
    examples: DataFrame,
    key: str,
    text_col: str,
    label_col: str,
    candidates: Sequence[Hyperparameters] = PARAM_GRID,
) -> Hyperparameters:
    """Return the most accurate hyperparameters on an 80/20 train/validation split of the labelled examples."""
    labelled = examples.filter(column(label_col).isNotNull())
    is_validation = pmod(xxhash64(column(key)), lit(5)) == 0

    def count_correct(settings: Hyperparameters) -> int:
        classifier = TextClassifier.train(
            labelled.filter(~is_validation), text_col, label_col, settings
        )
        predictions = classifier.predict(
            labelled.filter(is_validation), text_col, key, label_col
        )
        return predictions.filter(col("predicted") == column(label_col)).count()

    scores = run_concurrently(
        examples.sparkSession,
        *[partial(count_correct, settings) for settings in candidates],
    )
    return candidates[scores.index(max(scores))]


def _extract_features(
    df: DataFrame, text_col: str, settings: Hyperparameters, *keep_cols: str
) -> DataFrame:
    """Return one row per occurrence of a feature in a text."""
    position = col("_position")
    word = col("_word")
    tokenized = df.select(
        *map(column, keep_cols),
        array_prepend(words(column(text_col)), "").alias("_words"),
    )
    unigram = when(position == 0, _PRIOR_FEATURE).otherwise(
        pmod(F.hash(word), lit(FEATURES))
    )
    word_pairs = [
        pmod(
            F.hash(word, coalesce(get("_words", position + distance), lit("."))),
            lit(FEATURES),
        )
        for distance in range(1, settings.pair_reach + 1)
    ]
    return tokenized.select(
        "*", posexplode_outer("_words").alias("_position", "_word")
    ).select(
        *map(column, keep_cols),
        stack(lit(1 + len(word_pairs)), unigram, *word_pairs).alias("_feature"),
    )
