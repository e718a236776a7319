"""A quality classifier that needs no hand-made quality labels: heuristics teach it."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit, xxhash64

from tablewright.llm.label_model import fit_label_model
from tablewright.llm.linear_scorer import (
    LinearScorer,
    fit_scorer,
    score_texts,
    style_features,
    sample_training_data,
    vocabulary_features,
)
from tablewright.llm.text_signals import (
    WORD_PATTERN,
    compute_text_signals,
    standard_votes,
)
from tablewright.scratch import stage

MAX_TRAINING_ROWS = 20_000
MAX_TRAINING_BYTES = 32 * 2**20

# About 1 in 100,000 words reaches this evidence threshold by chance.
_MIN_FEATURE_EVIDENCE = 9.0


def train_quality_scorer(
    docs: DataFrame,
    labelling_functions: Mapping[str, Column] | None = None,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> LinearScorer:
    """Train a hashed linear scorer on the posterior labels of a weak-label model.

    Labelling functions are vote expressions over the output of ``compute_text_signals``. Their accuracies are estimated
    from all documents. The scorer is fitted on a sample capped by ``max_rows`` and ``max_bytes``, using each text's
    posterior probability of good quality as its soft label. Its features are words and word shapes, not the votes, so
    it also detects low-quality text that narrowly passes the heuristic thresholds. Texts with no words are excluded.
    """
    labelling_functions = labelling_functions or standard_votes()
    texts = _drop_blank_texts(docs.select(col("text").cast("string")))
    posterior = fit_label_model(
        compute_text_signals(texts), labelling_functions
    ).posterior(labelling_functions)
    sample = compute_text_signals(sample_training_data(texts, max_rows, max_bytes))
    return fit_scorer(sample.select("text", posterior.alias("target")), style_features)


def train_toxicity_scorer(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_bytes: int = MAX_TRAINING_BYTES,
) -> LinearScorer:
    """Train a hashed linear scorer on a bounded sample of documents with a ``toxic`` label (0 or 1) in ``labels``.

    Toxic text is often well written, so style heuristics cannot replace these labels. Null labels are dropped.
    At most ``max_rows`` labels are sampled and broadcast, so the corpus is scanned but never shuffled.
    """
    valid_labels = labels.select(
        "doc_id", col("toxic").cast("double").alias("target")
    ).dropna()
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), "target").limit(max_rows)
    texts = docs.select("doc_id", col("text").cast("string"))
    examples = stage(
        _drop_blank_texts(texts.join(broadcast(sampled_labels), "doc_id")).drop(
            "doc_id"
        ),
        "labelled-texts",
    ).frame
    sample = sample_training_data(examples, max_rows, max_bytes)
    return fit_scorer(
        sample, vocabulary_features, min_evidence=_MIN_FEATURE_EVIDENCE, step_size=2.0
    )


def classify_quality(
    docs: DataFrame,
    quality_scorer: LinearScorer,
    toxicity_scorer: LinearScorer | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Add quality_score, toxic_score (if a toxicity scorer is provided) and a ``kept`` flag.

    A document is kept if it has at least one word, its quality score is at least ``threshold``, and its toxic score is
    at most ``threshold``. Null and empty texts are therefore never kept. Each row is scored independently on its full
    text, so ids may be null and duplicate rows get identical results. Empty input returns an empty DataFrame.
    """
    scorers = {"quality_score": quality_scorer}
    keep_condition = coalesce(col("text").rlike(WORD_PATTERN), lit(False)) & (
        col("quality_score") >= threshold
    )
    if toxicity_scorer:
        scorers["toxic_score"] = toxicity_scorer
        keep_condition &= col("toxic_score") <= threshold
    return score_texts(docs, scorers).withColumn("kept", keep_condition)


def _drop_blank_texts(texts: DataFrame) -> DataFrame:
    return texts.filter(col("text").rlike(WORD_PATTERN))
