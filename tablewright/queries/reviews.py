"""Queries that label reviews with a lexicon, a model, or a classifier trained on existing labels."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, create_map, isnotnull, lit, lower, when

from tablewright.functions.text import parse_number, trim_whitespace
from tablewright.models.call_log import get_latest_answers
from tablewright.models.enrichment import summarize_truncation, enrich_text
from tablewright.models.offline import (
    lexicon_enrichment_provider,
    first_sentence_provider,
)
from tablewright.models.router import ModelRouter
from tablewright.operators.lexicon import label_with_lexicon
from tablewright.operators.profiling import value_distribution
from tablewright.operators.validation import rating_conflict
from tablewright.plans.learning import train_and_predict
from tablewright.plans.reviews import LABEL_COLUMNS
from tablewright.queries.inputs import read_distinct_reviews, create_scratch_output
from tablewright.scratch import scratch_path
from tablewright.tables import open_table

# Maximum characters per review in an enrichment request, to cap the cost of each request.
REQUEST_CHARS = 500

LANGUAGES = ("en", "es", "fr", "de")
SENTIMENT_BY_STARS = {
    "1": "negative",
    "2": "negative",
    "3": "neutral",
    "4": "positive",
    "5": "positive",
}


def lexicon_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each review's sentiment, entities, topic and language using only the lexicon."""
    reviews = read_distinct_reviews(spark, data_dir, "review_text")
    return label_with_lexicon(
        reviews,
        "review_id",
        "review_text",
        open_table(spark, data_dir, "lexicon_terms"),
    )


def review_distributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the reviews for each sentiment, topic and language, ranked by descending frequency."""
    counts = value_distribution(lexicon_enrichment(spark, data_dir), LABEL_COLUMNS)
    return counts.withColumnRenamed("row_count", "review_count")


def model_review_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each review with a model, truncating its text to 500 characters in the request."""
    return _build_enriched_reviews(spark, data_dir, REQUEST_CHARS)


def whole_text_review_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each review with a model, without truncating its text."""
    return _build_enriched_reviews(spark, data_dir, None)


def review_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each review's full text in one sentence with a model.

    The summary is empty if the text or the model response is missing.
    """
    reviews = read_distinct_reviews(spark, data_dir, "review_text")
    router = ModelRouter(first_sentence_provider())
    return enrich_text(reviews, "review_text", router, ["summary"]).drop("review_text")


def rating_sentiment_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reviews whose star rating contradicts their latest model-assigned sentiment."""
    labels = get_latest_answers(
        open_table(spark, data_dir, "model_calls"), "sentiment_label", "unknown"
    )
    labelled_df = read_distinct_reviews(spark, data_dir, "product_id", "rating").join(
        labels, "review_id"
    )
    conflict = rating_conflict(col("rating"), col("sentiment_label"))
    flagged_df = labelled_df.withColumns(
        {"rating": parse_number(trim_whitespace(col("rating"))), "conflict": conflict}
    )
    return flagged_df.filter(isnotnull("conflict"))


def learned_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each review's sentiment with a text classifier trained on labels derived from star ratings."""
    rating = trim_whitespace(col("rating"))
    label = create_map(
        *[lit(item) for pair in SENTIMENT_BY_STARS.items() for item in pair]
    )[rating]
    return _train_and_predict(
        read_distinct_reviews(spark, data_dir, "review_text", "rating"), label
    )


def learned_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on the declared languages, predict each review's language, and impute missing or invalid values."""
    declared_lang = lower(trim_whitespace(col("lang")))
    label = when(declared_lang.isin(*LANGUAGES), declared_lang)
    predictions = _train_and_predict(
        read_distinct_reviews(spark, data_dir, "review_text", "lang"), label
    )
    return predictions.withColumn("filled_lang", coalesce("label", "predicted"))


def learned_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each review's category with a classifier trained on existing model-assigned categories."""
    categories = get_latest_answers(
        open_table(spark, data_dir, "model_calls"), "category", ""
    )
    reviews = read_distinct_reviews(spark, data_dir, "review_text").join(
        categories, "review_id", "left"
    )
    return _train_and_predict(reviews, col("category"))


def _build_enriched_reviews(
    spark: SparkSession, data_dir: str, max_chars: int | None
) -> DataFrame:
    router = ModelRouter(
        lexicon_enrichment_provider(open_table(spark, data_dir, "lexicon_terms"))
    )
    enriched_df = enrich_text(
        read_distinct_reviews(spark, data_dir, "review_text"),
        "review_text",
        router,
        max_chars=max_chars,
    )
    output = create_scratch_output(spark, "enrichment")
    output.save_report(router.take_calls(spark), "model_calls")
    if max_chars is not None:
        output.save_report(
            summarize_truncation(enriched_df, "review_text", max_chars), "cut_texts"
        )
    return enriched_df.drop("review_text")


def _train_and_predict(reviews: DataFrame, label: Column) -> DataFrame:
    """Train a classifier and predict ``label``, holding out reviews whose ID ends in 0 or 5 (about 20%)."""
    is_holdout = col("review_id").rlike(r"[05]\z")
    examples = reviews.select(
        "review_id", "review_text", is_holdout.alias("held_out"), label.alias("label")
    )
    return train_and_predict(
        examples,
        "review_id",
        "review_text",
        scratch_path(reviews.sparkSession, "classifier"),
    )
