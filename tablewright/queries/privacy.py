"""Queries for PII detection and redaction."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from tablewright.frames import report_per_table
from tablewright.models.call_log import get_detected_pii
from tablewright.models.offline import pattern_detection_provider
from tablewright.models.personal_data import (
    NOT_CHECKED,
    count_pii_findings,
    redact_with_model,
    summarize_pii_findings,
)
from tablewright.models.router import ModelRouter
from tablewright.operators import pii
from tablewright.operators.phrases import mask_phrases
from tablewright.plans.reviews import PERSONAL_COLUMNS
from tablewright.queries.inputs import read_distinct_reviews, create_scratch_output
from tablewright.tables import open_table, open_tables

AUDITED_TABLES = ("store_transactions", "product_reviews", "documents", "conversations")

# Patterns the offline model uses to detect names and addresses.
CONTEXTUAL_PII_PATTERNS = {
    "person": r"(?<=with )\p{Lu}\p{Ll}+ \p{Lu}\p{Ll}+",
    "address": r"[0-9]+ \p{Lu}\p{Ll}+ (?:Lane|Row|Weg|Quay), \p{Lu}\p{Ll}+",
}


def pii_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find emails, phone numbers, SSNs, card numbers and IP addresses in each review's text, name and email."""
    return pii.find_entities(
        read_distinct_reviews(spark, data_dir, *PERSONAL_COLUMNS),
        ["review_id"],
        PERSONAL_COLUMNS,
    )


def pii_redact_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact PII in each document and count the redactions."""
    documents = open_table(spark, data_dir, "documents", spread=True).select(
        "doc_id", "text"
    )
    return pii.redact(documents, count_column="redactions").withColumnRenamed(
        "text", "redacted_text"
    )


def pii_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the PII types in each text column of the audited tables, without exposing the values."""
    tables = open_tables(spark, data_dir, *AUDITED_TABLES, spread=True)
    return report_per_table(
        tables, lambda df: pii.summarize_entities(pii.find_entities(df))
    )


def pii_contextual_redaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact from each review all names and addresses that a model previously detected in any review."""
    phrases = get_detected_pii(
        open_table(spark, data_dir, "model_calls"), "review_text"
    )
    redacted_df = mask_phrases(
        read_distinct_reviews(spark, data_dir, "review_text"), "review_text", phrases
    )
    return redacted_df.withColumnRenamed("review_text", "redacted_text")


def model_pii_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each review's full text with a model and redact the findings across all reviews.

    The text of any review the model skips is withheld.
    """
    router = ModelRouter(
        pattern_detection_provider(
            CONTEXTUAL_PII_PATTERNS, declines="\N{FACE WITH LOOK OF TRIUMPH}"
        )
    )
    reviews = read_distinct_reviews(spark, data_dir, "review_text")
    redacted_df = redact_with_model(
        reviews,
        router,
        ["review_text"],
        withhold_unchecked=True,
        count_column="redactions",
    )
    findings = col("pii_found")
    is_withheld = count_pii_findings(findings, NOT_CHECKED) > 0
    output = create_scratch_output(spark, "personal-data")
    output.save_report(summarize_pii_findings(redacted_df, findings), "personal_data")
    output.save_report(
        redacted_df.filter(is_withheld).select("review_id"), "withheld_reviews"
    )
    return redacted_df.select(
        "review_id",
        when(~is_withheld, col("review_text")).alias("redacted_text"),
        "redactions",
        count_pii_findings(findings, "person").alias("persons"),
        count_pii_findings(findings, "address").alias("addresses"),
        is_withheld.alias("withheld"),
    )
