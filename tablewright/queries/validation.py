"""Queries that validate raw tables against rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, length

from tablewright.functions.text import EMAIL_PATTERN, is_full_match
from tablewright.models.judgements import (
    summarize_semantic_validation,
    validate_semantically,
)
from tablewright.models.offline import passenger_validation_provider
from tablewright.models.router import ModelRouter
from tablewright.operators.merging import find_unmatched_keys
from tablewright.operators.validation import (
    Validation,
    column_rule,
    no_dominant_value,
    no_missing_days,
    unique,
    verdict,
)
from tablewright.plans.sales import ROW_CHECKS, TOTAL_CHECK
from tablewright.plans.screening import split_valid_and_rejected
from tablewright.queries.inputs import sales, create_scratch_output
from tablewright.scratch import scratch_path
from tablewright.tables import open_table

REVIEW_RULES = (
    column_rule(
        "email_shape", "email", lambda email: is_full_match(email, EMAIL_PATTERN)
    ),
    column_rule("rating_stars", "rating", "rating IN ('1', '2', '3', '4', '5')"),
    column_rule(
        "known_language", "lang", lambda lang: lang.isin("en", "es", "fr", "de")
    ),
    column_rule(
        "text_length", "review_text", lambda text: length(text).between(1, 5000)
    ),
    column_rule("broken_rule", "rating", "rating <= highest_rating"),
    column_rule(
        "phone_shape", "phone", lambda phone: is_full_match(phone, r"[0-9 +()-]{7,}")
    ),
)


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sales failing each not-null, uniqueness, range and total check; save the report and overall result."""
    output = create_scratch_output(spark, "validation")
    validation = Validation(
        sales(spark, data_dir), [*ROW_CHECKS, unique("transaction_id"), TOTAL_CHECK]
    )
    report = output.save_report(validation.report(), "checks")
    output.save_report(verdict(report), "verdict")
    return report.withColumn("passed", col("outcome") == "passed").drop(
        "outcome", "message"
    )


def validation_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the sales into valid and quarantined rows; return the quarantined rows with their rejection reasons."""
    return split_valid_and_rejected(
        sales(spark, data_dir), ROW_CHECKS, scratch_path(spark, "quarantine")
    ).quarantine


def custom_rule_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag reviews that violate custom rules and return each rule's outcome.

    One rule cannot be evaluated and another targets a missing column; the remaining rules still run.
    """
    validation = Validation(
        open_table(spark, data_dir, "product_reviews"), REVIEW_RULES, trial=True
    )
    create_scratch_output(spark, "rule-checks").export(
        validation.marked(), "marked_reviews.parquet"
    )
    rule_results = validation.report().filter(col("check_name") != "marked_rows")
    return rule_results.select(
        col("check_name").alias("rule_name"), "column_name", "outcome", "failed_rows"
    )


def whole_table_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report sales with duplicate IDs, product skew and missing days; save the findings and overall result."""
    checks = [
        unique("transaction_id", mark=True),
        no_dominant_value("dominant_product", "product_id", max_percent=5),
        no_missing_days("missing_days", "landed_at"),
    ]
    output = create_scratch_output(spark, "table-checks")
    findings = Validation(sales(spark, data_dir), checks).findings(
        "transaction_id", "landed_at"
    )
    report = output.save_report(findings, "findings")
    output.save_report(
        report.agg((count("*") == 0).alias("is_valid"), count("*").alias("findings")),
        "verdict",
    )
    return report


def unknown_product_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product IDs in sales and reviews that are missing from the catalog, flagging any that match when trimmed."""
    referencing_tables = {
        "sale_rows": sales(spark, data_dir),
        "review_rows": open_table(spark, data_dir, "product_reviews"),
    }
    return find_unmatched_keys(
        referencing_tables, open_table(spark, data_dir, "product_catalog"), "product_id"
    )


def semantic_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each passenger record with a model, save the overall result and return the findings."""
    findings = validate_semantically(
        open_table(spark, data_dir, "passenger_manifest"),
        ["passenger_id"],
        ModelRouter(passenger_validation_provider()),
        context="Passengers of a ship. sibsp counts siblings and spouses aboard, parch parents and children.",
    )
    create_scratch_output(spark, "semantic-validation").save_report(
        summarize_semantic_validation(findings), "verdict"
    )
    return findings
