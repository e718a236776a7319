"""Queries for data quality scores and cleaning recommendations."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tablewright.frames import report_per_table
from tablewright.functions.text import trim_whitespace
from tablewright.models.commentary import (
    advise_with_model,
    summarize_columns,
    narrate_quality,
)
from tablewright.models.offline import (
    profile_description_provider,
    quality_summary_provider,
)
from tablewright.models.router import ModelRouter
from tablewright.operators.advice import recommend_transforms
from tablewright.operators.quality import (
    find_quality_issues,
    compute_quality_scores,
    build_scorecard,
)
from tablewright.plans.integration import with_product_details
from tablewright.plans.sales import publish_with_quality_gate
from tablewright.queries.inputs import sales
from tablewright.scratch import scratch_path, stage
from tablewright.tables import open_table, open_tables

# Measure freshness against a fixed reporting date so that scores are reproducible.
AS_OF = dt.datetime(2026, 6, 30, tzinfo=dt.UTC)

INSPECTED_TABLES = (
    "product_reviews",
    "product_catalog",
    "passenger_manifest",
    "store_transactions",
)
ADVISED_TABLES = ("product_reviews", "passenger_manifest")


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the sales on five quality dimensions and compute the weighted overall score."""
    return build_scorecard(
        compute_quality_scores(sales(spark, data_dir, spread=True), AS_OF)
    )


def quality_issue_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nulls, padding, mixed casing, extreme and negative values in each column of the raw tables."""
    return report_per_table(
        open_tables(spark, data_dir, *INSPECTED_TABLES, spread=True),
        find_quality_issues,
    )


def quality_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each store's feed independently to identify sources of bad data."""
    return compute_quality_scores(
        sales(spark, data_dir, spread=True),
        AS_OF,
        {"store": trim_whitespace(col("store_location"))},
    )


def quality_gated_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quality scores before and after cleaning; publish the cleaned sales only if they score at least 70."""
    return publish_with_quality_gate(
        sales(spark, data_dir, spread=True), scratch_path(spark, "publication"), AS_OF
    )


def transform_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend prioritized cleaning steps for the reviews and passenger manifest from profiling statistics."""
    return report_per_table(
        open_tables(spark, data_dir, *ADVISED_TABLES, spread=True), recommend_transforms
    )


def model_dataset_advice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a model to recommend transformations, validations and a target schema for sales joined to the catalog."""
    joined_df = with_product_details(
        sales(spark, data_dir, spread=True),
        open_table(spark, data_dir, "product_catalog"),
    )
    # Stage the join result: the summary scans it several times, and each scan would otherwise repeat the shuffle.
    summary = summarize_columns(
        stage(joined_df, "merged-sales").frame, "transaction_id"
    )
    router = ModelRouter(profile_description_provider())
    return advise_with_model(
        summary, "merged_sales", router, "Monthly revenue reporting by product category"
    )


def quality_narrative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales quality scores with a model-generated summary, critical issues and recommendations."""
    scores = compute_quality_scores(sales(spark, data_dir, spread=True), AS_OF)
    return narrate_quality(
        scores, "store_transactions", ModelRouter(quality_summary_provider())
    )
