"""Data profiling queries: column statistics, sample values, semantic types and relationships."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from tablewright.frames import report_per_table
from tablewright.functions.dates import utc_month
from tablewright.models.commentary import summarize_columns, describe_profile
from tablewright.models.offline import profile_description_provider
from tablewright.models.router import ModelRouter
from tablewright.operators import profiling
from tablewright.operators.overlap import find_relationships
from tablewright.operators.running_profile import IncrementalProfile
from tablewright.queries.inputs import sales, create_scratch_output
from tablewright.scratch import scratch_path
from tablewright.tables import open_table, open_tables

SCORED_TABLES = (
    "customer",
    "orders",
    "lineitem",
    "events",
    "product_reviews",
    "product_catalog",
    "passenger_manifest",
)
PRODUCT_TABLES = ("store_transactions", "product_reviews", "product_catalog")


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact null and distinct counts, range, mean, standard deviation and quality score per sales column."""
    return profiling.profile_columns(sales(spark, data_dir, spread=True)).drop(
        "row_count"
    )


def dataset_profile_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overall score and lowest-scoring column of each table in ``SCORED_TABLES``."""
    tables = open_tables(spark, data_dir, *SCORED_TABLES, spread=True)
    return report_per_table(
        tables, lambda df: profiling.score_dataset(profiling.score_columns(df))
    )


def column_sample_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five non-null values of each review column, ordered by review ID."""
    return profiling.sample_values(
        open_table(spark, data_dir, "product_reviews"), "review_id"
    )


def semantic_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each text column of the product tables as email, date, number, ID, category or free text."""
    return report_per_table(
        open_tables(spark, data_dir, *PRODUCT_TABLES, spread=True),
        profiling.infer_semantic_types,
    )


def column_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find text columns in the product tables with at least half their distinct values in another table's column."""
    return find_relationships(
        open_tables(spark, data_dir, *PRODUCT_TABLES, spread=True)
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the sales in a single scan, using approximate distinct counts and percentiles."""
    return profiling.approx_profile(sales(spark, data_dir))


def incremental_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative sales profile for each ingestion month by merging stored monthly summaries."""
    profile = IncrementalProfile(spark, scratch_path(spark, "monthly-summaries"))
    profile.record(
        sales(spark, data_dir),
        utc_month(col("landed_at")),
        ["customer_id", "transaction_id", "total"],
    )

    def get_column_stat(column_name: str, stat: str) -> Column:
        return F.max(when(col("column_name") == column_name, col(stat)))

    return (
        profile.cumulative()
        .groupBy(col("period").alias("landed_month"))
        .agg(
            F.max("row_count").alias("row_count"),
            get_column_stat("customer_id", "null_count").alias("null_customers"),
            *[
                get_column_stat("total", f"{stat}_value").alias(f"{stat}_total")
                for stat in ("min", "max", "mean", "std")
            ],
            get_column_stat("customer_id", "approx_distinct").alias("approx_customers"),
            get_column_stat("transaction_id", "approx_distinct").alias(
                "approx_transactions"
            ),
        )
    )


def profile_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe each sales column with a model, deducting ten points from its quality score per reported issue."""
    summary = summarize_columns(sales(spark, data_dir, spread=True), "transaction_id")
    descriptions = describe_profile(
        summary, "store_transactions", ModelRouter(profile_description_provider())
    )
    create_scratch_output(spark, "descriptions").save_report(
        descriptions.dataset, "dataset"
    )
    return descriptions.columns.select(
        "column_name",
        "data_type",
        "semantic_type",
        "description",
        "issues",
        "quality_score",
    )
