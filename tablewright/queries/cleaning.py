"""Data cleaning queries for raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from tablewright.operators import cleaning
from tablewright.operators.dedup import keep_first
from tablewright.operators.group_fences import compute_converged_fences
from tablewright.queries.inputs import (
    read_distinct_reviews,
    sales,
    create_scratch_output,
)
from tablewright.scratch import stage
from tablewright.tables import open_table


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean sales: drop metadata columns, deduplicate, trim strings, fill nulls and parse mixed-format dates."""
    return cleaning.clean(
        sales(spark, data_dir),
        remove_columns=["landed_at", "salesperson", "legacy_code"],
        fill={"notes": "", "payment_method": "Unknown", "quantity": 0},
        date_columns=["txn_date"],
    )


def drop_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export passengers without the ticket column or mostly null columns, and return the decision per column."""
    passengers = open_table(spark, data_dir, "passenger_manifest")
    output = create_scratch_output(spark, "narrowed")
    decisions = output.save_report(
        cleaning.plan_column_drops(passengers, 0.5, ["ticket", "lifeboat"]), "decisions"
    )
    output.export(
        cleaning.apply_column_drops(passengers, decisions), "passengers.parquet"
    )
    return decisions


def dedup_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate sales by customer and product, keeping the earliest by ``landed_at`` and counting dropped rows."""
    return keep_first(
        sales(spark, data_dir),
        ["customer_id", "product_id"],
        ["landed_at"],
        "rows_dropped",
    )


def coerce_review_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coerce review ratings to numbers and review dates to dates, flagging values that fail to parse."""
    reviews = read_distinct_reviews(spark, data_dir, "rating", "review_date")
    return cleaning.coerce_and_flag_invalid(
        reviews, {"rating": "rating_rejected"}, {"review_date": "date_rejected"}
    )


def fill_median_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing passenger ages and fares with the exact median, flagging imputed ages."""
    manifest = open_table(spark, data_dir, "passenger_manifest").select(
        "passenger_id", "age", "fare"
    )
    passengers = stage(manifest.distinct(), "passengers").frame
    return cleaning.fill_with_median(
        passengers.withColumn("age_filled", isnull("age")), ["age", "fare"]
    )


def remove_iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales whose quantity and unit price are both within their IQR fences."""
    inliers = cleaning.remove_iqr_outliers(
        sales(spark, data_dir), ["quantity", "unit_price"]
    )
    return inliers.select(
        "transaction_id", "product_id", "quantity", "unit_price", "total", "landed_at"
    )


def trim_outliers_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IQR fences for each event type after iterative outlier removal converges."""
    return compute_converged_fences(
        open_table(spark, data_dir, "events"), ["event_type"], "value"
    )
