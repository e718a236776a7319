"""Input readers and helpers shared by the queries."""

from pyspark.sql import DataFrame, SparkSession

from tablewright.scratch import scratch_path
from tablewright.sinks.output import OutputFolder
from tablewright.sources.api import get_latest_pages, explode_page_records, parse_pages
from tablewright.tables import INVENTORY_RECORD_SCHEMA, is_tiny, open_table


def sales(spark: SparkSession, data_dir: str, spread: bool = False) -> DataFrame:
    """Read the raw point-of-sale transactions, including duplicates."""
    return open_table(spark, data_dir, "store_transactions", spread)


def read_distinct_reviews(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read ``review_id`` and the given columns, one row per review. Source rows sharing an ID are exact duplicates."""
    reviews = (
        open_table(spark, data_dir, "product_reviews")
        .select("review_id", *columns)
        .distinct()
    )
    # Text processing is expensive relative to data size, so repartition small results to avoid a single task.
    if "review_text" in columns and is_tiny(spark, data_dir, "product_reviews"):
        return reviews.repartition(spark.sparkContext.defaultParallelism, "review_id")
    return reviews


def read_inventory_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and parse all stored inventory API responses."""
    return parse_pages(
        open_table(spark, data_dir, "fetched_responses", spread=True),
        INVENTORY_RECORD_SCHEMA,
    )


def read_inventory_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read inventory records from the latest valid response for each URL."""
    return explode_page_records(get_latest_pages(read_inventory_pages(spark, data_dir)))


def create_scratch_output(spark: SparkSession, label: str) -> OutputFolder:
    """Create an output folder in scratch space."""
    return OutputFolder(spark, scratch_path(spark, label))
