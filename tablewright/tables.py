"""Schemas and readers for the tables used by the jobs and queries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from tablewright import paths

SALE_SCHEMA = (
    "transaction_id string, txn_date string, customer_id string, product_id string, quantity bigint, "
    "unit_price double, total double, payment_method string, store_location string, salesperson string, "
    "notes string"
)
LANDED_SALE_SCHEMA = f"{SALE_SCHEMA}, landed_at timestamp"
PRODUCT_SCHEMA = "product_id string, product_name string, category string, price double, description string, sku string"
REVIEW_SCHEMA = (
    "review_id string, product_id string, customer_name string, email string, rating string, "
    "review_text string, review_date string, lang string"
)
PASSENGER_SCHEMA = (
    "passenger_id bigint, survived bigint, pclass bigint, full_name string, sex string, age double, "
    "sibsp bigint, parch bigint, ticket string, fare double, cabin string, embarked string"
)
INVENTORY_RECORD_SCHEMA = (
    "item_code string, item_name string, stock_qty bigint, unit_cost double, warehouse string, "
    "last_updated string"
)
TEXT_FILE_SCHEMA = (
    "file_id bigint, file_name string, content string, landed_at timestamp"
)
SCAN_SCHEMA = "scan_id bigint, file_name string, content binary, modified_at timestamp"
RESPONSE_SCHEMA = "response_id bigint, url string, content_type string, status_code int, body string, fetched_at timestamp"
MODEL_CALL_SCHEMA = (
    "call_id bigint, run_id bigint, task string, provider string, model_name string, prompt string, "
    "system_prompt string, temperature double, review_ids array<string>, reply string, input_tokens bigint, "
    "output_tokens bigint, latency_ms double, error_text string, called_at timestamp"
)

TABLE_SCHEMAS = {
    "store_transactions": LANDED_SALE_SCHEMA,
    "product_catalog": PRODUCT_SCHEMA,
    "product_reviews": REVIEW_SCHEMA,
    "passenger_manifest": PASSENGER_SCHEMA,
    "landed_files": TEXT_FILE_SCHEMA,
    "invoice_files": SCAN_SCHEMA,
    "fetched_responses": RESPONSE_SCHEMA,
    "model_calls": MODEL_CALL_SCHEMA,
}

# Per-core size thresholds: Spark creates too few input splits below the first, and always enough above the second.
_TINY_BYTES = 2 * 2**20
_LARGE_BYTES = 128 * 2**20


def open_table(
    spark: SparkSession, data_dir: str, name: str, spread: bool = False
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory.

    Set ``spread`` when doing expensive per-row work before the first shuffle: a table with too few row
    groups to occupy half the cores is repartitioned across all of them. Other tables keep their partitioning.
    """
    reader = (
        spark.read.schema(TABLE_SCHEMAS[name]) if name in TABLE_SCHEMAS else spark.read
    )
    table = reader.parquet(_path(data_dir, name))
    cores = spark.sparkContext.defaultParallelism
    if not spread or _bytes_per_core(spark, data_dir, name) > _LARGE_BYTES:
        return table
    if is_tiny(spark, data_dir, name):
        return table.repartition(cores)
    # Every file has at least one row group, so only run a job to count non-empty partitions when there are few files.
    has_few_files = 2 * len(table.inputFiles()) < cores
    if (
        has_few_files
        and 2 * table.select(spark_partition_id()).distinct().count() < cores
    ):
        return table.repartition(cores)
    return table


def is_tiny(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether a table is so small that Spark would leave most cores idle while processing it."""
    return _bytes_per_core(spark, data_dir, name) < _TINY_BYTES


def open_tables(
    spark: SparkSession, data_dir: str, *names: str, spread: bool = False
) -> dict[str, DataFrame]:
    """Read several tables into a dict keyed by name."""
    return {name: open_table(spark, data_dir, name, spread) for name in names}


def _path(data_dir: str, name: str) -> str:
    return paths.join(data_dir, f"{name}.parquet")


def _bytes_per_core(spark: SparkSession, data_dir: str, name: str) -> float:
    return (
        paths.size_bytes(spark, _path(data_dir, name))
        / spark.sparkContext.defaultParallelism
    )
