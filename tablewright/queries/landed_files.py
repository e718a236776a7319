"""Queries that ingest a landing folder of files with varying formats, headers and types."""

from pyspark.sql import DataFrame, SparkSession

from tablewright.frames import as_schema
from tablewright.models.offline import prefix_mapping_provider
from tablewright.models.router import ModelRouter
from tablewright.plans.intake import (
    ingest_with_schema_merge,
    ingest_delimited,
    ingest_folder,
    ingest_json,
    take_in_workbooks,
)
from tablewright.plans.mapping import run_mapping_job
from tablewright.scratch import scratch_path
from tablewright.sources.delimited import infer_file_column_types, parse_headers
from tablewright.tables import SALE_SCHEMA, open_table

TARGET_COLUMNS = (
    "sale_ref",
    "buyer_ref",
    "item_ref",
    "date",
    "quantity",
    "price",
    "total",
    "discount",
    "store",
)


def ingest_delimited_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest sales from all CSV and TSV files as strings, converting null tokens and flagging ragged rows."""
    return ingest_delimited(
        spark,
        _read_landed_files(spark, data_dir),
        as_schema(SALE_SCHEMA).names,
        scratch_path(spark, "delimited"),
    )


def ingest_json_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest sales from all JSON and NDJSON files, emitting a flagged row for each malformed file or line."""
    # JSON has a single number type, so a quantity may be fractional.
    schema = SALE_SCHEMA.replace("quantity bigint", "quantity double")
    records = ingest_json(
        spark, _read_landed_files(spark, data_dir), schema, scratch_path(spark, "json")
    )
    return records.drop("file_name", "malformed_text")


def ingest_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest typed sales from all sheets of each valid workbook, parsing both serial dates and date strings."""
    workbooks = open_table(
        spark, data_dir, "landed_workbooks", spread=True
    ).withColumnRenamed("workbook_id", "scan_id")
    schema = SALE_SCHEMA.replace("txn_date string", "txn_date date")
    records = take_in_workbooks(
        spark, workbooks, schema, scratch_path(spark, "workbooks")
    )
    return records.withColumnRenamed("scan_id", "workbook_id").drop("file_name")


def landing_folder_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all landed files into one table without a predefined schema, and report the outcome for each file."""
    return ingest_folder(
        spark, _read_landed_files(spark, data_dir), scratch_path(spark, "landing")
    ).drop("file_name")


def target_mapping_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a model to map each delimited file's columns to the target columns, and return the mapped records."""
    router = ModelRouter(
        prefix_mapping_provider({"TX": "sale_ref", "CU": "buyer_ref", "PR": "item_ref"})
    )
    return run_mapping_job(
        spark,
        _read_landed_files(spark, data_dir),
        TARGET_COLUMNS,
        scratch_path(spark, "mapping"),
        router,
    )


def normalize_header_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delimited file's column headers with their normalized snake_case names."""
    return parse_headers(open_table(spark, data_dir, "landed_files"))


def infer_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each delimited file from all of its values."""
    return infer_file_column_types(_read_landed_files(spark, data_dir)).drop(
        "column_name"
    )


def union_drifted_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all delimited files into one typed table and describe the merged schema."""
    return ingest_with_schema_merge(
        spark, _read_landed_files(spark, data_dir), scratch_path(spark, "combined")
    )


def _read_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_table(spark, data_dir, "landed_files", spread=True)
