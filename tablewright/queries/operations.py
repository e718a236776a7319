"""Queries for load auditing, export verification and run history."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, isnull, length, lit

from tablewright.frames import union_all
from tablewright.operators.history import lineage, summarize_runs
from tablewright.plans.sales import load_valid_sales
from tablewright.queries.inputs import sales, create_scratch_output
from tablewright.scratch import scratch_path
from tablewright.session import run_concurrently
from tablewright.sinks.files import SPARK_FORMATS, read_export
from tablewright.tables import open_table


def step_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid sales and return each step's status, row counts and changed columns."""
    return load_valid_sales(
        sales(spark, data_dir), scratch_path(spark, "audited-load")
    ).select(
        "step_no",
        "step_name",
        "step_type",
        "status",
        "rows_in",
        "rows_out",
        "columns_added",
        "columns_removed",
        "duration_seconds",
    )


def export_file_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the sales in every format with compression, then read each export back and return its control totals."""
    sales_df = sales(spark, data_dir)
    output = create_scratch_output(spark, "exports")
    export_tasks = [
        partial(output.export, sales_df, f"sales.{suffix}", compress=True)
        for suffix in SPARK_FORMATS
    ]
    exports = run_concurrently(spark, *export_tasks)
    return union_all(
        read_export(spark, export.path, sales_df.schema).agg(
            lit(export.file_format).alias("file_format"),
            lit(export.rows).cast("long").alias("rows_written"),
            count("*").alias("rows_read"),
            count_if(isnull("notes")).alias("null_notes"),
            count_if(col("notes") == "").alias("empty_notes"),
            coalesce(F.sum(length("notes")), lit(0)).alias("notes_chars"),
            coalesce(F.sum("quantity"), lit(0)).alias("quantity_sum"),
            F.max("landed_at").alias("last_landed_at"),
            lit(export.size_kb).alias("size_kb"),
        )
        for export in exports
    )


def column_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the steps that added or removed each column of each job, across all past runs."""
    return lineage(open_table(spark, data_dir, "step_runs"))


def run_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status, rows processed, duration, model call count and token usage of each past run."""
    return summarize_runs(
        open_table(spark, data_dir, "step_runs"),
        open_table(spark, data_dir, "model_calls"),
    )
