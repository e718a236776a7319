"""Point-of-sale jobs: analytics, a resumable load, an incremental upsert and publishing with a quality gate."""

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from tablewright.frames import create_small_df, union_all
from tablewright.models.router import ModelRouter
from tablewright.operators.anomalies import BusinessRule
from tablewright.operators.cleaning import clean
from tablewright.operators.dedup import distinct_rows
from tablewright.operators.quality import compute_quality_scores
from tablewright.operators.validation import (
    FAILED_COLUMN,
    Validation,
    cross_column_rule,
    in_range,
    not_null,
)
from tablewright.plans.run import JobRun
from tablewright.plans.screening import ScreeningConfig, screen_and_load
from tablewright.scratch import stage
from tablewright.session import run_concurrently
from tablewright.sinks.files import export
from tablewright.sinks.keyed_table import KeyedTable, MergeCounts
from tablewright.sinks.output import OutputFolder
from tablewright.tables import LANDED_SALE_SCHEMA, SALE_SCHEMA

TABLE = "sales_transactions"
FILL_VALUES = {"notes": "", "salesperson": "Unknown"}
TOTAL_MISMATCH_CONDITION = "abs(total - quantity * unit_price) > 0.01D"

# A sale that fails any of these checks is unusable.
ROW_CHECKS = (
    not_null("transaction_id"),
    not_null("txn_date"),
    not_null("quantity"),
    in_range("quantity", 0, 10_000),
    in_range("unit_price", 0, 100_000),
)
TOTAL_CHECK = cross_column_rule(
    "total_matches", ["total", "quantity", "unit_price"], TOTAL_MISMATCH_CONDITION
)
BUSINESS_RULES = (
    BusinessRule("total_mismatch", TOTAL_MISMATCH_CONDITION, "total"),
    BusinessRule("large_cash", "payment_method = 'Cash' AND total > 1000"),
)
SCREENING = ScreeningConfig(
    TABLE, "transaction_id", (*ROW_CHECKS, TOTAL_CHECK), ("anomaly", "normal")
)


def clean_sales(sales: DataFrame) -> DataFrame:
    """Deduplicate rows, trim strings and fill nulls in columns that have a default value."""
    return clean(sales, fill=FILL_VALUES)


def valid_sales(sales: DataFrame) -> DataFrame:
    """Return the sales that pass all row checks."""
    return Validation(sales, ROW_CHECKS).valid_rows()


def run_sales_job(
    spark: SparkSession,
    source: str,
    output: str,
    models: ModelRouter | None = None,
    as_of: dt.datetime | None = None,
    resume: bool = False,
) -> DataFrame:
    """Read sales from CSV, clean and screen them, and replace the table ``sales_transactions``.

    No row is dropped for being suspect: each gets ``validation_failed`` and ``anomaly_flag``. See
    :func:`screen_and_load` for the exports and reports. Returns the loaded table.
    """
    with JobRun(
        OutputFolder(spark, output), "sales_analytics", resume, models=[models]
    ) as run:
        raw_df = run.read_files("read", source, SALE_SCHEMA, "csv")
        cleaned_df = run.step("clean", "transform", clean_sales, raw_df, snapshot=True)
        return screen_and_load(run, cleaned_df, SCREENING, models, as_of)


def load_valid_sales(sales: DataFrame, output: str) -> DataFrame:
    """Overwrite the ``valid_sales`` table in a single pass and return the step audit log."""
    folder = OutputFolder(sales.sparkSession, output)
    with JobRun(folder, "valid_sales") as run:
        step_df = run.step("read", "extract", lambda: sales)
        step_df = run.step(
            "drop_stamp", "transform", lambda df: df.drop("landed_at"), step_df
        )
        step_df = run.step("dedup", "transform", distinct_rows, step_df)
        step_df = run.step(
            "validate",
            "transform",
            lambda df: Validation(df, ROW_CHECKS).marked(),
            step_df,
        )
        step_df = run.step(
            "keep_valid",
            "transform",
            lambda df: df.filter(~col(FAILED_COLUMN)).drop(FAILED_COLUMN),
            step_df,
        )
        run.step(
            "save", "load", lambda df: folder.warehouse.load(df, "valid_sales"), step_df
        )
    return run.audit()


def load_sales_with_checkpoints(
    sales: DataFrame,
    output: str,
    keep_valid: Callable[[DataFrame], DataFrame] = valid_sales,
    retries: int = 2,
    retry_seconds: float = 1.0,
) -> DataFrame:
    """Load the same rows as :func:`load_valid_sales`, checkpointing each step so an interrupted load can resume.

    Rerunning after a failure skips the completed steps. The table is written last, so an interrupted
    run does not create it. Returns the loaded table.
    """
    folder = OutputFolder(sales.sparkSession, output)
    with JobRun(
        folder, "resumable_sales_load", resume=True, retry_seconds=retry_seconds
    ) as run:
        step_df = run.step(
            "read",
            "extract",
            lambda: sales.drop("landed_at"),
            snapshot=True,
            retries=retries,
        )
        step_df = run.step(
            "clean", "transform", distinct_rows, step_df, snapshot=True, retries=retries
        )
        step_df = run.step(
            "validate", "transform", keep_valid, step_df, snapshot=True, retries=retries
        )
        run.step(
            "load",
            "load",
            lambda df: folder.warehouse.load(df, "valid_sales"),
            step_df,
            retries=retries,
        )
    return folder.warehouse.table("valid_sales")


def publish_with_quality_gate(
    sales: DataFrame, output: str, as_of: dt.datetime, min_score: int = 70
) -> DataFrame:
    """Score a batch before and after cleaning, and publish it only if the cleaned data meets ``min_score``.

    Otherwise the ``published_sales`` table is left unchanged. Returns the saved report, with one row
    per stage and a ``passes`` flag.
    """
    folder = OutputFolder(sales.sparkSession, output)
    stages = {
        "raw": sales,
        "cleaned": stage(valid_sales(clean_sales(sales)), "cleaned-sales").frame,
    }
    scores = union_all(
        compute_quality_scores(df, as_of).select(lit(name).alias("stage"), "*")
        for name, df in stages.items()
    )
    report_df = folder.save_report(
        scores.withColumn("passes", col("overall") >= min_score), "publication_scores"
    )
    if any(row.passes for row in report_df.collect() if row.stage == "cleaned"):
        folder.warehouse.load(stages["cleaned"], "published_sales")
    return report_df


class CurrentSales:
    """Maintains the latest version of each transaction across batches that may overlap or be replayed."""

    def __init__(self, spark: SparkSession, output: str):
        self._folder = OutputFolder(spark, output)
        path = self._folder.path("current_sales")
        self._table = KeyedTable(
            spark,
            path,
            LANDED_SALE_SCHEMA,
            keys=["transaction_id"],
            order_by=["landed_at"],
        )

    def merge(self, batch_df: DataFrame, delivery_id: int) -> MergeCounts:
        """Upsert a batch, quarantine rows with a null transaction ID, and log the row counts.

        Each batch has its own quarantine partition, so a replay overwrites those rows instead of duplicating them.
        """
        spark = self._folder.spark
        has_id = isnotnull("transaction_id")
        quarantine_path = self._folder.path(
            "quarantine", f"delivery_id={delivery_id:d}"
        )
        counts, quarantine_export = run_concurrently(
            spark,
            lambda: self._table.merge(batch_df.filter(has_id)),
            lambda: export(batch_df.filter(~has_id), quarantine_path, "parquet"),
        )
        log_entry = (
            delivery_id,
            counts.inserted,
            counts.updated,
            quarantine_export.rows,
            dt.datetime.now(dt.UTC),
        )
        log_schema = "delivery_id bigint, inserted bigint, updated bigint, quarantined bigint, merged_at timestamp"
        create_small_df(spark, [log_entry], log_schema).write.parquet(
            self._folder.path("merge_log"), "append"
        )
        return counts

    def read(self) -> DataFrame:
        """Return the latest record for each transaction ID."""
        return self._table.read()

    def quarantine(self) -> DataFrame:
        """Return the rows quarantined for a null transaction ID, with their delivery_id."""
        return self._folder.spark.read.parquet(self._folder.path("quarantine"))

    def merge_log(self) -> DataFrame:
        """Return the inserted, updated and quarantined row counts for each merge."""
        return self._folder.spark.read.parquet(self._folder.path("merge_log"))
