"""Streaming jobs for a feed of point-of-sale transactions."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, when

from tablewright import paths
from tablewright.functions.columns import column, finite_or_null, sum_columns
from tablewright.functions.dates import utc_date
from tablewright.operators.anomalies import MIN_VALUES, z_score, z_severity
from tablewright.operators.cleaning import clean
from tablewright.operators.joins import join_dimension
from tablewright.operators.quality import floor_percent
from tablewright.operators.statistics import moments
from tablewright.operators.validation import FAILED_COLUMN, Validation
from tablewright.plans.sales import FILL_VALUES, ROW_CHECKS
from tablewright.scratch import measure
from tablewright.sinks.files import export
from tablewright.streaming.jobs import (
    BatchTable,
    StreamJob,
    append_to_table,
    deduplicate_stream,
    upsert_aggregates,
)


def clean_and_route(sales: DataFrame, output: str) -> StreamJob:
    """Clean and validate each sale, appending it to ``sales/route=valid`` or to ``sales/route=quarantine``.

    Both tables are written in one pass over a batch and committed together. The result is both.
    """
    cleaned = clean(
        sales, deduplicate=False, fill=FILL_VALUES, date_columns=["txn_date"]
    )
    route = when(col(FAILED_COLUMN), "quarantine").otherwise("valid")
    routed = Validation(cleaned, ROW_CHECKS).marked().withColumn("route", route)
    job = append_to_table(routed, output, "sales", ["route"])
    return replace(job, result=lambda: job.result().drop("route"))


def load_distinct(sales: DataFrame, output: str) -> StreamJob:
    """Append sales to ``distinct_sales``, deduplicated on all columns but ``landed_at``. Corrections are kept."""
    without_landed_at = sales.drop("landed_at")
    return append_to_table(
        deduplicate_stream(without_landed_at, without_landed_at.columns),
        output,
        "distinct_sales",
    )


def store_baseline(history: DataFrame, output: str) -> None:
    """Store the mean and standard deviation of totals for each product with enough sales and nonzero variance."""
    product_stats = (
        history.filter(isnotnull("product_id"))
        .groupBy("product_id")
        .agg(*moments(finite_or_null(col("total"))))
    )
    baseline = product_stats.filter(
        (col("n") >= MIN_VALUES) & (col("minimum") < col("maximum"))
    )
    export(
        baseline.select("product_id", "mean", "std"),
        paths.join(output, "baseline"),
        "parquet",
    )


def alert_on_outliers(
    sales: DataFrame, output: str, z_threshold: float = 3.0
) -> StreamJob:
    """Append to ``alerts`` each sale whose total has a z-score above ``z_threshold`` for its product.

    Incoming sales never update the baseline from :func:`store_baseline`, so a run of outliers cannot skew it.
    """
    spark = sales.sparkSession
    baseline = measure(
        spark.read.parquet(paths.require_exists(spark, paths.join(output, "baseline")))
    )
    sale_totals = sales.select("transaction_id", "product_id", "landed_at", "total")
    alert_schema = f"{sale_totals.schema.toDDL()}, z_score double, severity string"
    alerts = BatchTable(spark, paths.join(output, "alerts"), alert_schema)

    def write_alerts(batch: DataFrame, batch_id: int) -> None:
        score = z_score(col("total"), col("mean"), col("std"))
        outliers = join_dimension(batch, baseline, ["product_id"], "inner").filter(
            score > z_threshold
        )
        scored = outliers.select(
            *batch.columns, score.alias("z_score"), z_severity(score).alias("severity")
        )
        alerts.write_batch(scored, batch_id)

    return StreamJob(
        spark, output, sale_totals.writeStream.foreachBatch(write_alerts), alerts.read
    )


def monitor_quality(sales: DataFrame, output: str) -> StreamJob:
    """Upsert ``daily_quality``: row count, null cells, completeness and failed rows per UTC ingestion day.

    The state is one row per day, so it needs few partitions and no watermark, and late rows are always counted.
    """
    fields = [name for name in sales.columns if name != "landed_at"]
    nulls_in_row = sum_columns(isnull(column(name)).cast("int") for name in fields)
    total_cells = count("*") * len(fields)
    null_cells = F.sum(nulls_in_row)
    daily = sales.groupBy(utc_date(col("landed_at")).alias("landed_day")).agg(
        count("*").alias("row_count"),
        null_cells.alias("null_cells"),
        floor_percent(total_cells - null_cells, total_cells).alias("completeness"),
        count_if(Validation(sales, ROW_CHECKS).failed()).alias("failed_rows"),
    )
    return upsert_aggregates(
        daily, output, "daily_quality", ["landed_day"], ["row_count"]
    ).with_state_partitions(2)
