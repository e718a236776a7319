"""Run history and column lineage queries over an audit table with one row per step."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    bool_or,
    coalesce,
    col,
    count_distinct,
    count_if,
    explode,
    isnotnull,
    isnull,
    lit,
    stack,
    struct,
    unix_micros,
    when,
)


def column_changes(steps: DataFrame) -> DataFrame:
    """Return one row per column added or removed by a completed step."""
    changes = stack(
        lit(2), lit("added"), "columns_added", lit("removed"), "columns_removed"
    )
    return (
        steps.filter(col("status") == "completed")
        .select(
            "job_name",
            "run_id",
            "step_name",
            "started_at",
            changes.alias("change_kind", "names"),
        )
        .withColumn("column_name", explode(array_compact("names")))
        .drop("names")
    )


def lineage(steps: DataFrame) -> DataFrame:
    """Return the steps that add or remove each column of each job, with run counts and first/last seen times."""
    return (
        column_changes(steps)
        .groupBy("job_name", "column_name", "step_name", "change_kind")
        .agg(
            count_distinct("run_id").alias("run_count"),
            F.min("started_at").alias("first_seen"),
            F.max("started_at").alias("last_seen"),
        )
    )


def summarize_runs(steps: DataFrame, calls: DataFrame) -> DataFrame:
    """Summarize each run's status, step counts, final row count, duration and successful model calls.

    Duplicate rows in either log are counted once.
    """
    status = col("status")
    failed_steps = count_if(status == "failed")
    run_status = (
        when(failed_steps > 0, "failed")
        .when(bool_or(status.isin("running", "pending")), "running")
        .otherwise("completed")
    )
    final_row_count = F.max(
        when(isnotnull("rows_out"), struct("step_no", "step_id", "rows_out"))
    )["rows_out"]
    elapsed_micros = unix_micros(F.max("finished_at")) - unix_micros(
        F.min("started_at")
    )
    runs = (
        steps.select(
            "step_id",
            "run_id",
            "job_name",
            "step_no",
            "status",
            "rows_out",
            "started_at",
            "finished_at",
        )
        .distinct()
        .groupBy("run_id")
        .agg(
            F.min("job_name").alias("job_name"),
            run_status.alias("run_status"),
            F.count("*").alias("step_count"),
            failed_steps.alias("failed_steps"),
            _coalesce_zero(when(run_status == "completed", final_row_count)).alias(
                "rows_processed"
            ),
            (elapsed_micros / 1e6).alias("duration_seconds"),
        )
    )
    tokens = _coalesce_zero(col("input_tokens")) + _coalesce_zero(col("output_tokens"))
    usage = (
        calls.filter(isnull("error_text"))
        .select("call_id", "run_id", tokens.alias("tokens"))
        .distinct()
        .groupBy("run_id")
        .agg(F.count("*").alias("call_count"), F.sum("tokens").alias("token_count"))
    )
    return runs.join(usage, "run_id", "left").fillna(0, ["call_count", "token_count"])


def _coalesce_zero(count: Column) -> Column:
    return coalesce(count, lit(0))
