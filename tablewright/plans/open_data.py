"""Open-data job: clean, screen and load a passenger list, then summarize it in a run report."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, format_string

from tablewright.frames import join_aggregates
from tablewright.models.router import ModelRouter
from tablewright.operators.cleaning import clean, fill_with_median
from tablewright.operators.validation import FAILED_COLUMN, in_range, not_null
from tablewright.plans.run import JobRun
from tablewright.plans.screening import ScreeningConfig, screen_and_load
from tablewright.sinks.output import OutputFolder
from tablewright.tables import PASSENGER_SCHEMA

TABLE = "open_data"
RUN_REPORT = f"{TABLE}_run"
CHECKS = (
    not_null("passenger_id"),
    not_null("survived"),
    not_null("pclass"),
    in_range("age", 0, 120),
    in_range("fare", 0, 1_000_000),
)
SCREENING = ScreeningConfig(TABLE, "passenger_id", CHECKS, ("flagged", "ok"))


def run_open_data_job(
    spark: SparkSession,
    source: str,
    output: str,
    models: ModelRouter | None = None,
    as_of: dt.datetime | None = None,
    resume: bool = False,
) -> DataFrame:
    """Read passengers from CSV, impute missing ages with the median, run quality checks and overwrite ``open_data``.

    Writes the ``open_data_run`` report in addition to the outputs of :func:`screen_and_load`. Returns the
    loaded table.
    """
    folder = OutputFolder(spark, output)
    with JobRun(folder, "open_data", resume, models=[models]) as run:
        raw = run.read_files("read", source, PASSENGER_SCHEMA, "csv")
        cleaned = run.step(
            "clean",
            "transform",
            lambda df: clean(df, fill={"embarked": "Unknown"}),
            raw,
            snapshot=True,
        )
        imputed = run.step(
            "fill_ages", "transform", lambda df: fill_with_median(df, ["age"]), cleaned
        )
        loaded = screen_and_load(run, imputed, SCREENING, models, as_of)
        run.step("report_run", "load", lambda: _save_run_report(folder, loaded))
    return loaded


def _save_run_report(folder: OutputFolder, loaded: DataFrame) -> None:
    metrics = join_aggregates(
        loaded.agg(
            count("*").alias("rows_loaded"),
            count_if(FAILED_COLUMN).alias("rows_failed"),
            count_if(col("anomaly_flag") == "flagged").alias("rows_flagged"),
        ),
        folder.report(f"{TABLE}_anomalies").agg(count("*").alias("anomaly_count")),
        folder.report(f"{TABLE}_quality").select(col("overall").alias("quality_score")),
    )
    summary = format_string(
        "Loaded %d passengers: %d failed validation and %d were flagged by %d anomalies. Quality score: %d/100.",
        *metrics.columns,
    )
    folder.save_report(metrics.withColumn("summary", summary), RUN_REPORT)
