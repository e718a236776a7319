"""Steps shared by the tabular jobs: validate, flag anomalies, load, profile and score data quality."""

import datetime as dt
import logging
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import DataFrame, Observation

from tablewright.frames import get_observed_metrics, create_small_df
from tablewright.functions.columns import row_digest
from tablewright.models.commentary import describe_profile, narrate_quality
from tablewright.models.judgements import explain_findings
from tablewright.models.router import ModelRouter
from tablewright.operators.anomalies import scan_anomalies
from tablewright.operators.profiling import profile_columns, range_aggregates
from tablewright.operators.quality import quality_aggregates, compute_quality_scores
from tablewright.operators.validation import Check, Validation
from tablewright.plans.run import JobRun
from tablewright.scratch import stage
from tablewright.session import run_concurrently
from tablewright.sinks.files import read_export
from tablewright.sinks.output import OutputFolder

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class ScreeningConfig:
    """Validation and anomaly settings for a table. ``key`` is the column that identifies a row in the findings.

    ``labels`` are the values of ``anomaly_flag`` for rows with and without findings.
    """

    table: str
    key: str
    checks: Sequence[Check]
    labels: tuple[str, str]


@dataclass(frozen=True)
class ValidationSplit:
    """An exported batch split into valid and quarantined rows. Each input row is in exactly one of the two."""

    valid: DataFrame
    quarantine: DataFrame
    rows_checked: int
    rows_failed: int


def split_valid_and_rejected(
    batch_df: DataFrame, checks: Sequence[Check], output: str
) -> ValidationSplit:
    """Export a batch's valid and rejected rows separately, with all failure reasons for each rejected row."""
    spark = batch_df.sparkSession
    validation = Validation(batch_df, checks)
    folder = OutputFolder(spark, output)
    rejected_df = validation.quarantine()
    valid_export, rejected_export = run_concurrently(
        spark,
        lambda: folder.export(validation.valid_rows(), "valid.parquet"),
        lambda: folder.export(rejected_df, "quarantine.parquet"),
    )
    logger.info(
        "Checked %d rows, of which %d failed",
        valid_export.rows + rejected_export.rows,
        rejected_export.rows,
    )
    splits = read_export(spark, valid_export.path, batch_df.schema), read_export(
        spark, rejected_export.path, rejected_df.schema
    )
    return ValidationSplit(
        *splits, valid_export.rows + rejected_export.rows, rejected_export.rows
    )


def screen_and_load(
    run: JobRun,
    cleaned_df: DataFrame,
    config: ScreeningConfig,
    models: ModelRouter | None,
    as_of: dt.datetime | None,
) -> DataFrame:
    """Add validation and anomaly flags to the cleaned rows, overwrite the table, and return it.

    For a table T, writes the exports T.parquet and T_anomalies.csv and the reports T_validation,
    T_anomalies, T_profile and T_quality. With ``models``, also generates explanations of the findings,
    a description of the profile and a summary of the quality scores.
    """
    output, table, as_of = run.output, config.table, as_of or dt.datetime.now(dt.UTC)
    # Memoize the scan so the flags and the findings share the same statistics.
    get_anomaly_scan = cache(scan_anomalies)
    # Observe the reports' simple aggregates during the table write to avoid an extra scan.
    observation, metric_exprs = Observation(), []

    def flag_anomalies(df: DataFrame) -> DataFrame:
        flagged_df = get_anomaly_scan(df).flagged(config.labels)
        metric_exprs.extend(Validation(flagged_df, config.checks).measures())
        metric_exprs.extend(
            range_aggregates(flagged_df) + quality_aggregates(flagged_df, as_of)
        )
        return flagged_df.observe(observation, *metric_exprs)

    def report_validation(df: DataFrame) -> None:
        output.save_report(
            Validation(df, config.checks).report(metrics_df), f"{table}_validation"
        )

    def report_anomalies(_: DataFrame) -> None:
        findings = get_anomaly_scan(validated_df).findings(
            *(cleaned_df.columns if models else [config.key])
        )
        report_df = output.save_report(
            explain_findings(findings, models) if models else findings,
            f"{table}_anomalies",
        )
        output.export(report_df, f"{table}_anomalies.csv")

    def report_profile_and_quality(df: DataFrame) -> None:
        # Profile a row hash as an extra column to get the distinct row count from the same scan.
        column_stats = stage(
            profile_columns(
                df.withColumn("_row", row_digest(df, df.columns)), metrics_df
            ),
            "profile",
        ).frame
        distinct_count_df = column_stats.filter("column_name = '_row'").selectExpr(
            "unique_count AS distinct_rows"
        )
        profile = column_stats.filter("column_name != '_row'")
        scores = compute_quality_scores(
            df, as_of, measured=[metrics_df, distinct_count_df]
        )
        if models:
            description = describe_profile(profile, table, models)
            output.save_report(description.dataset, f"{table}_description")
            profile, scores = description.columns, narrate_quality(
                scores, table, models
            )
        run_concurrently(
            output.spark,
            lambda: output.save_report(profile, f"{table}_profile"),
            lambda: output.save_report(scores, f"{table}_quality"),
        )

    validated_df = run.step(
        "validate",
        "transform",
        lambda df: Validation(df, config.checks).marked(),
        cleaned_df,
    )
    loaded_df = run.load_table(
        "load",
        run.step("flag_anomalies", "transform", flag_anomalies, validated_df),
        table,
    )
    metrics_df = loaded_df.agg(*metric_exprs)
    if observed_metrics := get_observed_metrics(observation):
        metrics_df = create_small_df(
            output.spark, [list(observed_metrics.values())], metrics_df.schema
        )
    run.side_steps(
        "load",
        loaded_df,
        export=lambda df: output.export(df, f"{table}.parquet"),
        report_validation=report_validation,
        report_anomalies=report_anomalies,
        report_profile_and_quality=report_profile_and_quality,
    )
    if models:
        output.save_report(run.model_calls(), f"{table}_model_calls")
    return output.warehouse.table(table)
