"""Invoice job: extract invoices from scanned images with a vision model, then validate and load them."""

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, inline, when

from tablewright.models.documents import extract_documents
from tablewright.models.router import ModelRouter
from tablewright.operators.cleaning import trim_strings
from tablewright.operators.invoices import (
    INVOICE_SCHEMA,
    critical_count,
    flatten_nested,
    invoice_issues,
    totals_by_currency,
)
from tablewright.operators.quality import compute_quality_scores
from tablewright.plans.run import JobRun
from tablewright.sinks.output import OutputFolder
from tablewright.sources.folders import filter_invoice_images, read_scans

TABLE = "invoices"


def run_invoice_job(
    spark: SparkSession,
    source: str | DataFrame,
    output: str,
    models: ModelRouter,
    resume: bool = False,
) -> DataFrame:
    """Extract an invoice from every image in a folder or table of scans, and overwrite ``invoices``.

    Each file produces one row; an unreadable file has ``failed`` set and keeps its error. Also writes
    a CSV export and the reports invoice_failures, invoice_issues, invoice_quality and invoice_totals.
    Nothing is written if there are no images. With ``resume``, an interrupted run's extractions are reused
    to avoid paying for them again. Returns the loaded table.
    """
    images = filter_invoice_images(read_scans(spark, source, "*.{png,jpg}"))
    images = images.select("scan_id", col("file_name").alias("source_file"), "content")
    if images.select("source_file").isEmpty():
        return _flatten(_add_issues(extract_documents(images, INVOICE_SCHEMA, models)))

    folder = OutputFolder(spark, output)
    with JobRun(folder, "invoice_processing", resume, models=[models]) as run:
        discovered = run.step("discover", "extract", lambda: images)
        extract = partial(extract_documents, schema=INVOICE_SCHEMA, models=models)
        extracted = run.step(
            "extract", "ai_transform", extract, discovered, snapshot=True
        )
        checked = run.step("cross_check", "transform", _add_issues, extracted)
        flattened = run.step("flatten", "transform", _flatten, checked)
        loaded = run.load_table("load", flattened, TABLE)

        failures = extracted.filter("failed").select(
            "scan_id", "source_file", "error_text"
        )
        issues = checked.select("scan_id", "source_file", inline("issues"))
        scores = compute_quality_scores(
            loaded.filter(~col("failed")).drop("error_text"), dt.datetime.now(dt.UTC)
        )
        run.side_steps(
            "load",
            loaded,
            export=lambda df: folder.export(df, f"{TABLE}.csv"),
            report_failures=lambda _: folder.save_report(failures, "invoice_failures"),
            report_issues=lambda _: folder.save_report(issues, "invoice_issues"),
            report_quality=lambda _: folder.save_report(scores, "invoice_quality"),
            report_totals=lambda df: folder.save_report(
                totals_by_currency(df), "invoice_totals"
            ),
            report_model_calls=lambda _: folder.save_report(
                run.model_calls(), "invoice_model_calls"
            ),
        )
    return folder.warehouse.table(TABLE)


def _add_issues(extracted: DataFrame) -> DataFrame:
    return extracted.withColumn("issues", when(~col("failed"), invoice_issues()))


def _flatten(checked: DataFrame) -> DataFrame:
    counts = {
        "issue_count": array_size("issues"),
        "critical_count": critical_count(col("issues")),
    }
    return trim_strings(
        flatten_nested(checked.withColumns(counts).drop("issues")), INVOICE_SCHEMA.names
    )
