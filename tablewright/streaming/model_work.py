"""Streaming jobs that call a model, and cost tracking for those calls."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnull, lit, when

from tablewright import paths
from tablewright.functions.dates import utc_date
from tablewright.models.costs import price_calls, tokens
from tablewright.models.documents import extract_documents, is_document
from tablewright.models.enrichment import summarize_truncation, enrich_text
from tablewright.models.router import ModelRouter
from tablewright.operators.invoices import (
    INVOICE_SCHEMA,
    critical_count,
    invoice_issues,
)
from tablewright.operators.pii import redact
from tablewright.session import run_concurrently
from tablewright.sinks.output import OutputFolder
from tablewright.streaming.jobs import (
    BatchTable,
    StreamJob,
    append_to_table,
    deduplicate_stream,
    upsert_aggregates,
)


def enrich_reviews(
    reviews: DataFrame, output: str, models: ModelRouter, max_chars: int | None = None
) -> StreamJob:
    """Redact and enrich each new review, appending it to ``enriched_reviews``.

    Reviews are deduplicated first, so redeliveries incur no model cost. Only redacted text reaches the model
    or the table, whose ``model_call`` column records every request. If a per-text ``max_chars`` limit is
    set, fetching the job's result also refreshes the ``cut_texts`` truncation report.
    """
    deduplicated = deduplicate_stream(
        reviews.select("review_id", "product_id", "review_text"), ["review_id"]
    )
    redacted = redact(deduplicated, ["review_text"]).withColumnRenamed(
        "review_text", "redacted_text"
    )
    enriched = enrich_text(
        redacted, "redacted_text", models, max_chars=max_chars, call_column="model_call"
    )
    job = append_to_table(enriched, output, "enriched_reviews")

    def save_report_and_get_result() -> DataFrame:
        OutputFolder(job.spark, output).save_report(
            summarize_truncation(job.result(), "redacted_text", max_chars), "cut_texts"
        )
        return job.result()

    return job if max_chars is None else replace(job, result=save_report_and_get_result)


def ingest_invoices(scans: DataFrame, output: str, models: ModelRouter) -> StreamJob:
    """Extract each incoming scan once. The result table, ``intake``, lists every file and its ``outcome``.

    The outcome is 'ignored' for a non-document file, 'failed' for an unreadable one, 'review' for an
    invoice with a critical issue and otherwise 'accepted'. The last two are appended to ``invoices``
    and failures to ``quarantine``. Both tables are populated from the persisted intake batch, so a restart
    does not repeat model calls for files already stored.
    """
    spark = scans.sparkSession
    needs_review = critical_count(invoice_issues()) > 0
    outcome = (
        when(col("failed"), "failed").when(needs_review, "review").otherwise("accepted")
    )
    extracted = extract_documents(
        scans.filter(is_document()), INVOICE_SCHEMA, models
    ).withColumn("outcome", outcome)
    ignored = (
        scans.filter(~is_document())
        .drop("content")
        .withColumn("outcome", lit("ignored"))
    )
    all_files = extracted.unionByName(ignored, allowMissingColumns=True)
    intake, invoices, quarantine = (
        BatchTable(spark, paths.join(output, name), all_files.schema)
        for name in ("intake", "invoices", "quarantine")
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if not intake.has_batch(batch_id):
            intake.write_batch(batch, batch_id)
        stored = intake.read_batch(batch_id)
        run_concurrently(
            spark,
            lambda: invoices.write_batch(stored.filter(~col("failed")), batch_id),
            lambda: quarantine.write_batch(stored.filter("failed"), batch_id),
        )

    return StreamJob(
        spark, output, all_files.writeStream.foreachBatch(process_batch), intake.read
    )


def track_spend(calls: DataFrame, prices: DataFrame, output: str) -> StreamJob:
    """Upsert ``daily_spend`` per UTC day and provider from a call log with duplicate and late records."""
    required_columns = (
        "call_id",
        "called_at",
        "provider",
        "model_name",
        "input_tokens",
        "output_tokens",
        "error_text",
    )
    priced = deduplicate_stream(
        price_calls(calls.select(*required_columns), prices), ["call_id"]
    )
    succeeded = isnull("error_text")
    daily = priced.groupBy(
        utc_date(col("called_at")).alias("call_day"), "provider"
    ).agg(
        count_if(succeeded).alias("call_count"),
        count_if(~succeeded).alias("failed_calls"),
        F.sum(
            when(succeeded, tokens("input_tokens") + tokens("output_tokens")).otherwise(
                0
            )
        ).alias("token_count"),
        F.sum(when(succeeded, col("cost_usd")).otherwise(0.0)).alias("cost_usd"),
    )
    return upsert_aggregates(
        daily,
        output,
        "daily_spend",
        ["call_day", "provider"],
        ["call_count", "failed_calls"],
    )
