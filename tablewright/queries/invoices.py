"""Queries that extract scanned invoices and validate and aggregate invoice records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull

from tablewright.models.documents import extract_documents, is_document
from tablewright.models.offline import embedded_record_provider
from tablewright.models.router import ModelRouter
from tablewright.operators.invoices import (
    INVOICE_SCHEMA,
    validate_invoices,
    flatten_nested,
    find_duplicate_invoices,
    totals_by_currency,
)
from tablewright.plans.invoices import run_invoice_job
from tablewright.queries.inputs import create_scratch_output
from tablewright.scratch import scratch_path
from tablewright.sources.folders import describe_scans
from tablewright.tables import open_table


def document_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each scanned file's size and detected media type, and whether it is an invoice image or a PDF."""
    return describe_scans(open_table(spark, data_dir, "invoice_files"))


def document_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract a nested invoice record from each image or PDF with a vision model, recording any error."""
    documents = open_table(spark, data_dir, "invoice_files", spread=True).filter(
        is_document()
    )
    extracted = extract_documents(
        documents, INVOICE_SCHEMA, ModelRouter(embedded_record_provider())
    )
    create_scratch_output(spark, "extraction").save_report(
        extracted.select("scan_id", "file_name", "tokens_used"), "usage"
    )
    return extracted.select("scan_id", "failed", *INVOICE_SCHEMA.names, "error_text")


def invoice_processing_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end invoice job on the scanned files and return the loaded invoices."""
    scans = open_table(spark, data_dir, "invoice_files", spread=True)
    router = ModelRouter(embedded_record_provider())
    loaded_invoices = run_invoice_job(
        spark, scans, scratch_path(spark, "invoice-job"), router
    )
    return loaded_invoices.drop("line_items_json", "error_text", "tokens_used")


def invoice_cross_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing fields and mismatches between each invoice's line items, subtotal, tax and total."""
    return validate_invoices(
        open_table(spark, data_dir, "invoice_records").filter(isnull("error_text")),
        "record_id",
    )


def resubmitted_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate invoices by vendor, invoice number and dates, as these risk being paid twice."""
    invoices = open_table(spark, data_dir, "invoice_records").filter(
        isnull("error_text")
    )
    return find_duplicate_invoices(invoices, "record_id").withColumnRenamed(
        "first_id", "first_record_id"
    )


def invoice_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten invoice line items to a count and a JSON string, export to CSV and return the result."""
    flattened = flatten_nested(open_table(spark, data_dir, "invoice_records"))
    create_scratch_output(spark, "flat-invoices").export(flattened, "invoices.csv")
    return flattened


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoice count and the sum, mean, min and max of totals, by currency and overall."""
    return totals_by_currency(open_table(spark, data_dir, "invoice_records"))
