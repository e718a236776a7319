"""Integration job: join sales with the product catalog and report on the other sources."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tablewright.models.commentary import advise_with_model, summarize_columns
from tablewright.models.mapping import map_columns_with_model
from tablewright.models.router import ModelRouter
from tablewright.operators.advice import recommend_transforms
from tablewright.operators.cleaning import trim_strings
from tablewright.operators.dedup import distinct_rows
from tablewright.operators.merging import join_details
from tablewright.operators.pii import redact
from tablewright.operators.schema_matching import match_schemas
from tablewright.plans.run import JobRun
from tablewright.sinks.output import OutputFolder
from tablewright.sources.api import get_latest_pages, explode_page_records, parse_pages
from tablewright.sources.files import read_file
from tablewright.sources.folders import pdf_pages, read_scans
from tablewright.tables import (
    INVENTORY_RECORD_SCHEMA,
    PRODUCT_SCHEMA,
    RESPONSE_SCHEMA,
    SALE_SCHEMA,
)

logger = logging.getLogger(__name__)

TABLE = "integrated_data"
PRODUCT_DETAILS = ("product_name", "category", "description")
EXAMPLES_PER_COLUMN = 20


def with_product_details(sales: DataFrame, catalog: DataFrame) -> DataFrame:
    """Enrich each sale with its product's name, category and description; null for an unknown product."""
    return join_details(sales, catalog, "product_id", PRODUCT_DETAILS)


def run_integration_job(
    spark: SparkSession,
    sales_path: str,
    catalog_path: str,
    documents: str | DataFrame,
    responses_path: str,
    output: str,
    models: ModelRouter | None = None,
) -> DataFrame:
    """Join CSV sales with a JSON catalog and overwrite the table ``integrated_data``.

    ``documents`` is a folder or table of scans whose PDFs are listed in the pdf_pages report; it may be
    missing. ``responses_path`` is a Parquet table of stored API responses, used for the inventory and
    inventory_mapping reports; that mapping is only suggested, not applied. Also writes a Parquet export and
    the integration_advice report. ``models`` adds a model-generated mapping and advice, as the reports
    inventory_model_mapping and integration_model_advice; the model receives sample values of every column, with
    emails and personal numbers redacted in the sales data. Returns the loaded table.
    """
    folder = OutputFolder(spark, output)

    def enrich_sales(distinct_sales: DataFrame) -> DataFrame:
        return trim_strings(
            join_details(
                distinct_sales,
                products,
                "product_id",
                PRODUCT_DETAILS,
                costly_facts=True,
            )
        )

    def list_pdfs(_: DataFrame) -> None:
        try:
            folder.save_report(
                pdf_pages(read_scans(spark, documents, "*.[pP][dD][fF]")), "pdf_pages"
            )
        except FileNotFoundError as error:
            logger.warning("Going on without PDFs: %s", error)

    def map_inventory(merged: DataFrame) -> None:
        pages = parse_pages(
            read_file(spark, responses_path, RESPONSE_SCHEMA, "parquet"),
            INVENTORY_RECORD_SCHEMA,
        )
        inventory = folder.save_report(
            explode_page_records(get_latest_pages(pages)), "inventory"
        )
        match = match_schemas(
            inventory.drop("response_id", "record_no"), merged.drop(*PRODUCT_DETAILS)
        )
        folder.save_report(match.matches, "inventory_mapping")

    def generate_model_reports(merged: DataFrame) -> None:
        profile = summarize_columns(
            redact(merged), "transaction_id", EXAMPLES_PER_COLUMN
        )
        sales_profile = folder.save_report(profile, "integration_profile")
        inventory_profile = summarize_columns(
            folder.report("inventory"), "item_code", EXAMPLES_PER_COLUMN
        )
        mapping = map_columns_with_model(inventory_profile, sales_profile, models)
        folder.save_report(mapping, "inventory_model_mapping")
        folder.save_report(
            advise_with_model(sales_profile, TABLE, models, "Sales analytics"),
            "integration_model_advice",
        )

    with JobRun(folder, "multi_source_integration", models=[models]) as run:
        sales = run.read_files("read_sales", sales_path, SALE_SCHEMA, "csv")
        products = run.read_files("read_catalog", catalog_path, PRODUCT_SCHEMA, "json")
        # Product details depend only on the product id, so deduplicate before the join widens the rows.
        sales = run.step("dedup", "transform", distinct_rows, sales)
        sales = run.step("merge", "transform", enrich_sales, sales)
        loaded = run.load_table("load", sales, TABLE)
        run.side_steps(
            "load",
            loaded,
            export=lambda df: folder.export(df, f"{TABLE}.parquet"),
            list_pdfs=list_pdfs,
            map_inventory=map_inventory,
            advise=lambda df: folder.save_report(
                recommend_transforms(df), "integration_advice"
            ),
        )
        if models:
            run.step("consult_model", "ai_transform", generate_model_reports, loaded)
    return folder.warehouse.table(TABLE)
