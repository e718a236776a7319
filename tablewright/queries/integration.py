"""Queries that parse stored API responses and supplier pages and integrate them with sales and catalog data."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tablewright.models.commentary import summarize_columns
from tablewright.models.mapping import map_columns_with_model
from tablewright.models.offline import similarity_mapping_provider
from tablewright.models.router import ModelRouter
from tablewright.operators.merging import compare_offers, reconcile_products
from tablewright.operators.schema_matching import (
    ColumnMapping,
    apply_mapping,
    match_schemas,
)
from tablewright.plans.integration import EXAMPLES_PER_COLUMN, with_product_details
from tablewright.queries.inputs import (
    read_inventory_pages,
    read_inventory_records,
    sales,
    create_scratch_output,
)
from tablewright.scratch import stage
from tablewright.session import run_concurrently
from tablewright.sources import api, html
from tablewright.tables import open_table

logger = logging.getLogger(__name__)

INVENTORY_TO_SALES = (
    ColumnMapping("item_code", "product_id", 0.9),
    ColumnMapping("stock_qty", "quantity", 0.5),
    ColumnMapping("unit_cost", "unit_price", 0.8),
    ColumnMapping("warehouse", "store_location", 0.49),
    ColumnMapping("bin_code", "notes", 0.95),
)

# AQE splits a skewed product's sales across tasks, but only if both sides of the join read directly
# from a shuffle. The null-safe join condition forces a separate shuffle on the aggregated side.
MONTHLY_CATEGORY_SALES = """
WITH categories AS (
  SELECT product_id, min(category) AS category FROM catalog WHERE product_id IS NOT NULL GROUP BY product_id
)
SELECT category, left(string(date_from_unix_date(int(floor(unix_seconds(landed_at) / 86400)))), 7) AS landed_month,
       count(*) AS sale_count, count(DISTINCT customer_id) AS customer_count,
       sum(quantity) AS units, sum(total) AS revenue
FROM sales LEFT JOIN categories ON sales.product_id <=> categories.product_id
GROUP BY category, landed_month
"""


def api_inventory_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed inventory records from the latest valid response per URL, and save a report of failed responses."""
    pages = stage(read_inventory_pages(spark, data_dir), "pages").frame
    create_scratch_output(spark, "inventory").save_report(
        api.get_failed_pages(pages), "bad_responses"
    )
    return api.explode_page_records(api.get_latest_pages(pages))


def api_pagination_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow each listing's pagination through the stored pages and report its page count and completeness."""
    return api.summarize_listings(
        api.follow_pagination(read_inventory_pages(spark, data_dir))
    )


def api_listing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's inventory records, with page numbers assigned in pagination order."""
    return api.get_listing_records(read_inventory_pages(spark, data_dir))


def html_table_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the data rows of all tables in the stored HTML pages, each with its table header."""
    responses = open_table(spark, data_dir, "fetched_responses", spread=True)
    return html.extract_table_rows(html.filter_html_pages(responses), ["response_id"])


def supplier_price_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the lowest current supplier price for each SKU with the catalog price."""
    offers = html.extract_price_offers(open_table(spark, data_dir, "fetched_responses"))
    return compare_offers(offers, open_table(spark, data_dir, "product_catalog"))


def schema_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each inventory column to the most likely sales column by name, type and value overlap."""
    match = match_schemas(
        _read_inventory_fields(spark, data_dir), sales(spark, data_dir, spread=True)
    )
    logger.info(
        "Sales columns without an inventory counterpart: %s",
        ", ".join(match.unmapped_targets),
    )
    return match.matches


def model_schema_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use a model to map inventory columns to sales columns based on column profiles and sample values."""
    inventory = stage(_read_inventory_fields(spark, data_dir), "inventory").frame
    summaries = run_concurrently(
        spark,
        lambda: summarize_columns(inventory, "item_code", EXAMPLES_PER_COLUMN),
        lambda: summarize_columns(
            sales(spark, data_dir, spread=True), "transaction_id", EXAMPLES_PER_COLUMN
        ),
    )
    return map_columns_with_model(
        *summaries,
        ModelRouter(similarity_mapping_provider()),
        "Warehouse stock and till sales"
    )


def apply_schema_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename inventory columns to their sales equivalents where the mapping meets the confidence threshold."""
    return apply_mapping(read_inventory_records(spark, data_dir), INVENTORY_TO_SALES)


def sales_with_product_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich sales with product name, category and description, without fan-out from duplicate catalog IDs."""
    return with_product_details(
        sales(spark, data_dir), open_table(spark, data_dir, "product_catalog")
    )


def inventory_sales_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current stock and units sold per product, flagging its presence in inventory, sales and the catalog."""
    catalog = open_table(spark, data_dir, "product_catalog")
    return reconcile_products(
        read_inventory_records(spark, data_dir),
        sales(spark, data_dir).drop("landed_at"),
        catalog,
    )


def sql_over_loaded_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load sales and the catalog as warehouse tables and query monthly sales by category with SQL."""
    warehouse = create_scratch_output(spark, "warehouse").warehouse
    run_concurrently(
        spark,
        lambda: warehouse.load(sales(spark, data_dir), "sales"),
        lambda: warehouse.load(
            open_table(spark, data_dir, "product_catalog"), "catalog"
        ),
    )
    return warehouse.sql(MONTHLY_CATEGORY_SALES)


def _read_inventory_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_inventory_records(spark, data_dir).drop("response_id", "record_no")
