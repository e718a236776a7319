"""Merges, referential integrity checks and reconciliation across product data sources."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
)

from tablewright.frames import union_all
from tablewright.functions.cell_types import widest_type
from tablewright.functions.columns import column, existing_columns
from tablewright.functions.text import trim_whitespace
from tablewright.operators.dedup import keep_first, keep_last
from tablewright.operators.joins import join_dimension


def union_relaxed(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames with schema drift, filling missing columns with null and widening conflicting types."""
    column_types: dict[str, list[str]] = {}
    for df in dfs:
        for name, type_name in df.dtypes:
            column_types.setdefault(name, []).append(type_name)
    widened = {
        name: widest_type(types)
        for name, types in column_types.items()
        if set(types) != {widest_type(types)}
    }
    return union_all(
        df.withColumns(
            {
                name: column(name).cast(widened[name])
                for name in existing_columns(df, widened)
            }
        )
        for df in dfs
    )


def join_details(
    facts: DataFrame,
    details: DataFrame,
    key: str,
    columns: Sequence[str],
    conflict_suffix: str = "_product",
    costly_facts: bool = False,
) -> DataFrame:
    """Left-join the given detail columns to the facts without dropping or duplicating fact rows.

    Details are deduplicated to the first row per key, ordered by ``columns`` with nulls last, so populated
    rows take precedence. Column names that already exist in the facts get ``conflict_suffix``.
    For ``costly_facts`` see :func:`join_dimension`.
    """
    columns = existing_columns(details, columns)
    null_flags = {
        f"_no_{index}": isnull(column(name)) for index, name in enumerate(columns)
    }
    order_by = [name for pair in zip(null_flags, columns) for name in pair]
    deduplicated = keep_first(
        details.select(*map(column, [key, *columns])).withColumns(null_flags),
        [key],
        order_by,
    ).drop(*null_flags)
    renames = {
        name: f"{name}{conflict_suffix}" for name in existing_columns(facts, columns)
    }
    return join_dimension(
        facts,
        deduplicated.withColumnsRenamed(renames),
        [key],
        costly_facts=costly_facts,
    )


def find_unmatched_keys(
    tables: Mapping[str, DataFrame], reference: DataFrame, key: str
) -> DataFrame:
    """Return the string join keys that appear in ``tables`` but have no match in ``reference``.

    The result has a row count column named after each entry of ``tables``. ``fixed_by_trim`` indicates
    whether the key would match after trimming both sides. Rows are aggregated before the join.
    """
    sources = {**tables, "_known": reference}
    tagged = union_all(
        df.select(column(key), lit(name).alias("_source"))
        for name, df in sources.items()
    )
    counts = tagged.filter(column(key).isNotNull()).groupBy(column(key))
    counts = counts.agg(
        *[count_if(col("_source") == name).alias(name) for name in sources]
    )
    trimmed_keys = reference.select(
        trim_whitespace(column(key)).alias("_trimmed")
    ).distinct()
    return (
        counts.filter(col("_known") == 0)
        .join(trimmed_keys, trim_whitespace(column(key)) == col("_trimmed"), "left")
        .select(column(key), *tables, isnotnull("_trimmed").alias("fixed_by_trim"))
    )


def reconcile_products(
    inventory: DataFrame, sales: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Return the category, source presence flags, current stock and units sold per trimmed product ID.

    Stock uses the latest record for each product and warehouse. Duplicate sales rows are counted
    once. The three sources are unioned and aggregated once to avoid two full outer joins.
    """

    def normalize_source(
        df: DataFrame, id_column: str, source: str, *columns: str
    ) -> DataFrame:
        product_id = trim_whitespace(col(id_column)).alias("product_id")
        return df.filter(isnotnull(id_column)).select(
            product_id, lit(source).alias("source"), *columns
        )

    order_by = ["last_updated", "response_id", "record_no"]
    inventory_records = normalize_source(
        inventory, "item_code", "inventory", "warehouse", "stock_qty", *order_by
    )
    combined = union_all(
        [
            keep_last(inventory_records, ["product_id", "warehouse"], order_by),
            normalize_source(sales.distinct(), "product_id", "sales", "quantity"),
            normalize_source(catalog, "product_id", "catalog", "category"),
        ]
    )
    return combined.groupBy("product_id").agg(
        F.min("category").alias("category"),
        *[
            bool_or(col("source") == source).alias(f"in_{source}")
            for source in ("catalog", "inventory", "sales")
        ],
        count_if(col("source") == "inventory").alias("warehouse_count"),
        coalesce(F.sum("stock_qty"), lit(0)).alias("stock_qty"),
        coalesce(F.sum("quantity"), lit(0)).alias("units_sold"),
    )


def compare_offers(offers: DataFrame, catalog: DataFrame) -> DataFrame:
    """Compare the cheapest supplier offer (url, sku, price) with the lowest catalog price for each SKU."""
    per_supplier = offers.groupBy("sku", "url").agg(
        count("*").alias("offers"), F.min("price").alias("price")
    )
    best_offer = F.min(struct("price", "url"))
    per_sku = per_supplier.groupBy("sku").agg(
        F.sum("offers").alias("offer_count"),
        count("*").alias("supplier_count"),
        best_offer["price"].alias("best_price"),
        best_offer["url"].alias("best_url"),
    )
    catalog_prices = catalog.groupBy("sku").agg(F.min("price").alias("catalog_price"))
    return per_sku.join(catalog_prices, "sku", "left").withColumn(
        "below_catalog", col("best_price") < col("catalog_price")
    )
