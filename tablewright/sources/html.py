"""Extract tables from stored web pages using regular expressions. Nested tables are not supported."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_repeat,
    col,
    concat,
    get,
    isnotnull,
    lit,
    lower,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    size,
    transform,
    when,
)

from tablewright.functions.text import parse_number, trim_whitespace
from tablewright.operators.dedup import keep_last
from tablewright.sources.api import RECENCY_COLUMNS


def filter_html_pages(responses_df: DataFrame) -> DataFrame:
    """Keep only successful HTML responses."""
    return responses_df.filter(
        (col("content_type") == "text/html") & (col("status_code") == 200)
    )


def extract_table_rows(
    pages_df: DataFrame,
    keys: Sequence[str],
    html_col: str = "body",
    table_index: int | None = None,
) -> DataFrame:
    """Extract the data rows of all tables, or of one, as the key columns, table_index, row_index, header and cells.

    The header comes from the table's ``th`` cells, defaulting to col_0, col_1, ... for each cell in the first data row.
    Rows are truncated or padded with '' to the header's width. Inner tags and surrounding whitespace are stripped;
    HTML entities are not decoded.
    """
    tables_df = pages_df.select(
        *keys,
        posexplode(_extract_elements(col(html_col), "table")).alias(
            "table_index", "_table"
        ),
    )
    if table_index is not None:
        tables_df = tables_df.filter(col("table_index") == table_index)

    all_rows = transform(
        _extract_elements(col("_table"), "tr"), lambda row: _texts(row, "td")
    )
    default_header = transform(
        get("_rows", 0), lambda _, index: concat(lit("col_"), index.cast("string"))
    )
    parsed_df = tables_df.withColumns(
        {
            "_rows": F.filter(all_rows, lambda cells: size(cells) > 0),
            "_titles": _texts(col("_table"), "th"),
        }
    ).withColumn(
        "header", when(size("_titles") > 0, col("_titles")).otherwise(default_header)
    )

    # posexplode_outer avoids Spark's inferred non-empty filter, which would extract all rows two more times.
    rows_df = parsed_df.select(
        *keys,
        "table_index",
        "header",
        posexplode_outer("_rows").alias("row_index", "_cells"),
    )
    width = size("header")
    cells = F.slice(concat("_cells", array_repeat(lit(""), width)), 1, width)
    data_rows_df = rows_df.filter(isnotnull("row_index"))
    return data_rows_df.select(
        *keys, "table_index", "row_index", "header", cells.alias("cells")
    )


def get_cell_by_header(header_name: str) -> Column:
    """Return the cell under the first matching header (case-insensitive) in :func:`extract_table_rows` output."""
    position = array_position(
        transform("header", lambda name: lower(name)), header_name.lower()
    )
    return get("cells", position.cast("int") - 1)


def extract_price_offers(responses_df: DataFrame) -> DataFrame:
    """Extract url, sku and numeric price from the first table of each URL's latest page."""
    latest_df = keep_last(
        filter_html_pages(responses_df).select("url", *RECENCY_COLUMNS, "body"),
        ["url"],
        RECENCY_COLUMNS,
    )
    offers_df = extract_table_rows(latest_df, ["url"], table_index=0).select(
        "url",
        get_cell_by_header("sku").alias("sku"),
        get_cell_by_header("price").alias("price"),
    )
    return offers_df.withColumn("price", parse_number(col("price"))).filter(
        (col("sku") != "") & isnotnull("price")
    )


def _extract_elements(html: Column, tag: str) -> Column:
    return regexp_extract_all(html, lit(f"(?is)<{tag}[^>]*>(.*?)</{tag}>"))


def _texts(html: Column, tag: str) -> Column:
    plain_texts = transform(
        _extract_elements(html, tag),
        lambda inner_html: regexp_replace(inner_html, "<[^>]+>", ""),
    )
    return transform(plain_texts, trim_whitespace)
