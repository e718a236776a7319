"""DuckDB reference SQL for the integration queries."""

from tablewright.queries import fragments_sql as sql

VALID_PAGES = f"""(
SELECT response_id, url, fetched_at, nullif({sql.json_string("j", "next")}, '') AS next_url,
    CASE WHEN json_type(j) = 'ARRAY' THEN json_extract(j, '$[*]')
         WHEN json_exists(j, '$.results') THEN json_extract(j, '$.results[*]') ELSE [j] END AS records
FROM (SELECT *, try_cast(body AS JSON) AS j FROM fetched_responses)
WHERE content_type = 'application/json' AND status_code = 200 AND json_type(j) IN ('ARRAY', 'OBJECT'))"""

_IS_LATEST = "row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, response_id DESC) = 1"
_LATEST_PAGES = f"(SELECT * FROM {VALID_PAGES} QUALIFY {_IS_LATEST})"
_WEB_PAGES = "(SELECT * FROM fetched_responses WHERE content_type = 'text/html' AND status_code = 200)"

DEDUPLICATED_CATALOG = """(
SELECT product_id, product_name, category, description FROM product_catalog
QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY product_name, category, description) = 1)"""


def select_inventory_records(pages: str) -> str:
    """Return a subquery that extracts typed inventory records from the ``pages`` relation."""
    return f"""(
    SELECT response_id, fetched_at, record_no, {sql.json_string("r", "item_code")} AS item_code,
        {sql.json_string("r", "item_name")} AS item_name,
        if(json_type(r, '$.stock_qty') IN ('BIGINT', 'UBIGINT'), try_cast(r ->> '$.stock_qty' AS BIGINT),
            NULL) AS stock_qty,
        {sql.json_number("r", "unit_cost")} AS unit_cost, {sql.json_string("r", "warehouse")} AS warehouse,
        {sql.json_string("r", "last_updated")} AS last_updated
    FROM (SELECT *, generate_subscripts(records, 1)::INT AS record_no, unnest(records) AS r FROM {pages})
    WHERE json_type(r) = 'OBJECT')"""


def _extract_elements(html: str, tag: str) -> str:
    return f"regexp_extract_all({html}, '(?is)<{tag}[^>]*>(.*?)</{tag}>', 1)"


def _texts(html: str, tag: str) -> str:
    strip_tags_expr = "regexp_replace(x, '<[^>]+>', '', 'g')"
    return f"list_transform({_extract_elements(html, tag)}, lambda x: {sql.trim_whitespace(strip_tags_expr)})"


INVENTORY_RECORDS = (
    f"SELECT * EXCLUDE (fetched_at) FROM {select_inventory_records(_LATEST_PAGES)}"
)

RENAMED_INVENTORY = f"""
SELECT * RENAME (item_code AS product_id, stock_qty AS quantity, unit_cost AS unit_price) FROM ({INVENTORY_RECORDS})
"""

_PAGINATION_CTE = f"""
WITH RECURSIVE fetched AS {_LATEST_PAGES}, walk AS (
    SELECT url AS start_url, [url] AS visited, len(records) AS record_count, next_url FROM fetched
    WHERE url LIKE '%page=1'
    UNION ALL
    SELECT start_url, visited || [url], record_count + len(records), fetched.next_url
    FROM walk JOIN fetched ON url = walk.next_url WHERE NOT list_contains(visited, url)
)"""

LISTING_RECORDS = f"""{_PAGINATION_CTE}
SELECT response_id, start_url, len(visited) AS page_no, stocked.* EXCLUDE (response_id)
FROM walk JOIN fetched ON url = visited[-1] JOIN ({INVENTORY_RECORDS}) stocked USING (response_id)
"""

LISTING_SUMMARIES = f"""{_PAGINATION_CTE}
SELECT start_url, len(visited) AS page_count, record_count, visited[-1] AS last_url,
    CASE WHEN next_url IS NULL THEN 'end' WHEN list_contains(visited, next_url) THEN 'loop'
        ELSE 'missing' END AS stop_reason
FROM walk QUALIFY row_number() OVER (PARTITION BY start_url ORDER BY len(visited) DESC) = 1
"""

HTML_TABLE_ROWS = f"""
WITH found AS (
    SELECT response_id, generate_subscripts(every, 1) - 1 AS table_index, unnest(every) AS html
    FROM (SELECT response_id, {_extract_elements("body", "table")} AS every FROM {_WEB_PAGES})
), parsed AS (
    SELECT response_id, table_index, {_texts("html", "th")} AS titles,
        list_filter(list_transform({_extract_elements("html", "tr")}, lambda tr: {_texts("tr", "td")}),
            lambda r: len(r) > 0) AS data
    FROM found
), numbered AS (
    SELECT response_id, table_index, generate_subscripts(data, 1) - 1 AS row_index, unnest(data) AS cells,
        if(len(titles) > 0, titles, list_transform(range(len(data[1])), lambda i: 'col_' || i)) AS header
    FROM parsed
)
SELECT response_id, table_index::INT AS table_index, row_index::INT AS row_index, header,
    list_resize(cells, len(header), '') AS cells
FROM numbered
"""

BEST_OFFERS = f"""
WITH offers AS (
    SELECT url, list_transform(header, lambda title: lower(title)) AS titles,
        cells[list_position(titles, 'sku')] AS sku,
        {sql.number("cells[list_position(titles, 'price')]")} AS price
    FROM ({HTML_TABLE_ROWS}) JOIN (SELECT * FROM {_WEB_PAGES} QUALIFY {_IS_LATEST}) USING (response_id)
    WHERE table_index = 0
)
SELECT *, best_price < catalog_price AS below_catalog
FROM (SELECT sku, count(*) AS offer_count, count(DISTINCT url) AS supplier_count, min(price) AS best_price,
          first(url ORDER BY price, url) AS best_url
      FROM offers WHERE sku <> '' AND price IS NOT NULL GROUP BY sku)
LEFT JOIN (SELECT sku, min(price) AS catalog_price FROM product_catalog GROUP BY sku) USING (sku)
"""

SALES_WITH_PRODUCT_DETAILS = f"SELECT * FROM store_transactions LEFT JOIN {DEDUPLICATED_CATALOG} USING (product_id)"

PRODUCT_RECONCILIATION = f"""
WITH stock AS (
    SELECT id, count(*) AS warehouses, sum(stock_qty) AS stock FROM (
        SELECT {sql.trim_whitespace("item_code")} AS id, stock_qty FROM ({INVENTORY_RECORDS}) WHERE id IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY id, warehouse ORDER BY last_updated DESC NULLS LAST, response_id DESC, record_no DESC) = 1
    ) GROUP BY id
), sold AS (
    SELECT {sql.trim_whitespace("product_id")} AS id, sum(quantity) AS units FROM (SELECT DISTINCT * FROM {sql.SALES_WITHOUT_LANDED_AT})
    WHERE product_id IS NOT NULL GROUP BY id
), listed AS (
    SELECT {sql.trim_whitespace("product_id")} AS id, min(category) AS category FROM product_catalog
    WHERE product_id IS NOT NULL GROUP BY id
)
SELECT id AS product_id, category, listed.id IS NOT NULL AS in_catalog, stock.id IS NOT NULL AS in_inventory,
    sold.id IS NOT NULL AS in_sales, coalesce(warehouses, 0) AS warehouse_count,
    coalesce(stock.stock, 0)::BIGINT AS stock_qty, coalesce(units, 0)::BIGINT AS units_sold
FROM stock FULL JOIN sold USING (id) FULL JOIN listed USING (id)
"""

MONTHLY_CATEGORY_SALES = f"""
SELECT category, strftime({sql.to_utc("landed_at")}, '%Y-%m') AS landed_month, count(*) AS sale_count,
    count(DISTINCT customer_id) AS customer_count, sum(quantity)::BIGINT AS units, sum(total) AS revenue
FROM store_transactions
LEFT JOIN (SELECT product_id, min(category) AS category FROM product_catalog GROUP BY ALL) USING (product_id)
GROUP BY ALL
"""


def _candidate_pairs(
    source_columns: tuple[str, ...], target_columns: tuple[str, ...]
) -> list[str]:
    return [
        f"""SELECT '{source}' AS source_column, '{target}' AS target_column,
            coalesce(count(DISTINCT {source}) FILTER ({source} IN (SELECT {target} FROM store_transactions))
                / nullif(count(DISTINCT {source}), 0), 0) AS value_score FROM inventory"""
        for source in source_columns
        for target in target_columns
    ]


_CANDIDATES = " UNION ALL ".join(
    _candidate_pairs(
        ("item_code", "item_name", "warehouse", "last_updated"), sql.SALE_TEXT_COLUMNS
    )
    + _candidate_pairs(("stock_qty",), ("quantity",))
    + _candidate_pairs(("unit_cost",), ("unit_price", "total"))
)

COLUMN_MATCHES = f"""
WITH RECURSIVE inventory AS MATERIALIZED ({INVENTORY_RECORDS}), scored AS MATERIALIZED (
    SELECT source_column, target_column,
        1 - levenshtein(source_column, target_column) / greatest(length(source_column),
            length(target_column)) AS name_score,
        value_score, (name_score + value_score) / 2 AS confidence,
        row_number() OVER (ORDER BY confidence DESC, source_column, target_column) AS place
    FROM ({_CANDIDATES})
), greedy AS (
    SELECT 0::BIGINT AS place, false AS chosen, []::VARCHAR[] AS used
    UNION ALL
    SELECT scored.place, confidence >= 0.2 AND NOT list_has_any(used, [source_column, target_column]) AS taken,
        if(taken, used || [source_column, target_column], used)
    FROM greedy JOIN scored ON scored.place = greedy.place + 1
)
SELECT source_column, target_column, name_score, value_score, confidence, coalesce(confidence >= 0.5, false) AS accepted
FROM (SELECT DISTINCT source_column FROM scored)
LEFT JOIN (SELECT * FROM scored JOIN greedy USING (place) WHERE chosen) USING (source_column)
"""
