"""DuckDB reference SQL for the profiling queries."""

from tablewright.queries import fragments_sql as sql


def _column_scores(table: str) -> str:
    return f"""(SELECT column_name, n, n - counts[1] AS null_count, counts[2] AS unique_count,
        100 - CASE WHEN null_count > 0.5 * n THEN 30 WHEN null_count > 0.2 * n THEN 15
                   WHEN null_count > 0.05 * n THEN 5 ELSE 0 END
            - if(n > 100 AND unique_count < 0.01 * n, 10, 0) AS quality_score
    FROM (UNPIVOT (SELECT count(*) AS n, [count(COLUMNS(*)), count(DISTINCT [COLUMNS(*)])] FROM {table})
          ON COLUMNS(* EXCLUDE n) INTO NAME column_name VALUE counts))"""


_SCORED_TABLES = (
    "customer",
    "orders",
    "lineitem",
    "events",
    "product_reviews",
    "product_catalog",
    "passenger_manifest",
)
_TEXT_COLUMNS = {
    "store_transactions": sql.SALE_TEXT_COLUMNS,
    "product_reviews": sql.REVIEW_TEXT_COLUMNS,
    "product_catalog": sql.CATALOG_TEXT_COLUMNS,
}
_TEXT_VALUES = f"""(SELECT table_name, column_name, nullif({sql.trim_whitespace("v")}, '') AS v
    FROM {sql.unpivot_tables(_TEXT_COLUMNS, "VARCHAR")})"""

SALES_PROFILE = f"""
WITH ranges AS (
    SELECT column_name, min(v) AS min_value, max(v) AS max_value, avg(v) AS mean_value, stddev_samp(v) AS std_value
    FROM {sql.unpivot("store_transactions", sql.SALE_NUMERIC_COLUMNS, "DOUBLE")} WHERE isfinite(v) GROUP BY ALL
    UNION ALL
    SELECT column_name, min(strlen(v)), max(strlen(v)), NULL, NULL
    FROM {sql.unpivot("store_transactions", sql.SALE_TEXT_COLUMNS, "VARCHAR")} GROUP BY column_name
)
SELECT column_name,
    CASE WHEN column_name = 'quantity' THEN 'bigint' WHEN column_name IN ('unit_price', 'total') THEN 'double'
         WHEN column_name = 'landed_at' THEN 'timestamp' ELSE 'string' END AS data_type,
    null_count, coalesce(100 * null_count / nullif(n, 0), 0) AS null_pct,
    unique_count, coalesce(100 * unique_count / nullif(n, 0), 0) AS unique_pct,
    min_value, max_value, mean_value, std_value, quality_score
FROM {_column_scores("store_transactions")} LEFT JOIN ranges USING (column_name)
"""

TABLE_SCORES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, max(n) AS row_count, count(*)::INT AS column_count,
        (sum(quality_score) // count(*))::INT AS overall_score,
        first(column_name ORDER BY quality_score, column_name) AS weakest_column, min(quality_score) AS weakest_score
    FROM {_column_scores(table)}"""
    for table in _SCORED_TABLES
)

REVIEW_SAMPLE_VALUES = f"""
SELECT column_name, row_number() OVER (PARTITION BY column_name ORDER BY review_id)::INT AS sample_no,
    review_id, v AS sample_value
FROM {sql.unpivot(sql.REVIEWS, sql.REVIEW_TEXT_COLUMNS, "VARCHAR", "review_id")}
WHERE v IS NOT NULL QUALIFY sample_no <= 5
"""

SEMANTIC_TYPES = f"""
SELECT table_name, column_name,
    CASE WHEN value_count = 0 THEN 'empty' WHEN email_count >= 0.9 * value_count THEN 'email'
         WHEN date_count >= 0.9 * value_count THEN 'date' WHEN number_count >= 0.9 * value_count THEN 'number'
         WHEN id_count >= 0.9 * value_count THEN 'id' WHEN distinct_count <= 200 THEN 'category'
         ELSE 'free_text' END AS semantic_type,
    * EXCLUDE (table_name, column_name)
FROM (SELECT table_name, column_name, count(v) AS value_count, count(DISTINCT v) AS distinct_count,
          count(*) FILTER (regexp_full_match(v, '{sql.EMAIL_PATTERN}')) AS email_count,
          count({sql.parse_mixed_date("v")}) AS date_count,
          count(*) FILTER (regexp_full_match(v, '{sql.NUMBER_PATTERN}')) AS number_count,
          count(*) FILTER (regexp_full_match(v, '[A-Z][A-Z-]*[0-9]+')) AS id_count
      FROM {_TEXT_VALUES} GROUP BY ALL)
"""

COLUMN_RELATIONSHIPS = f"""
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY table_name, column_name) AS size
    FROM (SELECT DISTINCT * FROM {_TEXT_VALUES} WHERE v IS NOT NULL)
)
SELECT *, shared_values / source_values AS containment
FROM (SELECT s.table_name AS source_table, s.column_name AS source_column, t.table_name AS target_table,
          t.column_name AS target_column, s.size AS source_values, t.size AS target_values, count(*) AS shared_values
      FROM members s JOIN members t ON s.v = t.v AND s.table_name <> t.table_name GROUP BY ALL)
WHERE containment >= 0.5
"""

# Exact statistics used as the baseline for checking the approximate profiles.
CUMULATIVE_SALES_PROFILE = f"""
WITH dated AS (
    SELECT *, strftime({sql.to_utc("landed_at")}, '%Y-%m') AS month, if(isfinite(total), total, NULL) AS amount
    FROM store_transactions
)
SELECT landed_month, count(*) AS row_count, count(*) - count(customer_id) AS null_customers,
    min(amount) AS min_total, max(amount) AS max_total, avg(amount) AS mean_total, stddev_samp(amount) AS std_total,
    count(DISTINCT customer_id) AS approx_customers, count(DISTINCT transaction_id) AS approx_transactions
FROM (SELECT DISTINCT month AS landed_month FROM dated) JOIN dated ON month <= landed_month
GROUP BY ALL
"""
