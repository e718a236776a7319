"""DuckDB reference SQL for the data quality queries."""

from tablewright.queries import fragments_sql as sql
from tablewright.queries.privacy_sql import PII_PATTERNS


def quality_scores(
    source: str,
    text_cols: tuple,
    numeric_cols: tuple,
    other_cols: tuple = (),
    stamp: str = "",
    group: str = "",
) -> str:
    """Build a subquery for a relation's row count and six quality scores, optionally grouped by ``group``."""
    all_cols = (*text_cols, *numeric_cols, *other_cols, *filter(None, [stamp]))
    text_issues = " + ".join(
        f"""if(count(*) FILTER ({name} ~ '(?s).*[A-Z].*') BETWEEN 1 AND 0.9 * count({name}) - 0.01
                AND bool_or({name} ~ '(?s).*[a-z].*'), 1, 0)
            + if(count({name}) >= 2 AND bool_or({name} <> {sql.trim_whitespace(name)}), 1, 0)"""
        for name in text_cols
    )
    partition_clause = f"PARTITION BY {group}" if group else ""
    z_scores = ", ".join(
        f"""if(isfinite({name}::DOUBLE), {name}::DOUBLE, NULL) AS finite_{name},
            abs(finite_{name} - avg(finite_{name}) OVER whole)
            / nullif(stddev_samp(finite_{name}) OVER whole, 0) AS z_{name}"""
        for name in numeric_cols
    )
    amount_cols = [
        name
        for name in numeric_cols
        if any(keyword in name for keyword in ("price", "amount", "total", "quantity"))
    ]
    numeric_issues = " + ".join(
        [
            f"if(count(finite_{name}) >= 5 AND max(z_{name}) > 5, 1, 0)"
            for name in numeric_cols
        ]
        + [
            f"if(count(finite_{name}) >= 5 AND min(finite_{name}) < 0, 1, 0)"
            for name in amount_cols
        ]
    )
    age_days = (
        f"(epoch_us(TIMESTAMP '2026-06-30') - epoch_us(max({stamp}))) // 86400000000"
    )
    freshness = (
        f"CASE WHEN {age_days} > 365 THEN 40 WHEN {age_days} > 90 THEN 70 ELSE 100 END"
        if stamp
        else "50"
    )
    non_null_count = " + ".join(f"count({name})" for name in all_cols)
    return f"""(
    SELECT *, (25 * completeness + 20 * uniqueness + 20 * consistency + 25 * accuracy + 10 * freshness) // 100
        AS overall
    FROM (SELECT {group and group + ","} count(*) AS row_count,
            coalesce(100 * ({non_null_count}) // nullif({len(all_cols)} * count(*), 0), 100)::INT AS completeness,
            coalesce(100 * count(DISTINCT row({", ".join(all_cols)})) // nullif(count(*), 0), 100)::INT AS uniqueness,
            greatest(100 - 10 * ({text_issues}), 0) AS consistency,
            greatest(100 - 15 * ({numeric_issues}), 0) AS accuracy, {freshness} AS freshness
        FROM (SELECT *, {z_scores} FROM {source} WINDOW whole AS ({partition_clause})) {group and "GROUP BY " + group}))"""


def _sales_scores(source: str, group: str = "") -> str:
    return quality_scores(
        source,
        sql.SALE_TEXT_COLUMNS,
        sql.SALE_NUMERIC_COLUMNS,
        stamp="landed_at",
        group=group,
    )


SALES_SCORECARD = f"""
SELECT unnest(['Completeness', 'Uniqueness', 'Consistency', 'Accuracy', 'Freshness', 'Overall']) AS dimension,
    unnest([completeness, uniqueness, consistency, accuracy, freshness, overall]) AS score
FROM {_sales_scores("store_transactions")}
"""

STORE_SCORES = "SELECT * FROM " + _sales_scores(
    f"(SELECT *, {sql.trim_whitespace('store_location')} AS store FROM store_transactions)",
    "store",
)

_CLEANED_SALES = f"""(SELECT * FROM {sql.fill_sales_defaults("(SELECT DISTINCT * FROM store_transactions)")}
    WHERE NOT {sql.INVALID_SALE})"""

SCORES_BEFORE_AND_AFTER_CLEANING = f"""
SELECT 'raw' AS stage, *, overall >= 70 AS passes FROM {_sales_scores("store_transactions")}
UNION ALL SELECT 'cleaned', *, overall >= 70 FROM {_sales_scores(_CLEANED_SALES)}
"""

_TEXT_COLUMNS = {
    "product_reviews": sql.REVIEW_TEXT_COLUMNS,
    "product_catalog": sql.CATALOG_TEXT_COLUMNS,
    "passenger_manifest": sql.PASSENGER_TEXT_COLUMNS,
    "store_transactions": sql.SALE_TEXT_COLUMNS,
}
_NUMERIC_COLUMNS = {
    "product_catalog": ("price",),
    "passenger_manifest": sql.PASSENGER_NUMERIC_COLUMNS,
    "store_transactions": sql.SALE_NUMERIC_COLUMNS,
}
_CELL_CTES = f"""texts AS {sql.unpivot_tables(_TEXT_COLUMNS, "VARCHAR")}, numbers AS {sql.unpivot_tables(_NUMERIC_COLUMNS, "DOUBLE")},
    cells AS (SELECT * FROM texts UNION ALL SELECT * FROM numbers),
    judged AS (SELECT * FROM numbers JOIN {sql.summary_stats("numbers", "table_name, column_name")}
        USING (table_name, column_name) WHERE isfinite(v))"""

QUALITY_ISSUES = f"""
WITH {_CELL_CTES}
SELECT table_name, column_name, 'nulls' AS issue, count(*) AS affected FROM cells WHERE v IS NULL GROUP BY ALL
UNION ALL
SELECT table_name, column_name, 'extra_whitespace', count(*) FILTER (v <> {sql.trim_whitespace("v")}) AS affected
FROM texts GROUP BY ALL HAVING count(v) >= 2 AND affected > 0
UNION ALL
SELECT table_name, column_name, 'mixed_casing', count(*) FILTER (NOT regexp_matches(v, '[A-Z]')) AS affected
FROM texts GROUP BY ALL HAVING affected < count(v) AND affected > 0.1 * count(v) AND bool_or(regexp_matches(v, '[a-z]'))
UNION ALL
SELECT table_name, column_name, 'extreme_outliers', count(*) FROM judged WHERE n >= 5 AND abs(v - mean) / sd > 5
GROUP BY ALL
UNION ALL
SELECT table_name, column_name, 'negative_values', count(*) FROM judged
WHERE n >= 5 AND v < 0 AND regexp_matches(column_name, 'price|amount|total|quantity') GROUP BY ALL
"""

# Excludes the free-text reason column.
RECOMMENDED_STEPS = f"""
WITH {_CELL_CTES}, steps AS (
    SELECT 'product_reviews' AS table_name, '*' AS column_name, 'deduplicate' AS step_name, 'high' AS priority,
        count(*) - count(DISTINCT r) AS affected FROM product_reviews r
    UNION ALL SELECT 'passenger_manifest', '*', 'deduplicate', 'high', count(*) - count(DISTINCT p)
        FROM passenger_manifest p
    UNION ALL SELECT table_name, column_name, 'drop_column', 'high', count(*) - count(v) AS gaps
        FROM cells GROUP BY ALL HAVING gaps > 0.5 * count(*)
    UNION ALL SELECT table_name, column_name, 'fill_nulls', 'medium', count(*) - count(v) AS gaps
        FROM cells GROUP BY ALL HAVING gaps > 0.05 * count(*) AND gaps <= 0.5 * count(*)
    UNION ALL SELECT table_name, column_name, 'trim', 'low', count(*) FROM texts WHERE v <> {sql.trim_whitespace("v")}
        GROUP BY ALL
    UNION ALL SELECT table_name, column_name, 'redact_pii', 'high', count(*) FROM texts
        WHERE regexp_matches(v, '{"|".join(PII_PATTERNS.values())}') GROUP BY ALL
    UNION ALL SELECT table_name, column_name, 'coerce_number', 'medium', count({sql.number(sql.trim_whitespace("v"))}) AS parsed
        FROM texts GROUP BY ALL HAVING parsed >= 0.9 * count(v)
    UNION ALL SELECT table_name, column_name, 'coerce_date', 'medium',
        count({sql.parse_mixed_date(sql.trim_whitespace("v"))}) AS parsed
        FROM texts GROUP BY ALL HAVING parsed >= 0.9 * count(v)
    UNION ALL SELECT table_name, column_name, 'review_outliers', 'medium', count(*) FROM judged
        WHERE n >= 10 AND abs(v - mean) / sd > 3 GROUP BY ALL
)
SELECT * FROM steps WHERE affected > 0 AND table_name IN ('product_reviews', 'passenger_manifest')
"""
