"""Expected results of the validation queries, in DuckDB SQL."""

from tablewright.queries import fragments_sql as sql

_FAILURE_COUNTS = {
    ("not_null", "transaction_id"): "count(*) - count(transaction_id)",
    ("not_null", "txn_date"): "count(*) - count(txn_date)",
    ("not_null", "quantity"): "count(*) - count(quantity)",
    ("unique", "transaction_id"): "count(*) - count(DISTINCT [transaction_id])",
    ("range", "quantity"): "count(*) FILTER (quantity NOT BETWEEN 0 AND 10000)",
    ("range", "unit_price"): "count(*) FILTER (unit_price NOT BETWEEN 0 AND 100000)",
    (
        "total_matches",
        "total",
    ): "count(*) FILTER (abs(total - quantity * unit_price) > 0.01)",
    ("marked_rows", "*"): f"count(*) FILTER ({sql.INVALID_SALE})",
}

CHECK_FAILURES = " UNION ALL ".join(
    f"""SELECT '{check}' AS check_name, '{name}' AS column_name, count(*) AS rows_checked, {count_expr} AS failed_rows,
        failed_rows = 0 AS passed
    FROM store_transactions"""
    for (check, name), count_expr in _FAILURE_COUNTS.items()
)

QUARANTINED_SALES = f"""
SELECT *, list_filter([
    if(transaction_id IS NULL, 'transaction_id_null', NULL), if(txn_date IS NULL, 'txn_date_null', NULL),
    if(quantity IS NULL, 'quantity_null', NULL), if(quantity NOT BETWEEN 0 AND 10000, 'quantity_range', NULL),
    if(unit_price NOT BETWEEN 0 AND 100000, 'unit_price_range', NULL)], lambda reason: reason IS NOT NULL) AS reasons
FROM store_transactions WHERE {sql.INVALID_SALE}
"""

REVIEW_RULE_OUTCOMES = f"""
SELECT rule_name, column_name, if(failed_rows > 0, 'error', 'passed') AS outcome, failed_rows
FROM (SELECT unnest(['email_shape', 'rating_stars', 'known_language', 'text_length']) AS rule_name,
    unnest(['email', 'rating', 'lang', 'review_text']) AS column_name,
    unnest([count(*) FILTER (NOT regexp_full_match(email, '{sql.EMAIL_PATTERN}')),
        count(*) FILTER (rating NOT IN ('1', '2', '3', '4', '5')),
            count(*) FILTER (lang NOT IN ('en', 'es', 'fr', 'de')),
        count(*) FILTER (length(review_text) NOT BETWEEN 1 AND 5000)]) AS failed_rows
    FROM product_reviews)
UNION ALL VALUES ('broken_rule', 'rating', 'warning', NULL), ('phone_shape', 'phone', 'skipped', NULL)
"""

UNKNOWN_PRODUCT_IDS = f"""
WITH known AS (SELECT product_id AS id FROM product_catalog WHERE product_id IS NOT NULL)
SELECT product_id, count(*) FILTER (sold) AS sale_rows, count(*) FILTER (NOT sold) AS review_rows,
    {sql.trim_whitespace("product_id")} IN (SELECT {sql.trim_whitespace("id")} FROM known) AS fixed_by_trim
FROM (SELECT product_id, true AS sold FROM store_transactions UNION ALL SELECT product_id, false FROM product_reviews)
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM known)
GROUP BY product_id
"""

PASSENGER_FINDINGS = """
SELECT passenger_id, 'implausible_age' AS finding, 'error' AS severity FROM passenger_manifest
WHERE age < 0 OR age > 120
UNION SELECT passenger_id, 'negative_fare', 'error' FROM passenger_manifest WHERE fare < 0
UNION SELECT passenger_id, 'child_alone', 'warning' FROM passenger_manifest
    WHERE age >= 0 AND age < 12 AND sibsp = 0 AND parch = 0
"""

# Omits the message column, which is free-form text.
WHOLE_TABLE_FINDINGS = """
SELECT 'unique' AS check_name, transaction_id, landed_at, count(*) OVER (PARTITION BY transaction_id) AS affected
FROM store_transactions QUALIFY affected > 1
UNION ALL SELECT 'dominant_product', NULL, NULL, max(n) FILTER (product_id IS NOT NULL) AS top
FROM (SELECT product_id, count(*) AS n FROM store_transactions GROUP BY ALL) HAVING 20 * top > sum(n)
UNION ALL SELECT 'missing_days', NULL, NULL, max(day_no) - min(day_no) + 1 - count(DISTINCT day_no) AS gaps
FROM (SELECT floor(epoch(landed_at) / 86400)::BIGINT AS day_no FROM store_transactions) HAVING gaps > 0
"""
