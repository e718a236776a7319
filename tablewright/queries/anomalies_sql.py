"""DuckDB SQL reference implementations of the anomaly queries."""

from tablewright.queries import fragments_sql as sql

IS_Z_OUTLIER = "n >= 10 AND coalesce(abs(v - mean) / sd > 3, false)"
IS_IQR_OUTLIER = "n >= 10 AND q1 < q3 AND v NOT BETWEEN lower_fence AND upper_fence"


def values_with_column_stats(
    source: str, numeric_columns: tuple[str, ...], id_columns: str
) -> str:
    """Build a subquery that joins each finite numeric value ``v`` to its column's summary statistics."""
    unpivoted = sql.unpivot(source, numeric_columns, "DOUBLE", id_columns)
    column_stats = sql.summary_stats(unpivoted, "column_name")
    return f"(SELECT * FROM {unpivoted} JOIN {column_stats} USING (column_name) WHERE isfinite(v))"


_AMOUNTS = values_with_column_stats(
    "store_transactions", sql.SALE_NUMERIC_COLUMNS, "transaction_id, quantity"
)
_Z_FINDINGS = f"""(
SELECT transaction_id, quantity, column_name, v AS observed, abs(v - mean) / sd AS z_score,
    'data_error' AS anomaly_type,
    if(z_score < 5, 'warning', 'critical') AS severity, least(z_score / 10, 1) AS confidence
FROM {_AMOUNTS} WHERE {IS_Z_OUTLIER})"""

ZSCORE_OUTLIERS = f"SELECT * EXCLUDE (quantity) FROM {_Z_FINDINGS}"

IQR_OUTLIERS = f"""
SELECT transaction_id, column_name, v AS observed, lower_fence, upper_fence, 'warning' AS severity,
    0.7::DOUBLE AS confidence
FROM {_AMOUNTS} WHERE {IS_IQR_OUTLIER} AND NOT ({IS_Z_OUTLIER})
"""

RULE_VIOLATIONS = f"""
SELECT transaction_id, landed_at, 'total_mismatch' AS rule_name, 'total' AS column_name,
    'inconsistency' AS anomaly_type, 'warning' AS severity, 0.9::DOUBLE AS confidence
FROM store_transactions WHERE abs(total - quantity * unit_price) > 0.01
UNION ALL
SELECT transaction_id, landed_at, 'large_cash', 'multiple', 'inconsistency', 'warning', 0.9
FROM store_transactions WHERE payment_method = 'Cash' AND total > 1000
UNION ALL
SELECT transaction_id, landed_at, 'negative_value', column_name, 'data_error', 'critical', 0.95
FROM {sql.unpivot("store_transactions", sql.SALE_NUMERIC_COLUMNS, "DOUBLE", "transaction_id, landed_at")} WHERE v < 0
"""

DUPLICATE_REVIEWS = f"""
WITH grouped AS (
    SELECT review_id, min(review_id) OVER same AS first_review_id, count(*) OVER same AS group_size FROM {sql.REVIEWS}
    WINDOW same AS (PARTITION BY customer_name, email, rating, review_text, review_date)
)
SELECT *, 'potential_fraud' AS anomaly_type, 'warning' AS severity, 0.6::DOUBLE AS confidence FROM grouped
WHERE group_size > 1 AND (SELECT count(*) FILTER (group_size > 1) < 0.1 * count(*) FROM grouped)
"""

FINDING_COUNTS = f"""
WITH grouped AS (SELECT count(*) OVER (PARTITION BY {sql.SALE_CONTENT_COLUMNS}) > 1 AS shared FROM store_transactions)
SELECT *, (SELECT count(*) FROM store_transactions) AS total_rows FROM (
    SELECT rule_name, column_name, severity, count(*) AS findings FROM (
        SELECT 'zscore' AS rule_name, column_name, severity FROM ({ZSCORE_OUTLIERS})
        UNION ALL SELECT 'iqr', column_name, severity FROM ({IQR_OUTLIERS})
        UNION ALL SELECT rule_name, column_name, severity FROM ({RULE_VIOLATIONS})
        UNION ALL SELECT 'duplicate_content', 'multiple', 'warning' FROM grouped
            WHERE shared AND (SELECT count(*) FILTER (shared) < 0.1 * count(*) FROM grouped)
    ) GROUP BY ALL)
"""

INVALID_DATES = f"""
SELECT transaction_id, txn_date, {sql.parse_mixed_date(sql.trim_whitespace("txn_date"))} AS parsed_date,
    if(parsed_date IS NULL, 'invalid', 'future') AS problem,
        (parsed_date - {sql.to_utc("landed_at")}::DATE)::INT AS days_ahead
FROM store_transactions WHERE txn_date IS NOT NULL AND coalesce(days_ahead > 0, true)
"""

_NULLABLE_COLUMNS = (
    *sql.SALE_TEXT_COLUMNS[:4],
    *sql.SALE_NUMERIC_COLUMNS,
    *sql.SALE_TEXT_COLUMNS[4:],
)
_NAMES_IF_NULL = ", ".join(
    f"if({name} IS NULL, '{name}', NULL)" for name in _NULLABLE_COLUMNS
)
SPARSE_SALES = f"""
SELECT transaction_id, landed_at, len(null_columns)::INT AS null_count, null_columns,
    (null_count - avg(null_count) OVER ()) / nullif(stddev_samp(null_count) OVER (), 0) AS z_score
FROM (SELECT *, list_filter([{_NAMES_IF_NULL}], lambda name: name IS NOT NULL) AS null_columns FROM store_transactions)
QUALIFY z_score > 3 AND count(*) OVER () >= 10
"""

PRODUCT_OUTLIERS = f"""
SELECT transaction_id, product_id, total, n AS product_rows, lower_fence, upper_fence
FROM (SELECT *, total AS v FROM store_transactions)
JOIN {sql.summary_stats("(SELECT product_id, total AS v FROM store_transactions)", "product_id")} USING (product_id)
WHERE isfinite(v) AND {IS_IQR_OUTLIER}
"""

# Omits the explanation column because it is free-form text.
EXPLAINED_OUTLIERS = f"""
SELECT transaction_id, column_name, observed, if(bulk, 'legitimate_outlier', anomaly_type) AS anomaly_type,
    CASE WHEN bulk THEN 'info' WHEN answered THEN 'critical' ELSE severity END AS severity,
    if(bulk, 0.4, confidence) AS confidence,
    CASE WHEN bulk THEN 'ignore' WHEN answered THEN 'investigate' ELSE '' END AS recommended_action
FROM (SELECT *, quantity <= 30000 AS answered, quantity BETWEEN 101 AND 30000 AS bulk FROM {_Z_FINDINGS})
"""

REVIEW_RINGS = f"""
WITH RECURSIVE posts AS (
    SELECT lower({sql.trim_whitespace("email")}) AS account, {sql.trim_whitespace("review_text")} AS text
    FROM {sql.REVIEWS} WHERE contains(email, '@')
), links AS (
    SELECT DISTINCT a.account, b.account AS other FROM posts a JOIN posts b USING (text)
    WHERE length(text) >= 120 AND a.account <> b.account
), reach AS (
    SELECT account, account AS other FROM links
    UNION SELECT reach.account, links.other FROM reach JOIN links ON reach.other = links.account
)
SELECT * FROM (SELECT account, min(other) AS ring_id, count(*) AS ring_size FROM reach GROUP BY ALL)
JOIN (SELECT account, count(*) AS review_count FROM posts GROUP BY ALL) USING (account)
"""
