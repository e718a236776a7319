"""DuckDB reference SQL for the cleaning queries."""

from tablewright.queries import fragments_sql as sql

_DISTINCT_SALES = (
    "(SELECT DISTINCT * EXCLUDE (landed_at, salesperson) FROM store_transactions)"
)

CLEAN_TRANSACTIONS = f"""
SELECT * REPLACE ({sql.parse_mixed_date("txn_date")} AS txn_date, coalesce(quantity, 0) AS quantity,
    coalesce(payment_method, 'Unknown') AS payment_method, coalesce(notes, '') AS notes)
FROM {sql.transform_columns(_DISTINCT_SALES, tuple(name for name in sql.SALE_TEXT_COLUMNS if name != "salesperson"), sql.trim_whitespace)}
"""

SPARSE_COLUMN_DECISIONS = """
SELECT column_name, n - filled AS null_count, coalesce((n - filled) / nullif(n, 0), 0) AS null_fraction,
    CASE WHEN column_name = 'ticket' THEN 'removed' WHEN null_fraction > 0.5 THEN 'sparse' ELSE 'kept' END AS decision
FROM (UNPIVOT (SELECT count(*) AS n, count(COLUMNS(*)) FROM passenger_manifest)
      ON COLUMNS(* EXCLUDE n) INTO NAME column_name VALUE filled)
"""

FIRST_PURCHASES = """
SELECT *, count(*) OVER (PARTITION BY customer_id, product_id) - 1 AS rows_dropped
FROM store_transactions
QUALIFY row_number() OVER (PARTITION BY customer_id, product_id ORDER BY landed_at,
    transaction_id NULLS FIRST, txn_date NULLS FIRST, quantity NULLS FIRST, unit_price NULLS FIRST,
    total NULLS FIRST, payment_method NULLS FIRST, store_location NULLS FIRST, salesperson NULLS FIRST,
    notes NULLS FIRST) = 1
"""

COERCED_REVIEWS = f"""
SELECT review_id, stars AS rating, day AS review_date,
    given_rating IS NOT NULL AND stars IS NULL AS rating_rejected,
    given_date IS NOT NULL AND day IS NULL AS date_rejected
FROM (SELECT review_id, rating AS given_rating, review_date AS given_date,
          {sql.number(sql.trim_whitespace("rating"))} AS stars, {sql.parse_mixed_date(sql.trim_whitespace("review_date"))} AS day
      FROM {sql.REVIEWS})
"""

MEDIAN_FILLED_PASSENGERS = """
SELECT passenger_id, coalesce(p.age, median(p.age) FILTER (isfinite(p.age)) OVER ()) AS age,
    coalesce(p.fare, median(p.fare) FILTER (isfinite(p.fare)) OVER ()) AS fare, p.age IS NULL AS age_filled
FROM (SELECT DISTINCT * FROM passenger_manifest) p
"""

SALES_WITHIN_FENCES = f"""
WITH checked AS {sql.unpivot("store_transactions", ("quantity", "unit_price"), "DOUBLE")},
    fences AS {sql.summary_stats("checked", "column_name")}
SELECT transaction_id, product_id, quantity, unit_price, total, landed_at
FROM store_transactions
LEFT JOIN fences q ON q.column_name = 'quantity'
LEFT JOIN fences p ON p.column_name = 'unit_price'
WHERE (q.n IS NULL OR quantity BETWEEN q.lower_fence AND q.upper_fence)
  AND (p.n IS NULL OR unit_price BETWEEN p.lower_fence AND p.upper_fence)
"""

STABLE_EVENT_RANGES = """
WITH RECURSIVE passes AS (
    SELECT event_type, -1 AS rounds, count(*) AS started, list_sort(list(value)) AS kept, true AS shrank,
        0::DOUBLE AS lower_fence, 0::DOUBLE AS upper_fence
    FROM events WHERE isfinite(value) GROUP BY event_type
    UNION ALL
    SELECT event_type, rounds + 1, started, list_filter(kept, lambda v: v BETWEEN low AND high),
        kept[1] < low OR kept[-1] > high, low, high
    FROM (SELECT *, kept[floor((len(kept) - 1) / 4 + 0.5)::BIGINT + 1] AS q1,
              kept[floor(3 * (len(kept) - 1) / 4 + 0.5)::BIGINT + 1] AS q3,
              q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
          FROM passes WHERE shrank)
)
SELECT event_type, rounds, len(passes.kept) AS kept, started - len(passes.kept) AS removed, lower_fence, upper_fence
FROM passes WHERE NOT shrank
"""
