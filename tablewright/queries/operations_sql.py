"""DuckDB reference SQL for the load audit, export and run history queries."""

from tablewright.queries import fragments_sql as sql

# Excludes durations and the lists of added and removed columns.
AUDITED_ROW_COUNTS = f"""
SELECT unnest([1, 2, 3, 4, 5, 6]) AS step_no,
    unnest(['read', 'drop_stamp', 'dedup', 'validate', 'keep_valid', 'save']) AS step_name, 'completed' AS status,
    unnest([0, raw, raw, kept, kept, valid]) AS rows_in, unnest([raw, raw, kept, kept, valid, valid]) AS rows_out
FROM (SELECT (SELECT count(*) FROM store_transactions) AS raw, count(*) AS kept,
          count(*) FILTER (NOT {sql.INVALID_SALE}) AS valid
      FROM (SELECT DISTINCT * FROM {sql.SALES_WITHOUT_LANDED_AT}))
"""

# Excludes file sizes.
EXPORT_CONTROL_TOTALS = """
SELECT unnest(['csv', 'parquet', 'json', 'ndjson']) AS file_format, count(*) AS rows_written, count(*) AS rows_read,
    count(*) - count(notes) AS null_notes, count(*) FILTER (notes = '') AS empty_notes,
    coalesce(sum(length(notes)), 0)::BIGINT AS notes_chars, coalesce(sum(quantity), 0)::BIGINT AS quantity_sum,
    max(landed_at) AS last_landed_at
FROM store_transactions
"""

COLUMN_LINEAGE = """
SELECT job_name, column_name, step_name, change_kind, count(DISTINCT run_id) AS run_count,
    min(started_at) AS first_seen, max(started_at) AS last_seen
FROM (SELECT *, 'added' AS change_kind, unnest(columns_added) AS column_name FROM step_runs
      UNION ALL SELECT *, 'removed', unnest(columns_removed) FROM step_runs)
WHERE status = 'completed' AND column_name IS NOT NULL GROUP BY ALL
"""

RUN_TOTALS = f"""
WITH runs AS (
    SELECT run_id, min(job_name) AS job_name,
        CASE WHEN bool_or(status = 'failed') THEN 'failed' WHEN bool_or(status IN ('running', 'pending')) THEN 'running'
             ELSE 'completed' END AS run_status,
        count(*) AS step_count, count(*) FILTER (status = 'failed') AS failed_steps,
        if(run_status = 'completed',
            coalesce(last(rows_out ORDER BY step_no, step_id) FILTER (rows_out IS NOT NULL), 0), 0)
            AS rows_processed,
        (epoch_us(max(finished_at)) - epoch_us(min(started_at))) / 1e6 AS duration_seconds
    FROM (SELECT DISTINCT * FROM step_runs) GROUP BY run_id
), used AS (
    SELECT run_id, count(*) AS calls, sum(coalesce(input_tokens, 0) + coalesce(output_tokens, 0)) AS tokens
    FROM {sql.CALLS} WHERE error_text IS NULL GROUP BY run_id
)
SELECT runs.*, coalesce(calls, 0) AS call_count, coalesce(tokens, 0)::BIGINT AS token_count
FROM runs LEFT JOIN used USING (run_id)
"""
