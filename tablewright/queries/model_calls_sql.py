"""DuckDB reference SQL for the model call queries."""

from tablewright.queries import fragments_sql as sql

# Omits the free-form error text.
FALLBACK_ANSWERS = f"""
SELECT review_id, provider, CASE provider WHEN 'beta' THEN 1 WHEN 'alpha' THEN 2 ELSE 3 END AS attempts,
    if(provider IS NULL, NULL, sha256(prompt)) AS content, if(provider IS NULL, NULL, strlen(prompt)) AS input_tokens,
    provider IS NULL AS failed
FROM (SELECT review_id, coalesce(review_text, '') AS prompt,
          CASE WHEN length(prompt) <= 200 THEN 'beta' WHEN length(prompt) = strlen(prompt) THEN 'alpha'
               WHEN length(prompt) <= 600 THEN 'gamma' END AS provider
      FROM {sql.REVIEWS})
"""

LOGGED_RESULTS = f"""(
WITH replies AS (
    SELECT call_id, called_at, review_ids, {sql.extract_json("reply")} AS body FROM {sql.CALLS}
    WHERE task = 'enrichment'
), items AS (
    SELECT call_id, called_at, generate_subscripts(review_ids, 1) AS item_no, unnest(review_ids) AS review_id,
        json_extract(body, '$[*]') || json_extract(body, '$.results[*]') AS results
    FROM replies
)
SELECT call_id, called_at, item_no::INT AS item_no, review_id, coalesce(json_type(e) = 'OBJECT', false) AS answered,
    coalesce({sql.json_string("e", "sentiment.label")}, 'unknown') AS sentiment_label,
    coalesce({sql.json_coerce_number("e", "sentiment.score")}, 0) AS sentiment_score,
    coalesce(list_filter(list_transform(json_extract(e, '$.entities[*]'), lambda x: {sql.json_string("x", "text")}),
        lambda x: x IS NOT NULL), []) AS entities,
    coalesce({sql.json_string("e", "category")}, {sql.json_string("e", "category.label")}, '') AS category,
    coalesce({sql.json_string("e", "language")}, {sql.json_string("e", "language.label")}, '') AS detected_language
FROM (SELECT *, results[item_no] AS e FROM items))"""

PARSED_REPLIES = f"SELECT * EXCLUDE (called_at) FROM {LOGGED_RESULTS}"

PRICED_CALLS = f"""(
SELECT c.*, model_prefix,
    coalesce((coalesce(input_tokens, 0) * input_usd + coalesce(output_tokens, 0) * output_usd) / 1000000, 0) AS cost_usd
FROM {sql.CALLS} c
LEFT JOIN model_prices p ON c.provider = p.provider AND starts_with(coalesce(model_name, ''), model_prefix)
QUALIFY row_number() OVER (PARTITION BY call_id ORDER BY length(model_prefix) DESC) = 1)"""

CALL_COSTS = f"""
SELECT call_id, provider, model_name, model_prefix, cost_usd FROM {PRICED_CALLS} WHERE error_text IS NULL
"""

USAGE_LEDGER = f"""
SELECT grouping(c.provider) = 1 AS is_total, coalesce(c.provider, 'TOTAL') AS provider, count(*) AS call_count,
    coalesce(sum(input_tokens), 0)::BIGINT AS input_tokens, coalesce(sum(output_tokens), 0)::BIGINT AS output_tokens,
    coalesce(sum(cost_usd), 0) AS cost_usd, coalesce(avg(latency_ms), 0) AS avg_latency_ms
FROM {PRICED_CALLS} c WHERE error_text IS NULL GROUP BY ROLLUP (c.provider)
"""
