"""DuckDB reference SQL for the review labelling queries."""

from tablewright.queries import fragments_sql as sql
from tablewright.queries.model_calls_sql import LOGGED_RESULTS


def label_with_lexicon(source: str, text: str, default_sentiment: str) -> str:
    """Build a subquery that returns each ``review_id`` with five lexicon-derived enrichment columns."""
    return rf"""(
    WITH hits AS (
        SELECT review_id, kind, if(kind = 'entity', term, tag) AS name, count(*) AS n
        FROM (SELECT review_id, lower(unnest(regexp_extract_all({text}, '\pL+'))) AS term FROM {source})
        JOIN lexicon_terms USING (term) GROUP BY ALL
    ), tallied AS (
        SELECT review_id, coalesce(sum(n) FILTER (kind = 'sentiment' AND name = 'positive'), 0) AS good,
            coalesce(sum(n) FILTER (kind = 'sentiment' AND name = 'negative'), 0) AS bad,
            list(name ORDER BY name) FILTER (kind = 'entity') AS named,
            first(name ORDER BY n DESC, name) FILTER (kind = 'topic') AS topic,
            first(name ORDER BY n DESC, name) FILTER (kind = 'language') AS tongue
        FROM hits GROUP BY ALL
    )
    SELECT review_id,
        CASE WHEN good IS NULL THEN '{default_sentiment}' WHEN good > bad THEN 'positive'
            WHEN good < bad THEN 'negative'
             WHEN good = 0 THEN 'neutral' ELSE 'mixed' END AS sentiment_label,
        coalesce((good - bad) / nullif(good + bad, 0), 0) AS sentiment_score, coalesce(named, []) AS entities,
        coalesce(topic, '') AS category, coalesce(tongue, '') AS detected_language
    FROM {source} LEFT JOIN tallied USING (review_id))"""


LEXICON_LABELS = "SELECT * FROM " + label_with_lexicon(
    sql.REVIEWS, "review_text", "neutral"
)
MODEL_LABELS = "SELECT * FROM " + label_with_lexicon(
    sql.REVIEWS, "left(review_text, 500)", "unknown"
)
WHOLE_TEXT_MODEL_LABELS = "SELECT * FROM " + label_with_lexicon(
    sql.REVIEWS, "review_text", "unknown"
)

LABEL_DISTRIBUTIONS = f"""
SELECT dimension, label, count(*) AS review_count, count(*) / sum(count(*)) OVER (PARTITION BY dimension) AS share,
    row_number() OVER (PARTITION BY dimension ORDER BY count(*) DESC, label)::INT AS rank_no
FROM (UNPIVOT ({LEXICON_LABELS}) ON sentiment_label, category, detected_language INTO NAME dimension VALUE label)
GROUP BY dimension, label
"""

RATING_CONFLICTS = f"""
WITH latest AS (
    SELECT review_id, sentiment_label, call_id FROM {LOGGED_RESULTS} WHERE sentiment_label <> 'unknown'
    QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY called_at DESC, call_id DESC, item_no DESC) = 1
)
SELECT *, CASE WHEN rating >= 4 AND sentiment_label = 'negative' THEN 'high_rating_negative'
               WHEN rating <= 2 AND sentiment_label = 'positive' THEN 'low_rating_positive' END AS conflict
FROM (SELECT review_id, product_id, {sql.number(sql.trim_whitespace("rating"))} AS rating FROM {sql.REVIEWS})
JOIN latest USING (review_id) WHERE conflict IS NOT NULL
"""

# Training labels for the classifiers. Predictions are evaluated by accuracy on the holdout set.
RATED_SENTIMENTS = f"""
SELECT review_id, right(review_id, 1) IN ('0', '5') AS held_out,
    CASE WHEN stars IN ('1', '2') THEN 'negative' WHEN stars = '3' THEN 'neutral'
         WHEN stars IN ('4', '5') THEN 'positive' END AS label
FROM (SELECT review_id, {sql.trim_whitespace("rating")} AS stars FROM {sql.REVIEWS})
"""
DECLARED_LANGUAGES = f"""
SELECT review_id, right(review_id, 1) IN ('0', '5') AS held_out,
    if(code IN ('en', 'es', 'fr', 'de'), code, NULL) AS label
FROM (SELECT review_id, lower({sql.trim_whitespace("lang")}) AS code FROM {sql.REVIEWS})
"""
ASSIGNED_CATEGORIES = f"""
SELECT review_id, right(review_id, 1) IN ('0', '5') AS held_out,
    first(category ORDER BY called_at DESC, call_id DESC, item_no DESC) FILTER (category <> '') AS label
FROM {sql.REVIEWS} LEFT JOIN {LOGGED_RESULTS} USING (review_id) GROUP BY review_id
"""
