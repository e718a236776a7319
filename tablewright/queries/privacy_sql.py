"""What the privacy queries return, in DuckDB SQL.

DuckDB's word boundaries and digits are ASCII, so these agree with the queries only where no match touches
a non-ASCII letter or digit. The tests cover such texts against Python's ``re``.
"""

from tablewright.queries import fragments_sql as sql

# The kinds of personal data and their patterns, in the order in which they are masked.
PII_PATTERNS = {
    "email": r"\b[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Z|a-z]{2,}\b",
    "phone": r"\b(?:\+?\d{1,3}[-.\s]?)?\(?\d{3}\)?[-.\s]?\d{3}[-.\s]?\d{4}\b",
    "ssn": r"\b\d{3}-\d{2}-\d{4}\b",
    "credit_card": r"\b(?:\d{4}[-\s]?){3}\d{4}\b",
    "ip_address": r"\b\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}\b",
}


def redact(text: str, kinds: int = len(PII_PATTERNS)) -> str:
    """A text after masking the first so many kinds."""
    for pattern in list(PII_PATTERNS.values())[:kinds]:
        text = f"regexp_replace({text}, '{pattern}', '***', 'g')"
    return text


def _extract_pii_matches(texts: str) -> str:
    found = ", ".join(
        f"regexp_extract_all(v, '{pattern}')" for pattern in PII_PATTERNS.values()
    )
    return f"""(SELECT * EXCLUDE (found), generate_subscripts(found, 1)::INT AS match_no, unnest(found) AS matched_text
        FROM (SELECT * EXCLUDE (v), unnest({list(PII_PATTERNS)}) AS pii_type, unnest([{found}]) AS found FROM {texts}))"""


REVIEW_ENTITIES = "SELECT * FROM " + _extract_pii_matches(
    sql.unpivot(
        sql.REVIEWS, ("review_text", "customer_name", "email"), "VARCHAR", "review_id"
    )
)

_REDACTION_COUNT_EXPR = " + ".join(
    f"len(regexp_extract_all({redact('text', done)}, '{pattern}'))"
    for done, pattern in enumerate(PII_PATTERNS.values())
)
REDACTED_DOCUMENTS = f"""
SELECT doc_id, {redact("text")} AS redacted_text, coalesce({_REDACTION_COUNT_EXPR}, 0)::INT AS redactions FROM documents
"""

_AUDITED_COLUMNS = {
    "store_transactions": sql.SALE_TEXT_COLUMNS,
    "product_reviews": sql.REVIEW_TEXT_COLUMNS,
    "documents": ("text", "lang", "source"),
    "conversations": ("role", "text"),
}
PII_BY_COLUMN = f"""
SELECT table_name, column_name, pii_type, count(*) AS match_count, count(*) FILTER (match_no = 1) AS rows_affected,
    count(DISTINCT matched_text) AS distinct_values
FROM {_extract_pii_matches(sql.unpivot_tables(_AUDITED_COLUMNS, "VARCHAR"))} GROUP BY ALL
"""

# One alternation with the longest phrases first is a leftmost-longest scan.
REVIEWS_WITH_KNOWN_PII_REDACTED = rf"""
WITH findings AS (
    SELECT unnest(json_extract({sql.extract_json("reply")}, '$[*]')) AS finding FROM model_calls
    WHERE task = 'pii_detection'
), phrases AS (
    SELECT DISTINCT {sql.json_string("finding", "text")} AS phrase FROM findings
    WHERE {sql.json_string("finding", "column")} = 'review_text' AND phrase <> ''
), searched AS (
    SELECT review_id, review_text,
        coalesce(string_agg(regexp_escape(phrase), '|' ORDER BY length(phrase) DESC), '[^\s\S]') AS pattern
    FROM {sql.REVIEWS} LEFT JOIN phrases ON contains(review_text, phrase) GROUP BY ALL
)
SELECT review_id, regexp_replace(review_text, pattern, '***', 'g') AS redacted_text,
    coalesce(len(regexp_extract_all(review_text, pattern)), 0)::INT AS redactions
FROM searched
"""

REVIEWS_WITH_DETECTED_PII_REDACTED = rf"""
WITH spotted AS (
    SELECT review_id, coalesce(contains(review_text, chr(128548)), false) AS withheld,
        if(withheld, NULL, review_text) AS text,
        regexp_extract_all(text, 'with (\p{{Lu}}\p{{Ll}}+ \p{{Lu}}\p{{Ll}}+)', 1) AS names,
        regexp_extract_all(text, '[0-9]+ \p{{Lu}}\p{{Ll}}+ (?:Lane|Row|Weg|Quay), \p{{Lu}}\p{{Ll}}+') AS places
    FROM {sql.REVIEWS}
), phrases AS (SELECT DISTINCT unnest(names || places) AS phrase FROM spotted), searched AS (
    SELECT spotted.*,
        coalesce(string_agg(regexp_escape(phrase), '|' ORDER BY length(phrase) DESC), '[^\s\S]') AS pattern
    FROM spotted LEFT JOIN phrases ON contains(text, phrase) GROUP BY ALL
)
SELECT review_id, regexp_replace(text, pattern, '***', 'g') AS redacted_text,
    coalesce(len(regexp_extract_all(text, pattern)), 0)::INT AS redactions, coalesce(len(names), 0)::INT AS persons,
    coalesce(len(places), 0)::INT AS addresses, withheld
FROM searched
"""
