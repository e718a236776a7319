"""DuckDB SQL fragments shared by the ``*_sql`` modules.

Constants are deliberately duplicated rather than imported from the library, so that a mistake on either
side shows up as a result mismatch.
"""

SALE_TEXT_COLUMNS = (
    "transaction_id",
    "txn_date",
    "customer_id",
    "product_id",
    "payment_method",
    "store_location",
    "salesperson",
    "notes",
)
SALE_NUMERIC_COLUMNS = ("quantity", "unit_price", "total")
SALE_CONTENT_COLUMNS = "txn_date, payment_method, store_location, salesperson, notes"
REVIEW_TEXT_COLUMNS = (
    "review_id",
    "product_id",
    "customer_name",
    "email",
    "rating",
    "review_text",
    "review_date",
    "lang",
)
CATALOG_TEXT_COLUMNS = ("product_id", "product_name", "category", "description", "sku")
PASSENGER_TEXT_COLUMNS = ("full_name", "sex", "ticket", "cabin", "embarked")
PASSENGER_NUMERIC_COLUMNS = (
    "passenger_id",
    "survived",
    "pclass",
    "age",
    "sibsp",
    "parch",
    "fare",
)

REVIEWS = "(SELECT DISTINCT * FROM product_reviews)"
CALLS = "(SELECT DISTINCT * FROM model_calls)"
SALES_WITHOUT_LANDED_AT = "(SELECT * EXCLUDE (landed_at) FROM store_transactions)"
INVALID_SALE = """coalesce(transaction_id IS NULL OR txn_date IS NULL OR quantity IS NULL
    OR quantity NOT BETWEEN 0 AND 10000 OR unit_price NOT BETWEEN 0 AND 100000, false)"""

NUMBER_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
EMAIL_PATTERN = r"[^@ ]+@[^@ ]+\.[A-Za-z]{2,}"
_WHITESPACE_PATTERN = r"[\t-\r\x{85}\pZ]"


def trim_whitespace(text: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace."""
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def nullify_tokens(text: str) -> str:
    """Return SQL that replaces null tokens such as ``N/A`` with null."""
    return f"CASE WHEN {text} NOT IN ('', 'NULL', 'null', 'N/A', 'n/a', 'NA', 'None', 'none', '-') THEN {text} END"


def number(text: str) -> str:
    """Return SQL that parses a string as a double, yielding null if it is not numeric."""
    return f"CASE WHEN regexp_full_match({text}, '{NUMBER_PATTERN}') THEN try_cast({text} AS DOUBLE) END"


def parse_mixed_date(text: str) -> str:
    """Return SQL that parses a date string in any of the three supported formats."""
    return rf"""CASE WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d|\d\d/\d\d/\d{{4}}|\d\d-[A-Za-z]{{3}}-\d{{4}}')
        THEN try_strptime({text}, ['%Y-%m-%d', '%m/%d/%Y', '%d-%b-%Y'])::DATE END"""


def to_utc(timestamp: str) -> str:
    """Return SQL that converts a timestamp to a timezone-naive UTC timestamp."""
    return f"make_timestamp(epoch_us({timestamp}))"


def transform_columns(source: str, columns: tuple[str, ...], transform) -> str:
    """Return a subquery that applies ``transform`` to each of the given columns."""
    return f"(SELECT * REPLACE ({', '.join(f'{transform(name)} AS {name}' for name in columns)}) FROM {source})"


def fill_sales_defaults(source: str) -> str:
    """Return a sales subquery with strings trimmed and nulls in ``notes`` and ``salesperson`` filled."""
    return f"""(SELECT * REPLACE (coalesce(notes, '') AS notes, coalesce(salesperson, 'Unknown') AS salesperson)
        FROM {transform_columns(source, SALE_TEXT_COLUMNS, trim_whitespace)})"""


def unpivot(
    source: str, columns: tuple[str, ...], value_type: str, id_exprs: str = ""
) -> str:
    """Return a subquery that unpivots columns to ``column_name`` and ``v``, after the select list ``id_exprs``."""
    values = ", ".join(f"{name}::{value_type}" for name in columns)
    return f"(SELECT {id_exprs and id_exprs + ','} unnest({list(columns)}) AS column_name, unnest([{values}]) AS v FROM {source})"


def unpivot_tables(
    columns_by_table: dict[str, tuple[str, ...]], value_type: str
) -> str:
    """Return a subquery that unpivots and unions several tables, adding a ``table_name`` column."""
    subqueries = [
        unpivot(table, columns, value_type, f"'{table}' AS table_name")
        for table, columns in columns_by_table.items()
    ]
    return f"({' UNION ALL '.join(subqueries)})"


def summary_stats(source: str, group_keys: str) -> str:
    """Return a subquery with the count, mean, standard deviation, quartiles and IQR fences of finite ``v`` per group."""
    return f"""(SELECT * EXCLUDE (sorted), sorted[floor((n - 1) / 4 + 0.5)::BIGINT + 1] AS q1,
            sorted[floor(3 * (n - 1) / 4 + 0.5)::BIGINT + 1] AS q3,
            q1 - 1.5 * (q3 - q1) AS lower_fence, q3 + 1.5 * (q3 - q1) AS upper_fence
        FROM (SELECT {group_keys}, count(*) AS n, avg(v) AS mean, list_sort(list(v)) AS sorted,
                  CASE WHEN min(v) < max(v) THEN stddev_samp(v) END AS sd
              FROM {source} WHERE isfinite(v) GROUP BY ALL))"""


def extract_json(reply: str) -> str:
    """Return SQL that parses a reply as JSON after stripping any code fence, yielding null if it is invalid."""
    text = trim_whitespace(reply)
    body = rf"regexp_replace(regexp_replace({text}, '^[^\n]*\n?', ''), '(?s)^(.*)```.*$', '\1')"
    return f"try_cast(CASE WHEN starts_with({text}, '```') THEN {body} ELSE {text} END AS JSON)"


def json_string(value: str, path: str) -> str:
    """Return SQL that extracts the JSON string at ``path``, yielding null for other types."""
    return f"CASE WHEN json_type({value}, '$.{path}') = 'VARCHAR' THEN json_extract_string({value}, '$.{path}') END"


def json_number(value: str, path: str) -> str:
    """Return SQL that extracts the JSON number at ``path``, yielding null for other types."""
    return f"""CASE WHEN json_type({value}, '$.{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN json_extract_string({value}, '$.{path}')::DOUBLE END"""


def json_coerce_number(value: str, path: str) -> str:
    """Return SQL that coerces the JSON number or numeric string at ``path`` to a double."""
    return f"coalesce({json_number(value, path)}, {number(json_string(value, path))})"
