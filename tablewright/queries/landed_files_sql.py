"""DuckDB reference SQL for JSON file ingestion. Delimited files are tested against the ``csv`` module."""

from tablewright.queries import fragments_sql as sql

_FIELD_EXPRS = ", ".join(
    f"{(sql.json_number if name in sql.SALE_NUMERIC_COLUMNS else sql.json_string)('sale', name)} AS {name}"
    for name in (
        *sql.SALE_TEXT_COLUMNS[:4],
        *sql.SALE_NUMERIC_COLUMNS,
        *sql.SALE_TEXT_COLUMNS[4:],
    )
)

JSON_SALES = f"""
WITH documents AS (
    SELECT file_id, by_line, unnest(if(by_line, string_split(text, chr(10)), [text])) AS document
    FROM (SELECT file_id, lower(file_name) LIKE '%.ndjson' AS by_line, ltrim(content, chr(65279)) AS text
          FROM landed_files WHERE lower(file_name) LIKE '%.json' OR by_line)
), parsed AS (
    SELECT file_id, try_cast(document AS JSON) AS body,
        if(json_type(body) = 'ARRAY' AND NOT by_line, json_extract(body, '$[*]'), [body]) AS items,
        len(list_filter(items, lambda item: json_type(item) IS DISTINCT FROM 'OBJECT')) > 0 AS malformed
    FROM documents WHERE {sql.trim_whitespace("document")} <> ''
)
SELECT file_id, {_FIELD_EXPRS}, malformed
FROM (SELECT file_id, malformed, unnest(if(malformed, [NULL], items)) AS sale FROM parsed)
"""
