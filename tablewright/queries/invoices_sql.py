"""DuckDB reference SQL for the invoice queries."""

from tablewright.queries import fragments_sql as sql

_TEXT_DEFAULTS = {
    "vendor_name": "",
    "vendor_address": "",
    "invoice_number": "",
    "invoice_date": "",
    "due_date": "",
    "currency": "USD",
    "notes": "",
}
_AMOUNTS = ("subtotal", "tax", "total")
_FIELDS = (*list(_TEXT_DEFAULTS)[:5], "line_items", *_AMOUNTS, "currency", "notes")


def issues(invoices: str, key: str) -> str:
    """Return a subquery with one row per validation issue in the ``invoices`` relation."""
    return f"""(
    WITH filled AS (
        SELECT {key}, vendor_name, invoice_number, line_items, coalesce(subtotal, 0) AS net, coalesce(tax, 0) AS levy,
            coalesce(total, 0) AS gross,
            list_reduce(list_transform(line_items, lambda l: coalesce(l.total, 0)), lambda a, b: a + b,
                0::DOUBLE) AS line_sum
        FROM {invoices}
    ), lines AS (SELECT {key}, generate_subscripts(line_items, 1)::INT AS line_no, unnest(line_items) AS l FROM filled)
    SELECT {key}, 'total_mismatch' AS issue_type, 'subtotal' AS field_name, 0 AS line_no, 'warning' AS severity,
        line_sum AS expected
    FROM filled WHERE len(line_items) > 0 AND net > 0 AND abs(line_sum - net) > 0.01
    UNION ALL SELECT {key}, 'line_item_mismatch', 'line_items', line_no, 'warning',
        coalesce(l.quantity, 1) * coalesce(l.unit_price, 0) AS product
    FROM lines WHERE abs(product - coalesce(l.total, 0)) > 0.01
    UNION ALL SELECT {key}, 'total_calculation', 'total', 0, 'critical', net + levy
    FROM filled WHERE net > 0 AND levy >= 0 AND abs(net + levy - gross) > 0.01
    UNION ALL SELECT {key}, 'missing_field', 'vendor_name', 0, 'warning', NULL FROM filled
        WHERE coalesce(vendor_name, '') = ''
    UNION ALL SELECT {key}, 'missing_field', 'invoice_number', 0, 'warning', NULL
    FROM filled WHERE coalesce(invoice_number, '') = ''
    UNION ALL SELECT {key}, 'zero_total', 'total', 0, 'critical', NULL FROM filled WHERE gross = 0)"""


def _parse_amount(record: str, name: str, default: int) -> str:
    return f"if(json_exists({record}, '$.{name}'), {sql.json_coerce_number(record, name)}, {default})"


_TEXT_FIELD_EXPRS = ", ".join(
    f"if(json_exists(r, '$.{name}'), {sql.json_string('r', name)}, '{default}') AS {name}"
    for name, default in _TEXT_DEFAULTS.items()
)
_AMOUNT_FIELD_EXPRS = ", ".join(
    f"{_parse_amount('r', name, 0)} AS {name}" for name in _AMOUNTS
)
_ANY_FIELD_INVALID = " OR ".join(
    f"{name} IS NULL" for name in (*_TEXT_DEFAULTS, *_AMOUNTS)
)

# Omits the free-form error text. The embedded record is extracted from the hex-encoded file content.
EXTRACTED_INVOICES = rf"""
WITH replies AS (
    SELECT scan_id, try(decode(unhex(regexp_extract(hex(content),
        '^(?:..)*?' || hex('<record>') || '((?:..)*?)' || hex('</record>'), 1)))) AS reply
    FROM invoice_files WHERE regexp_matches(file_name, '(?i)\.(png|jpg|pdf)$')
), fields AS (
    SELECT scan_id, r, {_TEXT_FIELD_EXPRS}, {_AMOUNT_FIELD_EXPRS},
        list_transform(json_extract(r, '$.line_items[*]'), lambda l: {{
            'description': {sql.json_string("l", "description")}, 'quantity': {_parse_amount("l", "quantity", 1)},
            'unit_price': {_parse_amount("l", "unit_price", 0)}, 'total': {_parse_amount("l", "total", 0)}}}) AS line_items
    FROM (SELECT scan_id, {sql.extract_json("reply")} AS r FROM replies)
), judged AS (
    SELECT *, json_type(r) IS DISTINCT FROM 'OBJECT' OR {_ANY_FIELD_INVALID}
        OR coalesce(json_type(r, '$.line_items'), 'ARRAY') <> 'ARRAY'
        OR len(list_filter(line_items, lambda l: l.description IS NULL
            OR l.quantity + l.unit_price + l.total IS NULL)) > 0
        AS failed
    FROM fields
)
SELECT scan_id, failed, {", ".join(f"if(failed, NULL, {name}) AS {name}" for name in _FIELDS)} FROM judged
"""

VALIDATED_INVOICES = f"""(
WITH extracted AS ({EXTRACTED_INVOICES}), found AS {issues("(SELECT * FROM extracted WHERE NOT failed)", "scan_id")}
SELECT extracted.*, if(failed, NULL, coalesce(n, 0))::INT AS issue_count,
    if(failed, NULL, coalesce(critical, 0))::INT AS critical_count
FROM extracted LEFT JOIN (
    SELECT scan_id, count(*) AS n, count(*) FILTER (severity = 'critical') AS critical FROM found GROUP BY ALL
) USING (scan_id))"""

LOADED_INVOICES = f"""
SELECT scan_id, file_name AS source_file, failed, vendor_name, vendor_address, invoice_number, invoice_date, due_date,
    len(line_items)::INT AS line_items_count, subtotal, tax, total, currency, notes, issue_count, critical_count
FROM {sql.transform_columns(VALIDATED_INVOICES, tuple(_TEXT_DEFAULTS), sql.trim_whitespace)} JOIN invoice_files USING (scan_id)
WHERE right(file_name, 4) IN ('.png', '.jpg')
"""

SCANNED_FILES = """
SELECT scan_id, file_name, octet_length(content) AS size_bytes,
    CASE WHEN hex(content) LIKE '89504E470D0A1A0A%' THEN 'image/png' WHEN hex(content) LIKE 'FFD8%' THEN 'image/jpeg'
         WHEN content[1:4] = 'GIF8' THEN 'image/gif'
         WHEN content[1:4] = 'RIFF' AND content[9:12] = 'WEBP' THEN 'image/webp'
         WHEN content[1:4] = '%PDF' THEN 'application/pdf' END AS media_type,
    right(file_name, 4) IN ('.png', '.jpg') AS invoice_image, if(lower(right(file_name, 4)) = '.pdf', 1, NULL) AS page
FROM invoice_files
"""

INVOICE_ISSUES = "SELECT * FROM " + issues(
    "(SELECT * FROM invoice_records WHERE error_text IS NULL)", "record_id"
)

RESUBMITTED_INVOICES = f"""
SELECT record_id, min(record_id) OVER same AS first_record_id, count(*) OVER same AS group_size
FROM {sql.transform_columns("invoice_records", ("vendor_name", "invoice_number", "invoice_date", "due_date"), sql.trim_whitespace)}
WHERE error_text IS NULL AND (vendor_name <> '' OR invoice_number <> '')
WINDOW same AS (PARTITION BY vendor_name, invoice_number, invoice_date, due_date) QUALIFY group_size > 1
"""

TOTALS_BY_CURRENCY = f"""
SELECT grouping(code) = 1 AS is_total, coalesce(code, 'ALL') AS currency, count(*) AS invoice_count,
    count(error_text) AS failed_count, sum(amount) AS total_sum, avg(amount) AS total_mean, min(amount) AS total_min,
    max(amount) AS total_max
FROM (SELECT upper({sql.trim_whitespace("coalesce(currency, '')")}) AS code, error_text,
    if(isfinite(total), total, NULL) AS amount
      FROM invoice_records)
GROUP BY ROLLUP (code)
"""
