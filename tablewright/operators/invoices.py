"""Schema, cross-field validation and totals for nested invoice records."""

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    concat,
    count,
    inline,
    lit,
    size,
    struct,
    transform,
    try_divide,
    upper,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    StringType,
    StructField,
    StructType,
)

from tablewright.frames import with_total_row
from tablewright.functions.columns import (
    NESTED_TYPES,
    column,
    finite_or_null,
    to_json_string,
)
from tablewright.functions.text import trim_whitespace
from tablewright.operators.anomalies import find_duplicate_content

# Maximum absolute difference at which two amounts are considered equal.
TOLERANCE = 0.01


def _optional_field(name: str, data_type: DataType, default: Any) -> StructField:
    return StructField(name, data_type, metadata={"default": default})


# A field's ``default`` applies when a document omits it. Fields without a default are required.
LINE_ITEM_SCHEMA = StructType(
    [
        StructField("description", StringType()),
        _optional_field("quantity", DoubleType(), 1.0),
        _optional_field("unit_price", DoubleType(), 0.0),
        _optional_field("total", DoubleType(), 0.0),
    ]
)
INVOICE_SCHEMA = StructType(
    [
        _optional_field("vendor_name", StringType(), ""),
        _optional_field("vendor_address", StringType(), ""),
        _optional_field("invoice_number", StringType(), ""),
        _optional_field("invoice_date", StringType(), ""),
        _optional_field("due_date", StringType(), ""),
        _optional_field("line_items", ArrayType(LINE_ITEM_SCHEMA), []),
        _optional_field("subtotal", DoubleType(), 0.0),
        _optional_field("tax", DoubleType(), 0.0),
        _optional_field("total", DoubleType(), 0.0),
        _optional_field("currency", StringType(), "USD"),
        _optional_field("notes", StringType(), ""),
    ]
)


def invoice_issues() -> Column:
    """Return an array of validation issues for the invoice in the current row.

    Each issue has issue_type, field_name, line_no (0 for invoice-level issues), severity and the
    ``expected`` amount where one can be computed. Null fields fall back to their defaults.
    """
    subtotal, tax, total = (
        coalesce(name, lit(0.0)) for name in ("subtotal", "tax", "total")
    )
    lines = coalesce("line_items", array())

    def get_or_default(line: Column, name: str) -> Column:
        return coalesce(line[name], lit(LINE_ITEM_SCHEMA[name].metadata["default"]))

    def validate_line(line: Column, index: Column) -> Column:
        expected_total = get_or_default(line, "quantity") * get_or_default(
            line, "unit_price"
        )
        is_mismatch = _exceeds_tolerance(expected_total, get_or_default(line, "total"))
        return _build_issue(
            is_mismatch,
            "line_item_mismatch",
            "line_items",
            "warning",
            expected_total,
            index + 1,
        )

    line_sum = aggregate(
        lines, lit(0.0), lambda acc, line: acc + get_or_default(line, "total")
    )
    subtotal_mismatch = (
        (size(lines) > 0) & (subtotal > 0) & _exceeds_tolerance(line_sum, subtotal)
    )
    total_mismatch = (
        (subtotal > 0) & (tax >= 0) & _exceeds_tolerance(subtotal + tax, total)
    )
    header_issues = array(
        _build_issue(
            subtotal_mismatch, "total_mismatch", "subtotal", "warning", line_sum
        ),
        _build_issue(
            total_mismatch, "total_calculation", "total", "critical", subtotal + tax
        ),
        _build_issue(total == 0, "zero_total", "total", "critical"),
        *[
            _build_issue(
                coalesce(name, lit("")) == "", "missing_field", name, "warning"
            )
            for name in ("vendor_name", "invoice_number")
        ],
    )
    return array_compact(concat(header_issues, transform(lines, validate_line)))


def critical_count(issues: Column) -> Column:
    """Count the critical issues in the result of :func:`invoice_issues`."""
    return array_size(F.filter(issues, lambda issue: issue["severity"] == "critical"))


def validate_invoices(invoices: DataFrame, *keys: str) -> DataFrame:
    """Return one row per validation issue, with the invoice's key columns first."""
    return invoices.select(*keys, inline(invoice_issues()))


def flatten_nested(df: DataFrame) -> DataFrame:
    """Serialize nested columns to ``<name>_json`` for CSV export, preceded by ``<name>_count`` for arrays."""
    flat_columns = []
    for field in df.schema:
        value = column(field.name)
        if isinstance(field.dataType, ArrayType):
            flat_columns.append(array_size(value).alias(f"{field.name}_count"))
        is_nested = isinstance(field.dataType, NESTED_TYPES)
        flat_columns.append(
            to_json_string(value).alias(f"{field.name}_json") if is_nested else value
        )
    return df.select(*flat_columns)


def totals_by_currency(invoices: DataFrame) -> DataFrame:
    """Count invoices and summarize finite totals by currency, adding an 'ALL' row without currency conversion."""
    total = finite_or_null(col("total"))
    currency = upper(trim_whitespace(coalesce("currency", lit(""))))
    per_currency = invoices.groupBy(currency.alias("currency")).agg(
        count("*").alias("invoices"),
        count("error_text").alias("failures"),
        count(total).alias("totals"),
        F.sum(total).alias("amount"),
        F.min(total).alias("least"),
        F.max(total).alias("greatest"),
    )
    return with_total_row(
        per_currency,
        "currency",
        "ALL",
        coalesce(F.sum("invoices"), lit(0)).alias("invoice_count"),
        coalesce(F.sum("failures"), lit(0)).alias("failed_count"),
        F.sum("amount").alias("total_sum"),
        try_divide(F.sum("amount"), F.sum("totals")).alias("total_mean"),
        F.min("least").alias("total_min"),
        F.max("greatest").alias("total_max"),
    )


def _exceeds_tolerance(expected: Column, actual: Column) -> Column:
    return F.abs(expected - actual) > TOLERANCE


def _build_issue(
    condition: Column,
    issue_type: str,
    field_name: str,
    severity: str,
    expected: Column | None = None,
    line_no: Column | int = 0,
) -> Column:
    issue = struct(
        lit(issue_type).alias("issue_type"),
        lit(field_name).alias("field_name"),
        lit(line_no).alias("line_no"),
        lit(severity).alias("severity"),
        lit(expected).cast("double").alias("expected"),
    )
    return when(condition, issue)


def find_duplicate_invoices(invoices: DataFrame, key: str) -> DataFrame:
    """Return the key, first_id and group_size of invoices that share a trimmed vendor, number and dates.

    All duplicates are reported, regardless of the duplicate rate. Invoices with neither a vendor nor a
    number cannot be identified and are excluded.
    """
    natural_key = ["vendor_name", "invoice_number", "invoice_date", "due_date"]
    trimmed = invoices.select(
        column(key), *[trim_whitespace(col(name)).alias(name) for name in natural_key]
    )
    identifiable = trimmed.filter(
        (col("vendor_name") != "") | (col("invoice_number") != "")
    )
    return find_duplicate_content(
        identifiable, key, natural_key, normal_percent=None
    ).select(key, "first_id", "group_size")
