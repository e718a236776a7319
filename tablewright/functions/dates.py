"""Strict date parsing, and calendar arithmetic that ignores the session's time zone."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    extract,
    floor,
    hour,
    lit,
    minute,
    octet_length,
    substring,
    try_to_date,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)
from pyspark.sql.types import DataType, DateType, TimestampNTZType

from tablewright.functions.text import is_full_match

ISO_DATE = "yyyy-MM-dd"

# Date formats used by point-of-sale systems and review forms.
DATE_FORMATS = (ISO_DATE, "MM/dd/yyyy", "dd-MMM-yyyy")

MICROS_PER_DAY = 86_400_000_000

_FIELD_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "MMM": "[A-Za-z]{3}",
    "MM": "[0-9]{2}",
    "dd": "[0-9]{2}",
}


def parse_date(text: Column, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Parse a valid calendar date that exactly matches one of the formats, or return null."""
    return coalesce(*[_parse_with_format(text, date_format) for date_format in formats])


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))


def utc_month(timestamp: Column) -> Column:
    """Return the UTC month of a timestamp as yyyy-MM."""
    return substring(utc_date(timestamp).cast("string"), 1, 7)


def epoch_micros(value: Column, data_type: DataType) -> Column:
    """Return microseconds since the Unix epoch, treating dates and timestamps without a time zone as UTC."""
    if isinstance(data_type, DateType):
        return unix_date(value).cast("long") * MICROS_PER_DAY
    if isinstance(data_type, TimestampNTZType):
        day = value.cast("date")
        seconds = (
            hour(value) * 3600 + minute(value) * 60 + extract(lit("SECOND"), value)
        )
        return epoch_micros(day, DateType()) + (seconds * 1_000_000).cast("long")
    return unix_micros(value)


def _parse_with_format(text: Column, date_format: str) -> Column:
    # A regex pre-check keeps the parser from throwing and catching an exception for most rows.
    tokens = re.findall(r"[A-Za-z]+|[^A-Za-z]", date_format)
    patterns = [
        _FIELD_PATTERNS.get(token, ".+" if token.isalpha() else re.escape(token))
        for token in tokens
    ]
    is_match = is_full_match(text, "".join(patterns))
    if ".+" not in patterns:
        is_match = (octet_length(text) == len(date_format.encode())) & is_match
    return when(
        is_match,
        (
            text.try_cast("date")
            if date_format == ISO_DATE
            else try_to_date(text, date_format)
        ),
    )
