"""Type inference over all values of a string column, and widening of conflicting types."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_and,
    coalesce,
    isnotnull,
    isnull,
    length,
    lit,
    octet_length,
    substring,
    when,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    StringType,
    StructType,
)

from tablewright.functions.dates import ISO_DATE, parse_date
from tablewright.functions.text import (
    NUMBER_PATTERN,
    is_full_match,
    starts_like_number,
    trim_whitespace,
)

# One bit per type, in order of precedence. A column gets the first type compatible with all its cells.
_TYPE_BITS = {"bigint": 1, "double": 2, "boolean": 4, "date": 8, "timestamp": 16}

_TIMESTAMP_PATTERN = r"[0-9-]{10}[ T]([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_INTEGER_TYPES = {"tinyint", "smallint", "int", "bigint"}


def compatible_type_mask(cell: Column, is_text: Column | None = None) -> Column:
    """Return a bitmask of the types that the entire, untrimmed cell parses as, or null for a null cell.

    Where ``is_text`` marks a string in the source format, such as a JSON string, only date and timestamp can match.
    """
    is_integer = (
        is_full_match(cell, "[+-]?[0-9]+") & cell.try_cast("bigint").isNotNull()
    )
    starts_with_date = parse_date(substring(cell, 1, 10), [ISO_DATE]).isNotNull()
    type_mask = (
        when(
            ~starts_like_number(cell),
            is_full_match(cell, "(?i)true|false").cast("int") * _TYPE_BITS["boolean"],
        )
        .when(is_integer, _TYPE_BITS["bigint"] | _TYPE_BITS["double"])
        .when(is_full_match(cell, NUMBER_PATTERN), _TYPE_BITS["double"])
        .when((octet_length(cell) == 10) & starts_with_date, _TYPE_BITS["date"])
        .when(
            is_full_match(cell, _TIMESTAMP_PATTERN) & starts_with_date,
            _TYPE_BITS["timestamp"],
        )
        .when(cell.isNotNull(), 0)
    )
    temporal_mask = _TYPE_BITS["date"] | _TYPE_BITS["timestamp"]
    return (
        type_mask
        if is_text is None
        else type_mask.bitwiseAND(when(is_text, temporal_mask).otherwise(-1))
    )


def infer_type(type_mask: Column) -> Column:
    """Aggregate :func:`compatible_type_mask` values into the name of the first type compatible with every cell."""
    common_mask = bit_and(type_mask)
    candidates = [
        when(common_mask.bitwiseAND(bit) != 0, name) for name, bit in _TYPE_BITS.items()
    ]
    return coalesce(*candidates, lit("string"))


def widest_type(type_names: Iterable[str]) -> str:
    """Return the common supertype, widening numeric types where possible and falling back to string."""
    distinct = set(type_names) - {"void"}
    if len(distinct) == 1:
        return distinct.pop()
    if distinct and distinct <= _INTEGER_TYPES:
        return "bigint"
    if distinct and distinct <= _INTEGER_TYPES | {"float", "double"}:
        return "double"
    return "string"


def cast_cell(cell: Column, data_type: DataType) -> Column:
    """Cast a cell to the given type, returning null if it cannot be parsed."""
    if isinstance(data_type, (FloatType, DoubleType)):
        cell = when(
            is_full_match(cell, rf"\s*(?:{NUMBER_PATTERN}|NaN|[+-]?Inf(?:inity)?)\s*"),
            cell,
        )
    if isinstance(data_type, DateType):
        date_from_timestamp = when(
            length(cell) > len(ISO_DATE), cell.try_cast(data_type)
        )
        return coalesce(parse_date(trim_whitespace(cell)), date_from_timestamp)
    return cell.try_cast(data_type)


def first_uncastable_field(cells: Mapping[str, Column], schema: StructType) -> Column:
    """Return the name of the first field whose non-null cell fails :func:`cast_cell`, or null if none does."""
    fields = [
        field
        for field in schema
        if field.name in cells and not isinstance(field.dataType, StringType)
    ]
    failures = [
        isnotnull(cells[field.name])
        & isnull(cast_cell(cells[field.name], field.dataType))
        for field in fields
    ]
    return coalesce(
        *[when(failed, field.name) for field, failed in zip(fields, failures)],
        lit(None).cast("string"),
    )
