"""Column selection by data type, and general-purpose column expressions."""

import math
import operator
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    get,
    lit,
    map_entries,
    octet_length,
    sha2,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    MapType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
    VariantType,
)

NESTED_TYPES = (ArrayType, MapType, StructType, VariantType)
TIME_TYPES = (DateType, TimestampType, TimestampNTZType)

# Spark's text formats truncate timestamps to milliseconds by default.
MICROSECOND_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def quote_identifier(name: str) -> str:
    """Quote a name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its exact name, even if it contains dots or backticks."""
    return col(quote_identifier(name))


def existing_columns(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the column names that exist in the DataFrame, in the order given."""
    return [name for name in names if name in df.columns]


def columns_of_type(
    df: DataFrame, types: type | tuple[type, ...], subset: Iterable[str] | None = None
) -> list[str]:
    """Return the names of columns of the given types, optionally restricted to ``subset``."""
    names = df.columns if subset is None else existing_columns(df, subset)
    return [name for name in names if isinstance(df.schema[name].dataType, types)]


def string_columns(df: DataFrame, subset: Iterable[str] | None = None) -> list[str]:
    """Return the names of the string columns."""
    return columns_of_type(df, StringType, subset)


def numeric_columns(df: DataFrame, subset: Iterable[str] | None = None) -> list[str]:
    """Return the names of the integer, floating-point and decimal columns."""
    return columns_of_type(df, NumericType, subset)


def typed_null(data_type: DataType | str) -> Column:
    """Return a typed null literal, which unlike an untyped null can be written to Parquet."""
    return lit(None).cast(data_type)


def literal_at(literals: Sequence[str], index: Column) -> Column:
    """Return the string literal at a zero-based index, e.g. to map a column index to its name."""
    return get(array(*map(lit, literals)), index).cast("string")


def finite_or_null(value: Column) -> Column:
    """Cast the value to double, replacing NaN and infinities with null."""
    number = value.cast("double")
    return when(F.abs(number) < math.inf, number)


def any_of(conditions: Iterable[Column]) -> Column:
    """Return whether at least one condition is true; never null."""
    return coalesce(_tree_reduce(operator.or_, [lit(False), *conditions]), lit(False))


def sum_columns(counts: Iterable[Column]) -> Column:
    """Sum integer expressions, returning 0 if there are none."""
    return _tree_reduce(operator.add, list(counts) or [lit(0)])


def evaluate_once(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Evaluate an expensive expression once per row, however many times ``fn`` references it."""
    return transform(array(value), lambda x: fn(x))[0]


def to_json_string(value: Column) -> Column:
    """Serialize a nested value to JSON, preserving null fields and microsecond precision."""
    return to_json(
        value, {"ignoreNullFields": "false", "timeZone": "UTC", **MICROSECOND_FORMATS}
    )


def to_orderable(df: DataFrame, name: str) -> Column:
    """Convert a column to a form usable for grouping and sorting, which maps and variants do not support."""
    data_type = df.schema[name].dataType
    if isinstance(data_type, MapType):
        entries = transform(
            map_entries(column(name)), lambda entry: to_json_string(entry)
        )
        return array_sort(entries)
    return column(name) if is_orderable(data_type) else to_json_string(column(name))


def is_orderable(data_type: DataType) -> bool:
    """Return whether Spark can compare values of this type."""
    if isinstance(data_type, ArrayType):
        return is_orderable(data_type.elementType)
    if isinstance(data_type, StructType):
        return all(is_orderable(field.dataType) for field in data_type)
    return not isinstance(data_type, (MapType, VariantType))


def row_digest(df: DataFrame, names: Sequence[str]) -> Column:
    """Return a SHA-256 hex digest of the named columns. Rows with equal values get the same digest."""
    float_cols = columns_of_type(df, (FloatType, DoubleType), names)
    # Adding zero normalizes -0.0 to 0.0, matching groupBy semantics.
    values = [
        (column(name) + 0.0 if name in float_cols else column(name)).alias(name)
        for name in names
    ]
    return sha2(to_json_string(struct(*values)), 256)


def estimate_row_bytes(df: DataFrame) -> Column:
    """Estimate a row's in-memory size in bytes, regardless of on-disk compression."""
    variable_width_cols = [
        column(name) for name in columns_of_type(df, (StringType, BinaryType))
    ]
    variable_width_cols += [
        to_json(column(name)) for name in columns_of_type(df, NESTED_TYPES)
    ]
    fixed_bytes = lit(16 + 8 * len(df.columns)).cast("long")
    return fixed_bytes + sum_columns(
        coalesce(octet_length(value), lit(0)) for value in variable_width_cols
    )


def _tree_reduce(
    combine: Callable[[Column, Column], Column], exprs: Sequence[Column]
) -> Column:
    """Reduce expressions as a balanced tree, since a linear chain overflows the stack on wide tables."""
    if len(exprs) == 1:
        return exprs[0]
    middle = len(exprs) // 2
    return combine(
        _tree_reduce(combine, exprs[:middle]), _tree_reduce(combine, exprs[middle:])
    )
