"""Cleaning steps, and a cleaner that applies them in a fixed order.

A step that names a column which the frame lacks skips that column, so one configuration serves
deliveries whose schemas differ. Trimming, filling and coercing look at one row at a time and therefore
also run on streams.
"""

import datetime as dt
from collections.abc import Iterable, Mapping, Sequence
from decimal import Decimal
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StringType,
    TimestampType,
)

from tablewright.functions.columns import (
    column,
    finite_or_null,
    numeric_columns,
    existing_columns,
    string_columns,
)
from tablewright.functions.dates import DATE_FORMATS, parse_date
from tablewright.functions.names import snake_case_names
from tablewright.functions.text import (
    NULL_TOKENS,
    parse_number,
    trim_whitespace,
    replace_null_tokens,
)
from tablewright.operators.dedup import distinct_rows, keep_first
from tablewright.operators.statistics import QUARTILES, summarize

# The Python values that may fill a column of each type.
_FILL_VALUE_TYPES = {
    StringType: (str,),
    BooleanType: (bool,),
    NumericType: (int, float, Decimal),
    DateType: (dt.date,),
    TimestampType: (dt.datetime,),
}


def clean(
    df: DataFrame,
    *,
    remove_columns: Sequence[str] = (),
    max_null_fraction: float | None = None,
    deduplicate: bool = True,
    duplicate_keys: Sequence[str] | None = None,
    order_by: Sequence[str] = (),
    trim: bool = True,
    fill: Mapping[str, Any] | None = None,
    date_columns: Sequence[str] = (),
    number_columns: Sequence[str] = (),
) -> DataFrame:
    """Remove named and sparse columns, deduplicate, trim, fill nulls, then parse dates and numbers.

    The order matters: rows that differ only in padding both stay, and a value that fails to parse
    stays null instead of being filled. With ``duplicate_keys`` the first row by ``order_by`` is kept;
    otherwise whole rows are compared.
    """
    df = df.drop(*remove_columns)
    if max_null_fraction is not None:
        df = apply_column_drops(df, plan_column_drops(df, max_null_fraction))
    if deduplicate:
        df = (
            keep_first(df, duplicate_keys, order_by)
            if duplicate_keys
            else distinct_rows(df)
        )
    if trim:
        df = trim_strings(df)
    return coerce_numbers(
        coerce_dates(fill_nulls(df, fill or {}), date_columns), number_columns
    )


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename all columns to distinct snake_case names."""
    return df.toDF(*snake_case_names(df.columns))


def select_existing_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Keep those of the named columns that exist."""
    return df.select(*map(column, existing_columns(df, names)))


def null_counts(df: DataFrame) -> DataFrame:
    """Per column, from one scan: row_count, column_name and null_count."""
    counts = [
        struct(
            lit(name).alias("column_name"),
            count_if(isnull(column(name))).alias("null_count"),
        )
        for name in df.columns
    ]
    measured = df.agg(count("*").alias("row_count"), array(*counts).alias("counts"))
    return measured.select("row_count", inline("counts"))


def plan_column_drops(
    df: DataFrame, max_null_fraction: float, remove: Sequence[str] = ()
) -> DataFrame:
    """Per column: null_count, null_fraction, and whether it is 'removed' by name, 'sparse' or 'kept'."""
    fraction = coalesce(try_divide("null_count", "row_count"), lit(0.0))
    decision = (
        when(col("column_name").isin(list(remove)), "removed")
        .when(fraction > max_null_fraction, "sparse")
        .otherwise("kept")
    )
    return (
        null_counts(df)
        .withColumns({"null_fraction": fraction, "decision": decision})
        .drop("row_count")
    )


def apply_column_drops(df: DataFrame, decisions: DataFrame) -> DataFrame:
    """Narrow a frame to the columns that :func:`column_decisions` kept, in their original order."""
    return df.drop(
        *[row.column_name for row in decisions.collect() if row.decision != "kept"]
    )


def nullify_tokens(
    df: DataFrame,
    columns: Iterable[str] | None = None,
    tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Turn texts such as 'N/A' into null, in all text columns or in the named ones."""
    return df.withColumns(
        {
            name: replace_null_tokens(column(name), tokens)
            for name in string_columns(df, columns)
        }
    )


def trim_strings(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Trim Unicode white space from all text columns, or from the named ones."""
    return df.withColumns(
        {name: trim_whitespace(column(name)) for name in string_columns(df, columns)}
    )


def fill_nulls(df: DataFrame, values: Mapping[str, Any]) -> DataFrame:
    """Replace nulls with one value per column. A value of the wrong type is refused before any job runs."""
    filled = {}
    for name in existing_columns(df, values):
        data_type = df.schema[name].dataType
        value = values[name]
        if not any(
            isinstance(data_type, kind) and type(value) in allowed
            for kind, allowed in _FILL_VALUE_TYPES.items()
        ):
            raise TypeError(
                f"Cannot fill {data_type.simpleString()} column {name} with {value!r}"
            )
        filled[name] = coalesce(column(name), lit(value))
    return df.withColumns(filled)


def fill_with_median(
    df: DataFrame, columns: Iterable[str], approximate: bool = False
) -> DataFrame:
    """Replace nulls with the column's median. A column without values stays null."""
    summaries = summarize(
        df, numeric_columns(df, columns), [0.5], "approx" if approximate else "linear"
    )
    return fill_nulls(
        df,
        {
            name: summary.quantiles[0.5]
            for name, summary in summaries.items()
            if summary.count
        },
    )


def coerce_dates(
    df: DataFrame, columns: Iterable[str], formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Turn text columns into dates; what cannot be read becomes null."""
    return df.withColumns(
        {
            name: parse_date(column(name), formats)
            for name in string_columns(df, columns)
        }
    )


def coerce_numbers(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Turn text columns into doubles; what cannot be read becomes null."""
    return df.withColumns(
        {name: parse_number(column(name)) for name in string_columns(df, columns)}
    )


def coerce_and_flag_invalid(
    df: DataFrame, numbers: Mapping[str, str], dates: Mapping[str, str]
) -> DataFrame:
    """Trim and parse text columns, and tell rejected values apart from missing ones.

    Both mappings go from a column to the name of its new flag, which is true where a value was lost.
    """
    flags = {
        name: flag for name, flag in {**numbers, **dates}.items() if name in df.columns
    }
    given = df.withColumns(
        {flag: column(name).isNotNull() for name, flag in flags.items()}
    )
    parsed = coerce_dates(coerce_numbers(trim_strings(given, flags), numbers), dates)
    return parsed.withColumns(
        {flag: column(flag) & column(name).isNull() for name, flag in flags.items()}
    )


def remove_iqr_outliers(
    df: DataFrame,
    columns: Iterable[str],
    multiplier: float = 1.5,
    keep_nulls: bool = False,
    method: str = "nearest",
) -> DataFrame:
    """Keep the rows that lie within the interquartile fences of every named numeric column.

    All fences come from the unfiltered input, so the order of the columns does not matter. A null
    removes its row unless ``keep_nulls`` is set; a column without finite values is not checked.
    """
    for name, summary in summarize(
        df, numeric_columns(df, columns), QUARTILES, method
    ).items():
        if summary.count:
            inside = finite_or_null(column(name)).between(*summary.fences(multiplier))
            df = df.filter(inside | column(name).isNull() if keep_nulls else inside)
    return df
