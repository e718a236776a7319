"""Deterministic deduplication that does not depend on input order or partitioning.

All operations are aggregations, so duplicates are combined on the map side and a skewed key
sends only one row per task to the shuffle.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, min_by, struct

from tablewright.functions.columns import column, to_orderable, is_orderable


def distinct_rows(df: DataFrame) -> DataFrame:
    """Drop duplicate rows, treating nulls as equal. Unlike ``distinct``, this supports map columns."""
    return df.distinct() if is_orderable(df.schema) else keep_first(df, df.columns)


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    dropped_column: str | None = None,
) -> DataFrame:
    """Return the first row per key, unchanged, ordering by ``order_by`` and then the other columns in schema order.

    Nulls sort first and are valid key values. If set, ``dropped_column`` holds the number of rows dropped per key.
    """
    return _deduplicate_by_key(df, keys, order_by, F.min, min_by, dropped_column)


def keep_last(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = (),
    dropped_column: str | None = None,
) -> DataFrame:
    """Return the last row per key, using the same ordering as :func:`keep_first`."""
    return _deduplicate_by_key(df, keys, order_by, F.max, max_by, dropped_column)


def _deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
    agg_by_func: Callable[[Column, Column], Column],
    dropped_column: str | None,
) -> DataFrame:
    sort_columns = [
        name for name in dict.fromkeys([*order_by, *df.columns]) if name not in keys
    ]
    sort_key = struct(*[to_orderable(df, name).alias(name) for name in sort_columns])
    if is_orderable(df.schema):
        struct_fields, selected_row = sort_columns, agg_func(sort_key)
    else:
        struct_fields = df.columns
        selected_row = agg_by_func(struct(*map(column, df.columns)), sort_key)
    grouped = df.groupBy(*[to_orderable(df, key).alias(key) for key in keys]).agg(
        selected_row.alias("_winner"), count("*").alias("_rows")
    )
    columns = [
        col("_winner")[name].alias(name) if name in struct_fields else column(name)
        for name in df.columns
    ]
    dropped_count = [(col("_rows") - 1).alias(dropped_column)] if dropped_column else []
    return grouped.select(*columns, *dropped_count)
