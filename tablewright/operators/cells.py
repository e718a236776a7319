"""Unpivot tables to long format, one row per cell, to compare values across many columns in one shuffle."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, sha2, stack, when, xxhash64
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DoubleType,
    FloatType,
    IntegralType,
)

from tablewright.functions.columns import (
    NESTED_TYPES,
    TIME_TYPES,
    column,
    to_orderable,
    to_json_string,
    typed_null,
)
from tablewright.functions.dates import epoch_micros
from tablewright.session import get_shuffle_partitions

# Each cell populates one of these typed columns, so numbers can be compared without casting to string.
VALUE_COLUMN_TYPES = {
    "text_value": "string",
    "whole_value": "bigint",
    "real_value": "double",
}

# Approximate limit on the distinct values per column that one task may hold during aggregation.
TASK_VALUES_SETTING = "spark.tablewright.maxValuesPerTask"
DEFAULT_TASK_VALUES = 1_000_000

_CELL_COLUMNS = ("column_no", *VALUE_COLUMN_TYPES)
_SAMPLE_ROWS = 50_000

# A value is hot if it accounts for more than this fraction of the rows in its column.
_HOT_VALUE_FRACTION = 0.01

# Up to this many partitions, Spark writes shuffle output without buffering rows in memory.
_UNBUFFERED_PARTITIONS = 200


def unpivot_columns(
    df: DataFrame, names: Sequence[str], first_no: int = 0
) -> DataFrame:
    """Unpivot the named columns into ``column_no`` (starting at ``first_no``) and the typed value columns."""
    return _unpivot_indexed_columns(df, dict(enumerate(names, first_no)))


def value_counts(df: DataFrame, names: Sequence[str], first_no: int = 0) -> DataFrame:
    """Return the distinct :func:`unpivot_columns` rows for the named columns, each with its exact ``count``.

    Map-side aggregation makes a task hold every distinct value it reads, so for large tables it is used only
    for low-cardinality columns and hot values. The remaining values are repartitioned before aggregation, with
    the partition count based on their estimated cardinality. Sampling only selects the strategy; it does not
    affect the counts.
    """
    spark = df.sparkSession
    indexed_columns = dict(enumerate(names, first_no))
    max_values_per_task = int(
        spark.conf.get(TASK_VALUES_SETTING, str(DEFAULT_TASK_VALUES))
    )
    row_count = df.count()
    cardinality, hot_hashes = (
        _estimate_cardinality_and_skew(df, indexed_columns, row_count)
        if row_count > max_values_per_task
        else ({}, {})
    )
    high_cardinality_columns = {
        column_no: name
        for column_no, name in indexed_columns.items()
        if cardinality.get(column_no, 0) > max_values_per_task
    }
    if not high_cardinality_columns:
        return (
            _unpivot_indexed_columns(df, indexed_columns)
            .groupBy(*_CELL_COLUMNS)
            .count()
        )

    required_partitions = math.ceil(
        sum(cardinality[column_no] for column_no in high_cardinality_columns)
        / max_values_per_task
    )
    max_partitions = max(_UNBUFFERED_PARTITIONS, get_shuffle_partitions(spark))
    num_partitions = min(
        max(required_partitions, spark.sparkContext.defaultParallelism), max_partitions
    )
    is_hot = xxhash64(*_CELL_COLUMNS).isin(
        [
            cell_hash
            for column_no in high_cardinality_columns
            for cell_hash in hot_hashes[column_no]
        ]
    )
    counts_df = (
        _unpivot_indexed_columns(df, high_cardinality_columns)
        .filter(~is_hot)
        .repartition(num_partitions, *_CELL_COLUMNS)
        .groupBy(*_CELL_COLUMNS)
        .count()
    )
    map_side_columns = {
        column_no: name
        for column_no, name in indexed_columns.items()
        if column_no not in high_cardinality_columns or hot_hashes[column_no]
    }
    if not map_side_columns:
        return counts_df
    map_side_df = _unpivot_indexed_columns(df, map_side_columns).filter(
        ~col("column_no").isin(list(high_cardinality_columns)) | is_hot
    )
    return counts_df.union(map_side_df.groupBy(*_CELL_COLUMNS).count())


def _estimate_cardinality_and_skew(
    df: DataFrame, indexed_columns: Mapping[int, str], row_count: int
) -> tuple[dict[int, float], dict[int, list[int]]]:
    """Return cardinality estimates (biased high) and hot value hashes, both keyed by column number."""
    fraction = min(_SAMPLE_ROWS / row_count, 1.0)
    count = col("count")
    sample_df = _unpivot_indexed_columns(df.sample(fraction, seed=0), indexed_columns)
    sample_counts_df = sample_df.groupBy(
        "column_no", xxhash64(*_CELL_COLUMNS).alias("hash")
    ).count()
    # The fraction of sampled values that occur once estimates the probability that the next row has an unseen value.
    cardinality = F.sum(when(count == 1, 1 / fraction).otherwise(1)).alias("variety")
    hot_hashes = collect_list(
        when(count > row_count * fraction * _HOT_VALUE_FRACTION, col("hash"))
    ).alias("busy")
    column_stats = (
        sample_counts_df.groupBy("column_no").agg(cardinality, hot_hashes).collect()
    )
    return {row.column_no: row.variety for row in column_stats}, {
        row.column_no: row.busy for row in column_stats
    }


def _unpivot_indexed_columns(
    df: DataFrame, indexed_columns: Mapping[int, str]
) -> DataFrame:
    null_values = {
        value_column: typed_null(value_type)
        for value_column, value_type in VALUE_COLUMN_TYPES.items()
    }
    stack_args = []
    for column_no, name in indexed_columns.items():
        stack_args += [
            lit(column_no),
            *{**null_values, **_to_typed_value(df, name)}.values(),
        ]
    return df.select(
        stack(lit(len(indexed_columns)), *stack_args).alias(*_CELL_COLUMNS)
    )


def _to_typed_value(df: DataFrame, name: str) -> dict[str, Column]:
    data_type = df.schema[name].dataType
    value = column(name)
    if isinstance(data_type, (IntegralType, BooleanType)):
        return {"whole_value": value.cast("bigint")}
    if isinstance(data_type, TIME_TYPES):
        return {"whole_value": epoch_micros(value, data_type)}
    if isinstance(data_type, (FloatType, DoubleType)):
        return {"real_value": value.cast("double")}
    if isinstance(data_type, BinaryType):
        return {"text_value": sha2(value, 256)}
    if isinstance(data_type, NESTED_TYPES):
        return {"text_value": to_json_string(to_orderable(df, name))}
    return {"text_value": value.cast("string")}
