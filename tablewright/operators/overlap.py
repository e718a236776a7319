"""Distinct value overlap between columns of different tables."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_or, col, count_if, explode, expr, isnotnull

from tablewright.frames import union_all
from tablewright.functions.columns import column, literal_at, string_columns
from tablewright.functions.text import trim_whitespace
from tablewright.operators.cells import (
    VALUE_COLUMN_TYPES,
    unpivot_columns,
    value_counts,
)
from tablewright.operators.joins import prefilter_by_keys
from tablewright.scratch import stage

_WORD_BITS = 64


def value_overlap(
    tables: Mapping[str, DataFrame],
    ignore_empty_text: bool = False,
    source_table: str | None = None,
) -> DataFrame:
    """Compute the exact overlap for each ordered pair of columns from different tables that share a non-null value.

    Output columns: source_table, source_column, target_table, target_column, the distinct counts
    source_values, target_values and shared_values, and containment (shared_values / source_values).

    To avoid pairwise joins, a single shuffle by value builds a bitset of the columns containing each
    value. Identical bitsets are then counted, and only the few distinct ones are exploded into column pairs.

    If ``source_table`` is set, only pairs with that source are returned and target_values is omitted. Values
    absent from that table can then be filtered out before the shuffle.
    """
    column_refs, unpivoted = [], {}
    for table_name, df in tables.items():
        if df.columns:
            unpivot_func = (
                value_counts if source_table in (None, table_name) else unpivot_columns
            )
            unpivoted[table_name] = unpivot_func(
                df, df.columns, first_no=len(column_refs)
            ).drop("count")
            column_refs += [(table_name, name) for name in df.columns]
    if source_table in unpivoted:
        source_values = stage(unpivoted[source_table], "source-values")
        unpivoted = {
            table_name: (
                source_values.frame
                if table_name == source_table
                else prefilter_by_keys(values, source_values, list(VALUE_COLUMN_TYPES))
            )
            for table_name, values in unpivoted.items()
        }
    has_text = col("text_value") != "" if ignore_empty_text else isnotnull("text_value")
    bitset_words = [
        bit_or(
            expr(
                f"if(column_no div {_WORD_BITS} = {word}, shiftleft(1L, column_no % {_WORD_BITS}), 0L)"
            )
        )
        for word in range(math.ceil(len(column_refs) / _WORD_BITS))
    ]
    bitsets = (
        union_all(unpivoted.values())
        .groupBy(*VALUE_COLUMN_TYPES)
        .agg(array(*bitset_words).alias("bits"))
    )
    has_value = has_text | isnotnull("whole_value") | isnotnull("real_value")
    bitset_counts = (
        bitsets.groupBy("bits")
        .agg(count_if(has_value).alias("values"))
        .filter(col("values") > 0)
    )

    column_indices = expr(
        f"filter(sequence(0, {len(column_refs) - 1}), n -> getbit(bits[int(n / {_WORD_BITS})], n % {_WORD_BITS}) = 1)"
    )
    shared_counts = (
        bitset_counts.withColumn("source", explode(column_indices))
        .withColumn("target", explode(column_indices))
        .groupBy("source", "target")
        .agg(F.sum("values").alias("shared_values"))
    )
    # A column's overlap with itself is its distinct count.
    distinct_count_sql = (
        "max(if(source = target, shared_values, null)) over (partition by {})"
    )
    table_names, column_names = zip(*column_refs)
    pairs = (
        shared_counts.select(
            literal_at(table_names, col("source")).alias("source_table"),
            literal_at(column_names, col("source")).alias("source_column"),
            literal_at(table_names, col("target")).alias("target_table"),
            literal_at(column_names, col("target")).alias("target_column"),
            expr(distinct_count_sql.format("source")).alias("source_values"),
            expr(distinct_count_sql.format("target")).alias("target_values"),
            "shared_values",
        )
        .filter(col("source_table") != col("target_table"))
        .withColumn("containment", col("shared_values") / col("source_values"))
    )
    return (
        pairs
        if source_table is None
        else pairs.filter(col("source_table") == source_table).drop("target_values")
    )


def find_relationships(
    tables: Mapping[str, DataFrame], min_containment: float = 0.5
) -> DataFrame:
    """Find likely foreign keys among string columns, based on the containment of their trimmed values."""
    trimmed = {
        table_name: df.select(
            *[trim_whitespace(column(name)).alias(name) for name in string_columns(df)]
        )
        for table_name, df in tables.items()
    }
    return value_overlap(trimmed, ignore_empty_text=True).filter(
        col("containment") >= min_containment
    )
