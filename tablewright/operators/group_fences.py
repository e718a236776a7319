"""Exact interquartile range (IQR) fences per group, for any number of groups of any size.

For n sorted values, the quartiles are the values at positions (n-1)/4 and 3(n-1)/4, rounded half up.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count_if,
    lit,
    shiftright,
    spark_partition_id,
    struct,
)

from tablewright.frames import union_all
from tablewright.functions.columns import column, finite_or_null
from tablewright.operators.joins import join_dimension
from tablewright.operators.statistics import iqr_fences
from tablewright.scratch import stage

_CONVERGED_SCHEMA = (
    "rounds int, kept bigint, removed bigint, lower_fence double, upper_fence double"
)


def compute_group_fences(
    df: DataFrame, keys: Sequence[str], value_column: str, multiplier: float = 1.5
) -> DataFrame:
    """Return the keys, group_size, q1, q3, lower_fence and upper_fence for each group with finite values."""
    fences = _compute_fences_in_bounds(
        _init_rank_bounds(_add_rank_ranges(_value_counts(df, keys, value_column))),
        multiplier,
    )
    return fences.select(
        "group.*", "group_size", "q1", "q3", "lower_fence", "upper_fence"
    )


def find_group_outliers(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    multiplier: float = 1.5,
    min_values: int = 10,
) -> DataFrame:
    """Return the rows whose value lies strictly outside their group's fences.

    A single global range would hide errors in groups with small values. Rows with a null key, groups with
    fewer than ``min_values`` values and groups with equal quartiles are skipped. Adds group_size,
    lower_fence and upper_fence.
    """
    for key in keys:
        df = df.filter(column(key).isNotNull())
    fences = compute_group_fences(df, keys, value_column, multiplier)
    valid_fences = fences.filter(
        (col("group_size") >= min_values) & (col("q1") < col("q3"))
    ).drop("q1", "q3")
    is_outlier = ~finite_or_null(column(value_column)).between(
        col("lower_fence"), col("upper_fence")
    )
    return join_dimension(df, valid_fences, keys, "inner").filter(is_outlier)


def compute_converged_fences(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    multiplier: float = 1.5,
    values_per_task: int = 2_000_000,
) -> DataFrame:
    """Iteratively remove each group's outliers and recompute its fences until no outliers remain.

    Returns the keys, ``rounds`` (iterations that removed values), ``kept``, ``removed`` and the final
    fences. The retained values are always contiguous in sort order, so the input is read and counted
    once and each iteration only narrows the rank bounds. Groups with at most ``values_per_task``
    distinct values converge within a single task; larger groups are processed across the cluster.
    """

    @arrow_udf(_CONVERGED_SCHEMA)
    def converge_udf(values: pa.Array, frequencies: pa.Array) -> dict:
        return _converge_in_memory(
            values.to_numpy(), frequencies.to_numpy(), multiplier
        )

    staged = stage(_value_counts(df, keys, value_column), "value-counts")
    counts, results = staged.frame, []
    if staged.rows > values_per_task:
        distinct_counts = counts.groupBy("group").count()
        large_groups = stage(
            distinct_counts.filter(col("count") > values_per_task).select("group"),
            "large-groups",
        )
        if large_groups.rows:
            results.append(
                _converge_distributed(
                    join_dimension(counts, large_groups, ["group"], "left_semi"),
                    multiplier,
                )
            )
            counts = join_dimension(counts, large_groups, ["group"], "left_anti")
    results.append(
        counts.groupBy("group")
        .agg(converge_udf("value", "copies").alias("end"))
        .select("group.*", "end.*")
    )
    return union_all(results)


def _value_counts(df: DataFrame, keys: Sequence[str], value_column: str) -> DataFrame:
    """Count finite values as (group, value, copies) rows. The group is a struct, so null keys match in joins."""
    return (
        df.select(
            *map(column, keys), finite_or_null(column(value_column)).alias("_value")
        )
        .filter(col("_value").isNotNull())
        .groupBy(*map(column, keys), "_value")
        .agg(F.count("*").alias("_copies"))
        .select(struct(*map(column, keys)), "_value", "_copies")
        .toDF("group", "value", "copies")
    )


def _add_rank_ranges(counts: DataFrame) -> DataFrame:
    """Add group_size and each value's rank range within its group, from ``start`` to ``stop`` (exclusive).

    Values are range-partitioned by (group, value), so a large group spans many partitions. Cumulative
    counts are computed within each partition and offset by the group's count in earlier partitions.
    """
    partitioned = counts.repartitionByRange("group", "value").withColumn(
        "slice", spark_partition_id()
    )
    staged_counts = stage(partitioned, "value-slices").frame

    group_window = Window.partitionBy("group")
    # Only groups that cross a partition boundary are included, so there are at most two rows per partition.
    offsets = (
        staged_counts.groupBy("group", "slice")
        .agg(F.sum("copies").alias("in_slice"))
        .withColumn(
            "earlier",
            F.sum("in_slice").over(group_window.orderBy("slice")) - col("in_slice"),
        )
        .withColumn("in_group", F.sum("in_slice").over(group_window))
        .filter(col("in_slice") < col("in_group"))
    )
    partition_window = Window.partitionBy("group", "slice")
    stop = F.sum("copies").over(partition_window.orderBy("value")) + coalesce(
        "earlier", lit(0)
    )
    return staged_counts.join(broadcast(offsets), ["group", "slice"], "left").select(
        "group",
        "value",
        (stop - col("copies")).alias("start"),
        stop.alias("stop"),
        coalesce("in_group", F.sum("copies").over(partition_window)).alias(
            "group_size"
        ),
    )


def _init_rank_bounds(ranked: DataFrame) -> DataFrame:
    return ranked.withColumns(
        {"run_start": lit(0).cast("long"), "run_stop": col("group_size")}
    )


def _compute_fences_in_bounds(ranked: DataFrame, multiplier: float) -> DataFrame:
    """Compute each group's fences over the ranks from ``run_start`` to ``run_stop`` (exclusive)."""

    def contains_quartile(quartile: int) -> Column:
        last_index = col("run_stop") - col("run_start") - 1
        position = col("run_start") + shiftright(last_index * quartile + 2, 2)
        return (col("start") <= position) & (position < col("stop"))

    lower, upper = iqr_fences(col("q1"), col("q3"), multiplier)
    return (
        ranked.filter(contains_quartile(1) | contains_quartile(3))
        .groupBy("group", "group_size", "run_start", "run_stop")
        .agg(F.min("value").alias("q1"), F.max("value").alias("q3"))
        .withColumns({"lower_fence": lower, "upper_fence": upper})
    )


def _converge_distributed(counts: DataFrame, multiplier: float) -> DataFrame:
    ranked = stage(_add_rank_ranges(counts), "ranked-values").frame
    in_bounds = (col("start") >= col("run_start")) & (col("stop") <= col("run_stop"))
    is_inlier = in_bounds & col("value").between(col("lower_fence"), col("upper_fence"))
    has_converged = (col("next_start") == col("run_start")) & (
        col("next_stop") == col("run_stop")
    )

    active, converged = _init_rank_bounds(ranked), []
    while True:
        fences = _compute_fences_in_bounds(active, multiplier).drop("group_size")
        inliers = join_dimension(ranked, fences, ["group"], "inner").filter(is_inlier)
        bounds = stage(
            inliers.groupBy(
                "group",
                "group_size",
                "run_start",
                "run_stop",
                "lower_fence",
                "upper_fence",
            ).agg(F.min("start").alias("next_start"), F.max("stop").alias("next_stop")),
            "kept-runs",
            shrinking=count_if(~has_converged),
        )
        converged.append(
            bounds.frame.filter(has_converged).withColumn("rounds", lit(len(converged)))
        )
        if not bounds.metrics["shrinking"]:
            break
        next_bounds = bounds.frame.filter(~has_converged).select(
            "group", "next_start", "next_stop"
        )
        active = join_dimension(
            ranked,
            next_bounds.toDF("group", "run_start", "run_stop"),
            ["group"],
            "inner",
        )

    kept_count = col("run_stop") - col("run_start")
    result = union_all(converged).withColumns(
        {"kept": kept_count, "removed": col("group_size") - kept_count}
    )
    return result.select(
        "group.*", "rounds", "kept", "removed", "lower_fence", "upper_fence"
    )


def _converge_in_memory(
    values: np.ndarray, frequencies: np.ndarray, multiplier: float
) -> dict:
    order = np.argsort(values)
    values = values[order]
    frequencies = frequencies[order]
    group_size, rounds = int(frequencies.sum()), 0
    while True:
        cumulative_counts = np.cumsum(frequencies)
        count = int(cumulative_counts[-1])
        q1, q3 = values[
            np.searchsorted(
                cumulative_counts,
                [(count + 1) // 4, (3 * count - 1) // 4],
                side="right",
            )
        ]
        lower, upper = iqr_fences(float(q1), float(q3), multiplier)
        is_inlier = (values >= lower) & (values <= upper)
        if is_inlier.all():
            return dict(
                rounds=rounds,
                kept=count,
                removed=group_size - count,
                lower_fence=lower,
                upper_fence=upper,
            )
        values = values[is_inlier]
        frequencies = frequencies[is_inlier]
        rounds = rounds + 1
