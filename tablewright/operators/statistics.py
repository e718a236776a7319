"""Moments and exact quantiles for numeric columns.

Spark's exact ``percentile`` collects every distinct value in one task. This module refines histograms
instead: each scan records the count, min and max of a fixed number of ordered bins. The counts identify
the bin containing the target rank, and the next scan splits only that bin, until its min equals its max.
Monetary amounts take two scans. A double's 52-bit mantissa limits the search to five scans regardless of
row count, and each scan shuffles only the per-bin aggregates.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, field, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    floor,
    isnotnull,
    lit,
    log2,
    percentile_approx,
    stack,
    stddev_samp,
    struct,
    when,
)

from tablewright.functions.columns import column, finite_or_null

QUARTILES = (0.25, 0.75)
QUANTILE_METHODS = ("nearest", "linear", "approx")

# Limits the quantile sketch's rank error to 1/10,000 of the row count.
SKETCH_ACCURACY = 10_000

# The value range is unknown on the first scan, so it uses log-scale bins.
BINS_PER_DOUBLING = 32
BINS_PER_SPLIT = 2**14


@dataclass(frozen=True)
class NumericSummary:
    """Statistics over a column's finite values. If there are none, only ``count`` is populated."""

    count: int = 0
    mean: float | None = None
    std: float | None = None
    minimum: float | None = None
    maximum: float | None = None
    quantiles: dict[float, float] = field(default_factory=dict)

    @property
    def varies(self) -> bool:
        """Whether the values differ. Floating-point error can give a constant column a nonzero ``std``."""
        return (
            self.minimum != self.maximum and bool(self.std) and math.isfinite(self.std)
        )

    def fences(self, multiplier: float = 1.5) -> tuple[float, float]:
        """Return the lower and upper IQR fences. The summary must include the quartiles."""
        return iqr_fences(self.quantiles[0.25], self.quantiles[0.75], multiplier)


class _Bin(NamedTuple):
    column_no: int
    minimum: float
    maximum: float


def iqr_fences(q1, q3, multiplier: float = 1.5):
    """Return the lower and upper IQR fences. The quartiles may be numbers or Columns."""
    margin = multiplier * (q3 - q1)
    return q1 - margin, q3 + margin


def moments(value: Column) -> list[Column]:
    """Build aggregate expressions named n, mean, std, minimum and maximum."""
    return [
        F.count(value).alias("n"),
        avg(value).alias("mean"),
        stddev_samp(value).alias("std"),
        F.min(value).alias("minimum"),
        F.max(value).alias("maximum"),
    ]


def summarize(
    df: DataFrame,
    columns: Sequence[str],
    quantiles: Sequence[float] = (),
    method: str = "nearest",
) -> dict[str, NumericSummary]:
    """Compute summary statistics for numeric columns, sharing scans across columns.

    Quantile p of n values is at sorted position p(n-1). ``nearest`` rounds that position half up,
    ``linear`` interpolates between the adjacent values, and ``approx`` uses a single scan and returns
    an actual column value with a rank error of at most 0.01% of n.
    """
    if method not in QUANTILE_METHODS:
        raise ValueError(
            f"Unknown quantile method {method!r}; use one of {', '.join(QUANTILE_METHODS)}"
        )
    if not columns:
        return {}
    finite_df = df.select(
        *[finite_or_null(column(name)).alias(name) for name in columns]
    )
    if quantiles and method != "approx":
        return dict(
            zip(
                columns,
                _exact_summaries(finite_df, quantiles, interpolate=method == "linear"),
            )
        )
    return dict(zip(columns, _approx_summaries(finite_df, quantiles)))


def _approx_summaries(
    df: DataFrame, quantiles: Sequence[float]
) -> list[NumericSummary]:
    def build_stats_struct(value: Column) -> Column:
        quantile_values = (
            percentile_approx(value, list(quantiles), SKETCH_ACCURACY)
            if quantiles
            else lit(None)
        )
        return struct(*moments(value), quantile_values)

    stats_row = df.agg(
        *[build_stats_struct(column(name)) for name in df.columns]
    ).collect()[0]
    return [
        NumericSummary(*stats, dict(zip(quantiles, quantile_values or [])))
        for *stats, quantile_values in stats_row
    ]


def _exact_summaries(
    df: DataFrame, quantiles: Sequence[float], interpolate: bool
) -> list[NumericSummary]:
    def assign_log_bin(value: Column) -> Column:
        return floor(log2(F.abs(value)) * BINS_PER_DOUBLING) * 2 + (value < 0).cast(
            "int"
        )

    histograms = _histograms(
        df, [(value, assign_log_bin(value)) for value in map(column, df.columns)]
    )
    summaries = [_merge_bin_statistics(bins) for bins in histograms]
    positions = {}
    for column_no, summary in enumerate(summaries):
        for quantile in quantiles if summary.count else []:
            position = quantile * (summary.count - 1)
            positions[column_no, quantile] = (
                position if interpolate else math.floor(position + 0.5)
            )

    ranks = {
        (column_no, round_fn(pos))
        for (column_no, _), pos in positions.items()
        for round_fn in (math.floor, math.ceil)
    }
    values_by_rank = _values_at_ranks(df, histograms, ranks)
    quantiles_by_column = defaultdict(dict)
    for (column_no, quantile), position in positions.items():
        lower = values_by_rank[column_no, math.floor(position)]
        upper = values_by_rank[column_no, math.ceil(position)]
        weight = position % 1
        quantiles_by_column[column_no][quantile] = (
            lower if lower == upper else lower * (1 - weight) + upper * weight
        )
    return [
        replace(summary, quantiles=quantiles_by_column[column_no])
        for column_no, summary in enumerate(summaries)
    ]


def _values_at_ranks(
    df: DataFrame, histograms: list[list[Row]], ranks: set[tuple[int, int]]
) -> dict[tuple[int, int], float]:
    """Find the value at each (column index, zero-based rank) by refining the initial histograms."""

    def split_bin(parent_bin: _Bin) -> tuple[Column, Column]:
        value = column(df.columns[parent_bin.column_no])
        value_in_bin = when(
            value.between(parent_bin.minimum, parent_bin.maximum), value
        )
        return value_in_bin, floor(
            (value_in_bin - parent_bin.minimum)
            / (parent_bin.maximum - parent_bin.minimum)
            * BINS_PER_SPLIT
        )

    searches = {
        (column_no, rank): _find_bin_for_rank(column_no, histograms[column_no], rank)
        for column_no, rank in ranks
    }
    while unresolved_bins := list(
        {
            current_bin
            for current_bin, _ in searches.values()
            if current_bin.minimum < current_bin.maximum
        }
    ):
        refined_histograms = dict(
            zip(
                unresolved_bins,
                _histograms(
                    df, [split_bin(parent_bin) for parent_bin in unresolved_bins]
                ),
            )
        )
        for target, (current_bin, rank) in searches.items():
            if current_bin in refined_histograms:
                searches[target] = _find_bin_for_rank(
                    current_bin.column_no, refined_histograms[current_bin], rank
                )
    return {
        target: current_bin.minimum for target, (current_bin, _) in searches.items()
    }


def _histograms(
    df: DataFrame, bin_specs: list[tuple[Column, Column]]
) -> list[list[Row]]:
    """Compute per-bin moments for each (value, bin index) expression pair in one scan, in ascending value order."""
    stack_args = [
        arg
        for index, bin_spec in enumerate(bin_specs)
        for arg in (lit(index), *bin_spec)
    ]
    binned_df = df.select(
        stack(lit(len(bin_specs)), *stack_args).alias("histogram", "value", "bin")
    )
    bin_stats_df = (
        binned_df.filter(isnotnull("value"))
        .groupBy("histogram", "bin")
        .agg(*moments(col("value")))
    )
    histograms = [[] for _ in bin_specs]
    for row in sorted(bin_stats_df.collect(), key=lambda row: row.minimum):
        histograms[row.histogram].append(row)
    return histograms


def _find_bin_for_rank(column_no: int, bins: list[Row], rank: int) -> tuple[_Bin, int]:
    """Return the bin containing ``rank`` and the relative rank within that bin."""
    for row in bins:
        if rank < row.n:
            return _Bin(column_no, row.minimum, row.maximum), rank
        rank -= row.n
    raise RuntimeError(
        "The input lost rows between two scans; store it before summarizing it"
    )


def _merge_bin_statistics(bins: list[Row]) -> NumericSummary:
    if not bins:
        return NumericSummary()
    count = sum(row.n for row in bins)
    mean = sum(row.n * row.mean for row in bins) / count
    sum_squares_within = sum(
        (row.n - 1) * row.std * row.std for row in bins if row.n > 1
    )
    sum_squares_between = sum(
        row.n * (row.mean - mean) * (row.mean - mean) for row in bins
    )
    std = (
        math.sqrt((sum_squares_within + sum_squares_between) / (count - 1))
        if count > 1
        else None
    )
    return NumericSummary(count, mean, std, bins[0].minimum, bins[-1].maximum)
