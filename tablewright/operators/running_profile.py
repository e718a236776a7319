"""Incremental profiling of a growing table using small, mergeable per-period summaries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    collect_list,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    lit,
    sqrt,
    struct,
    var_pop,
    when,
    xxhash64,
)

from tablewright.functions.columns import (
    column,
    finite_or_null,
    typed_null,
    numeric_columns,
)
from tablewright.operators.profiling import SKETCH_BITS

_SUMMARY_SCHEMA = (
    "column_name string, row_count bigint, null_count bigint, min_value double, max_value double, "
    "moments struct<n: double, mean: double, squares: double>, distinct_sketch binary"
)


class IncrementalProfile:
    """A Parquet dataset with one summary per period and column. Historical source rows are never rescanned."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path)

    def record(self, df: DataFrame, period: Column, columns: Sequence[str]) -> None:
        """Write summaries for complete periods, such as months. Recording a period again overwrites its partition."""
        numeric_names, summaries = numeric_columns(df), []
        for name in columns:
            value = column(name)
            numeric_value = (
                finite_or_null(value) if name in numeric_names else typed_null("double")
            )
            summary = struct(
                lit(name),
                count("*"),
                count_if(isnull(value)),
                F.min(numeric_value),
                F.max(numeric_value),
                struct(
                    count(numeric_value),
                    avg(numeric_value),
                    var_pop(numeric_value) * count(numeric_value),
                ),
                hll_sketch_agg(when(isnotnull(value), xxhash64(value)), SKETCH_BITS),
            )
            summaries.append(summary.cast(f"struct<{_SUMMARY_SCHEMA}>"))
        summaries_df = df.groupBy(period.alias("period")).agg(
            array(*summaries).alias("summaries")
        )
        writer = summaries_df.select("period", inline("summaries")).write.partitionBy(
            "period"
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.path
        )

    def cumulative(self) -> DataFrame:
        """Return the cumulative profile of each column, up to and including each period.

        Counts, min, max, mean and standard deviation are exact. approx_distinct excludes nulls.
        """
        summaries_df = self.spark.read.schema(
            f"{_SUMMARY_SCHEMA}, period string"
        ).parquet(self.path)
        cumulative_window = Window.partitionBy("column_name").orderBy("period")
        period_moments = collect_list(when(col("moments.n") > 0, col("moments"))).over(
            cumulative_window
        )
        initial_moments = _moments(lit(0.0), lit(0.0), lit(0.0))
        merged_df = summaries_df.select(
            "period",
            "column_name",
            F.sum("row_count").over(cumulative_window).alias("row_count"),
            F.sum("null_count").over(cumulative_window).alias("null_count"),
            hll_sketch_estimate(
                hll_union_agg("distinct_sketch").over(cumulative_window)
            ).alias("approx_distinct"),
            F.min("min_value").over(cumulative_window).alias("min_value"),
            F.max("max_value").over(cumulative_window).alias("max_value"),
            aggregate(period_moments, initial_moments, _merge_moments).alias("moments"),
        )
        n = col("moments.n")
        return merged_df.withColumns(
            {
                "mean_value": when(n > 0, col("moments.mean")),
                "std_value": when(n > 1, sqrt(col("moments.squares") / (n - 1))),
            }
        ).drop("moments")


def _moments(n: Column, mean: Column, sum_squares: Column) -> Column:
    return struct(n.alias("n"), mean.alias("mean"), sum_squares.alias("squares"))


def _merge_moments(left: Column, right: Column) -> Column:
    """Merge moments with the Chan-Golub-LeVeque pairwise update, which is numerically stable for large means."""
    n = left["n"] + right["n"]
    delta = right["mean"] - left["mean"]
    sum_squares_between = delta * delta * left["n"] * right["n"] / n
    return _moments(
        n,
        left["mean"] + delta * right["n"] / n,
        left["squares"] + right["squares"] + sum_squares_between,
    )
