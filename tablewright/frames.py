"""Small helpers for building, combining and writing DataFrames."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial, reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewright.session import run_concurrently


def as_schema(schema: StructType | str) -> StructType:
    """Return the schema as a StructType, parsing it if it is a DDL string."""
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from a few in-memory rows, such as one per column or per step."""
    schema = as_schema(schema)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver, raising ValueError if it has more than ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"Expected at most {limit} {description}")
    return rows


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def join_aggregates(*dfs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Combine the columns of aggregated DataFrames into one row per key, or a single row if there are no keys."""
    unioned_df = union_all(dfs)
    return unioned_df.groupBy(*keys).agg(
        *[F.max(name).alias(name) for name in unioned_df.columns if name not in keys]
    )


def report_per_table(
    tables: Mapping[str, DataFrame], report_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run the same report on each table and union the results, with ``table_name`` as the first column."""
    dfs = list(tables.values())
    reports = run_concurrently(
        dfs[0].sparkSession, *[partial(report_fn, df) for df in dfs]
    )
    return union_all(
        df.select(lit(name).alias("table_name"), "*")
        for name, df in zip(tables, reports)
    )


def with_total_row(
    df: DataFrame, key: str, total_label: str, *aggregates: Column
) -> DataFrame:
    """Aggregate by key and add a total row flagged by ``is_total``. Unlike a rollup, empty input still gets a total."""
    grouped_df = (
        df.groupBy(key).agg(*aggregates).select(lit(False).alias("is_total"), "*")
    )
    return grouped_df.union(
        df.agg(*aggregates).select(lit(True), lit(total_label), "*")
    )


def write_observed(
    df: DataFrame, write_fn: Callable[[DataFrame], None], **metrics: Column
) -> dict[str, Any]:
    """Write a DataFrame and return its ``rows`` count and other metrics, observed during the write."""
    observation = Observation()
    named_metrics = [
        metric.alias(name) for name, metric in {"rows": count("*"), **metrics}.items()
    ]
    write_fn(df.observe(observation, *named_metrics))
    return observation.get


def get_observed_metrics(observation: Observation) -> dict[str, Any] | None:
    """Return the observed metrics, or None if no job has reported them, in which case ``get`` could block forever."""
    return (
        observation.get
        if observation._jo.future().isCompleted() and observation._jo.getRow().size()
        else None
    )
