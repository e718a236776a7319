"""Helpers for order-insensitive result comparison and for querying the test tables in DuckDB."""

import io
import math
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Return an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame, or just the given columns, as sorted tuples with nulls first."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=_sort_key
    )


def collect_by_key(df: DataFrame, key: str) -> dict:
    """Collect a DataFrame's rows into a dict keyed by one column."""
    return {row[key]: row for row in df.collect()}


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: duckdb.DuckDBPyRelation | Iterable[tuple]
) -> None:
    """Assert that two results contain the same rows in any order, allowing for floating-point error in sums."""
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    if isinstance(expected, duckdb.DuckDBPyRelation):
        assert actual.column_names == expected.columns
        expected = _to_tuples(expected.to_arrow_table())
    actual_rows, expected_rows = (
        sorted(map(_normalize_value, side), key=_sort_key)
        for side in (_to_tuples(actual), expected)
    )
    mismatch = next(
        (
            (left, right)
            for left, right in zip(actual_rows, expected_rows)
            if not _values_match(left, right)
        ),
        None,
    )
    assert mismatch is None and len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows, expected {len(expected_rows)}: {mismatch}"


def _to_tuples(table: pa.Table) -> Iterable[tuple]:
    def to_list(column: pa.ChunkedArray) -> list:
        return (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        ).to_pylist()

    return zip(*map(to_list, table.columns))


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, (list, tuple))
        else value
    )


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 1, tuple(map(_sort_key, value))
    if isinstance(value, float):
        return (2, 0) if math.isnan(value) else (1, value)
    return (0, 0) if value is None else (1, value)


def _values_match(left, right) -> bool:
    if left == right:
        return True
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return False
