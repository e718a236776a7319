"""Materialize intermediate results to shared storage so that they survive executor loss."""

import re
import tempfile
import threading
import uuid
from collections.abc import Callable
from contextvars import ContextVar
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tablewright import paths
from tablewright.frames import write_observed
from tablewright.functions.columns import estimate_row_bytes

_application_folders: dict[tuple[str, str], str] = {}
_lock = threading.Lock()
_interim_paths: ContextVar[list[str]] = ContextVar("interim_paths")


@dataclass(frozen=True)
class Staged:
    """A materialized DataFrame and the metrics collected while writing it."""

    frame: DataFrame
    rows: int
    size_bytes: int
    metrics: dict[str, Any] = field(default_factory=dict)


def scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path below ``spark.checkpoint.dir`` that lasts until the application ends."""
    root = _get_checkpoint_root(spark)
    cache_key = (spark.sparkContext.applicationId, root)
    with _lock:
        if cache_key not in _application_folders:
            _application_folders[cache_key] = paths.create_temp_dir(spark, root)
    return paths.join(
        _application_folders[cache_key], f"{label}-{uuid.uuid4().hex[:12]}"
    )


def stage(df: DataFrame, label: str = "stage", **metrics: Column) -> Staged:
    """Materialize a DataFrame as Parquet and return the staged copy.

    This truncates lineage, persists results that must not be recomputed (paid model calls, sampled range
    bounds) and estimates the uncompressed size used for broadcast decisions. Additional aggregates
    passed as ``metrics`` are computed during the same write.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    _interim_paths.get([]).append(path)
    stats = write_observed(
        df,
        lambda out_df: out_df.write.parquet(path),
        size=F.sum(estimate_row_bytes(df)),
        **metrics,
    )
    staged_df = spark.read.schema(df.schema).parquet(path)
    return Staged(staged_df, stats.pop("rows"), stats.pop("size") or 0, stats)


def stage_and_release(
    build_df: Callable[[], DataFrame], label: str = "stage"
) -> Staged:
    """Stage the result of ``build_df``, then delete the intermediate results this thread staged to build it."""
    intermediate_paths: list[str] = []
    token = _interim_paths.set(intermediate_paths)
    try:
        df = build_df()
    finally:
        _interim_paths.reset(token)
    staged = stage(df, label)
    for path in intermediate_paths:
        paths.remove_temp_dir(df.sparkSession, path)
    return staged


def measure(df: DataFrame) -> Staged:
    """Compute the row count and estimated size of an already materialized DataFrame, without copying it."""
    row_count, size_bytes = df.agg(count("*"), F.sum(estimate_row_bytes(df))).collect()[
        0
    ]
    return Staged(df, row_count, size_bytes or 0)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if re.fullmatch(r"local(\[.*\])?", sc.master):
        return tempfile.gettempdir()
    raise RuntimeError(
        "Set spark.checkpoint.dir to a folder that every executor can reach"
    )
