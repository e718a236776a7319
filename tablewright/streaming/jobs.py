"""Shared utilities for streaming jobs: the file source, idempotent sinks and deduplication of redelivered rows."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pandas_udf, unhex
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tablewright import paths
from tablewright.frames import create_small_df
from tablewright.functions.columns import row_digest
from tablewright.session import (
    run_concurrently,
    override_settings,
    get_shuffle_partitions,
)
from tablewright.sinks.keyed_table import KeyedTable

# State grows with the data, so keep it on the executors' disks and checkpoint only the changelog.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamJob:
    """A streaming query that is ready to start. It checkpoints to the output folder and resumes from there."""

    spark: SparkSession
    output: str
    writer: DataStreamWriter
    result: Callable[[], DataFrame]
    state_partitions: int | None = None

    def with_state_partitions(self, num_partitions: int) -> "StreamJob":
        """Override the session's default number of state partitions. It cannot change after the first start."""
        return replace(self, state_partitions=num_partitions)

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as '1 minute'. Without one, process available files and stop."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self.writer.option(
            "checkpointLocation", paths.join(self.output, "checkpoint")
        ).trigger(**trigger)
        num_partitions = self.state_partitions or get_shuffle_partitions(self.spark)
        with override_settings(
            self.spark,
            {
                **_ROCKSDB_STATE_SETTINGS,
                "spark.sql.shuffle.partitions": str(num_partitions),
            },
        ):
            return writer.start()

    def catch_up(self) -> DataFrame:
        """Process all available data, stop, and return the stored result."""
        self.start().awaitTermination()
        return self.result()


class BatchTable:
    """An append-only table partitioned by micro-batch, so that a replayed batch overwrites its own rows."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path
        self.schema = schema

    def has_batch(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return paths.is_committed(self.spark, self._folder(batch_id))

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write and commit one batch."""
        batch_df.write.parquet(self._folder(batch_id), "overwrite")
        paths.commit(self.spark, self._folder(batch_id))

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows of one batch."""
        return read_stream_output(self.spark, self._folder(batch_id), self.schema)

    def read(self) -> DataFrame:
        """Read the rows of all batches."""
        return read_stream_output(self.spark, self.path, self.schema).drop("batch_id")

    def _folder(self, batch_id: int) -> str:
        return paths.join(self.path, f"batch_id={batch_id}")


def read_parquet_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int = 1000,
) -> DataFrame:
    """Stream Parquet files from a folder and its subfolders, regardless of their modification times."""
    options = {
        "maxFilesPerTrigger": files_per_batch,
        "recursiveFileLookup": True,
        "maxFileAge": "36500d",
    }
    return (
        spark.readStream.schema(schema)
        .options(**options)
        .parquet(paths.require_exists(spark, folder))
    )


def read_stream_output(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read a stream's output, or return an empty DataFrame if no batch has been written yet."""
    return (
        spark.read.schema(schema).parquet(path)
        if paths.exists(spark, path)
        else create_small_df(spark, [], schema)
    )


def append_to_table(
    stream_df: DataFrame, output: str, name: str, partition_by: Sequence[str] = ()
) -> StreamJob:
    """Append a stream to a Parquet table partitioned by ``partition_by``, with exactly-once semantics."""
    spark = stream_df.sparkSession
    path = paths.join(output, name)
    writer = (
        stream_df.writeStream.format("parquet")
        .option("path", path)
        .partitionBy(*partition_by)
    )
    return StreamJob(
        spark,
        output,
        writer,
        partial(read_stream_output, spark, path, stream_df.schema),
    )


def upsert_aggregates(
    agg_df: DataFrame,
    output: str,
    name: str,
    keys: Sequence[str],
    version_cols: Sequence[str],
) -> StreamJob:
    """Upsert a streaming aggregate, writing only the groups that changed in each batch.

    ``version_cols`` names monotonically non-decreasing counts that identify a group's latest version.
    """
    table = KeyedTable(
        agg_df.sparkSession, paths.join(output, name), agg_df.schema, keys, version_cols
    )
    writer = agg_df.writeStream.outputMode("update").foreachBatch(
        lambda updates_df, _: table.put(updates_df)
    )
    return StreamJob(agg_df.sparkSession, output, writer, table.read)


def fan_out(
    *sinks: Callable[[DataFrame, int], None]
) -> Callable[[DataFrame, int], None]:
    """Return a ``foreachBatch`` handler that writes to multiple sinks, computing each batch only once."""

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            run_concurrently(
                batch_df.sparkSession,
                *[partial(sink, batch_df, batch_id) for sink in sinks],
            )
        finally:
            batch_df.unpersist()

    return process_batch


def deduplicate_stream(stream_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream on ``keys``, keeping the first row no matter how late a duplicate arrives.

    There is no watermark, so the state holds a 32-byte digest for every row ever emitted. Spark does
    not deduplicate before the shuffle, so each task first drops duplicates within its Arrow batches.
    This prevents a row that is redelivered in bulk from skewing one state partition.
    """

    @pandas_udf("boolean")
    def is_first_in_batch(digests: pd.Series) -> pd.Series:
        return ~digests.duplicated()

    hashed_df = stream_df.withColumn("_digest", unhex(row_digest(stream_df, keys)))
    return (
        hashed_df.where(is_first_in_batch.asNondeterministic()("_digest"))
        .dropDuplicates(["_digest"])
        .drop("_digest")
    )
