"""Upserts on plain Parquet: a table that holds the latest row for each key."""

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_if,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from tablewright import paths
from tablewright.frames import as_schema, create_small_df, write_observed
from tablewright.functions.columns import column
from tablewright.operators.dedup import keep_last
from tablewright.operators.joins import (
    get_broadcast_threshold,
    prefilter_by_keys,
    join_dimension,
)
from tablewright.scratch import Staged, stage

# Part of the storage layout: changing it would make key lookups miss rows in existing tables.
_NUM_BUCKETS = 16

# Maximum number of lookup keys to push down to the Parquet reader for page skipping.
_MAX_PUSHED_KEYS = 1_000

# Skew threshold: if any key in a batch has more rows than this, pre-aggregate before the shuffle.
_BUSY_KEY_ROWS = 100_000


@dataclass(frozen=True)
class MergeCounts:
    """Number of keys inserted and updated by a merge."""

    inserted: int
    updated: int


class KeyedTable:
    """A table with one row per key: the greatest by ``order_by``, then by the other columns in schema order.

    The result does not depend on arrival order, so batches can safely be replayed or reordered. Each
    write adds a part, a directory containing only its own rows, so write cost scales with batch size
    rather than table size. A part becomes visible once committed; an interrupted write is ignored and
    can be retried. Parts are named ``_part=<first>-<last>`` after the range of writes they cover, and
    are compacted when there are more than ``max_parts``. Files are never deleted; see
    :meth:`superseded`. Concurrent writers are not supported.

    Within a part, rows are bucketed and sorted by key hash. A merge or lookup of a few keys therefore
    reads only the matching buckets and skips Parquet pages that cannot contain those keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        order_by: Sequence[str],
        max_parts: int = 16,
    ):
        self.spark = spark
        self.path = str(path)
        self.schema = as_schema(schema)
        self.keys = list(keys)
        self.order_by = list(order_by)
        self.max_parts = max_parts

    def read(self, only_keys: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally filtered to ``only_keys``. Empty if nothing has been written yet."""
        parts = self._live_parts()
        lookup_keys = (
            self._stage_keys(only_keys) if parts and only_keys is not None else None
        )
        df = self._scan(parts, lookup_keys)
        if lookup_keys and self._are_many(lookup_keys):
            df = join_dimension(
                df, lookup_keys, self.keys, "left_semi", nulls_match=True
            )
        return self._newest(df) if len(parts) > 1 else df

    def size(self) -> int:
        """Return the key count. Merges track it in metadata, so a scan is only needed after a :meth:`put`."""
        key_count = self._recorded_size()
        return self.read().count() if key_count is None else key_count

    def put(self, rows: DataFrame) -> None:
        """Upsert without reading the table. Stale rows are written too, and are dropped at read time."""
        self._add_part(keep_last(self._conform(rows), self.keys, self.order_by))
        self._fold_if_due()

    def merge(self, rows: DataFrame) -> MergeCounts:
        """Upsert only rows that are new or supersede existing ones, and return the insert and update counts.

        A large batch is shuffled once, directly into the storage layout, along with the existing rows
        that it may replace. The rest of the table is not shuffled.
        """
        rows = self._conform(rows)
        sort_cols = [
            name
            for name in dict.fromkeys([*self.order_by, *self.schema.names])
            if name not in self.keys
        ]
        lookup_keys = self._stage_keys(rows)
        existing = self._scan(self._live_parts(), lookup_keys)
        # _stored is the final tiebreaker, so an existing row takes precedence over an identical replayed row.
        candidates = rows.withColumn("_stored", lit(False)).union(
            existing.withColumn("_stored", lit(True))
        )
        group_cols = [column(key) for key in self.keys]
        prepartition = (
            self._are_many(lookup_keys)
            and lookup_keys.metrics["busiest"] <= _BUSY_KEY_ROWS
        )
        if prepartition:
            layout = self._placement()
            candidates = candidates.withColumns(layout).repartitionByRange(*layout)
            group_cols = [*layout, *group_cols]
        latest = candidates.groupBy(*group_cols).agg(
            F.max(struct(*map(column, sort_cols), "_stored")).alias("_winner"),
            F.max("_stored").alias("_known"),
        )
        changes = latest.filter(~col("_winner._stored")).select(
            *group_cols, "_winner.*", "_known"
        )
        key_count = self._recorded_size()
        stats = self._add_part(changes, placed=prepartition, updated=count_if("_known"))
        counts = MergeCounts(stats["rows"] - stats["updated"], stats["updated"])
        self._record_size(None if key_count is None else key_count + counts.inserted)
        self._fold_if_due()
        return counts

    def compact(self) -> None:
        """Rewrite the table as a single part, which can be read without a shuffle."""
        self._record_size(self._add_part(self.read(), covers_from=0)["rows"])

    def clear(self) -> None:
        """Truncate the table."""
        self._record_size(self._add_part(self._scan([]), covers_from=0)["rows"])

    def superseded(self) -> list[str]:
        """List obsolete part directories, which a retention job may delete once no query is reading them."""
        live_parts = self._live_parts()
        return [self._folder(part) for part in self._parts() if part not in live_parts]

    def _conform(self, rows: DataFrame) -> DataFrame:
        return rows.select(
            *[column(field.name).cast(field.dataType) for field in self.schema]
        )

    def _folder(self, part: tuple[int, int]) -> str:
        return paths.join(self.path, "_part={:09d}-{:09d}".format(*part))

    def _parts(self) -> list[tuple[int, int]]:
        """List all parts, including uncommitted ones, newest first."""
        matches = (
            re.fullmatch(r"_part=(\d{9})-(\d{9})", name)
            for name in paths.list_dir(self.spark, self.path)
        )
        return sorted(
            ((int(match[1]), int(match[2])) for match in matches if match),
            key=lambda part: -part[1],
        )

    def _live_parts(self) -> list[tuple[int, int]]:
        live_parts = []
        for first, last in self._parts():
            is_superseded = live_parts and last >= live_parts[-1][0]
            if not is_superseded and paths.is_committed(
                self.spark, self._folder((first, last))
            ):
                live_parts.append((first, last))
        return live_parts

    def _stage_keys(self, rows: DataFrame) -> Staged:
        keys = rows.select(
            *[column(key).cast(self.schema[key].dataType) for key in self.keys]
        )
        key_counts = keys.groupBy(*map(column, self.keys)).agg(
            count("*").alias("_rows")
        )
        return stage(
            key_counts,
            "keys",
            buckets=collect_set(self._placement()["_bucket"]),
            busiest=F.max("_rows"),
        )

    def _are_many(self, lookup_keys: Staged) -> bool:
        return lookup_keys.size_bytes > get_broadcast_threshold(self.spark)

    def _newest(self, df: DataFrame) -> DataFrame:
        # Keys are unique within a part, so sorting for map-side aggregation would not reduce the shuffle.
        return keep_last(
            df.repartition(*map(column, self.keys)), self.keys, self.order_by
        )

    def _scan(
        self, parts: Sequence[tuple[int, int]], lookup_keys: Staged | None = None
    ) -> DataFrame:
        """Read the parts, optionally filtered by key. Key sets too large to broadcast may yield false positives."""
        if not parts:
            return create_small_df(self.spark, [], self.schema)
        read_schema = StructType(
            [*self.schema, *as_schema("_hash bigint, _part string, _bucket int")]
        )
        df = (
            self.spark.read.schema(read_schema)
            .option("basePath", self.path)
            .parquet(*map(self._folder, parts))
        )
        if lookup_keys is None:
            return self._conform(df)
        df = df.filter(col("_bucket").isin(list(lookup_keys.metrics["buckets"])))
        if lookup_keys.rows <= _MAX_PUSHED_KEYS:
            hashes = lookup_keys.frame.select(self._placement()["_hash"]).collect()
            df = df.filter(col("_hash").isin([key_hash for (key_hash,) in hashes]))
        if self._are_many(lookup_keys):
            return prefilter_by_keys(self._conform(df), lookup_keys, self.keys)
        return join_dimension(
            self._conform(df), lookup_keys, self.keys, "left_semi", nulls_match=True
        )

    def _placement(self) -> dict[str, Column]:
        key_hash = xxhash64(*map(column, self.keys))
        return {
            "_bucket": pmod(key_hash, lit(_NUM_BUCKETS)).cast("int"),
            "_hash": key_hash,
        }

    def _add_part(
        self,
        rows: DataFrame,
        covers_from: int | None = None,
        placed: bool = False,
        **metrics: Column,
    ) -> dict:
        write_id = max((last for _, last in self._parts()), default=0) + 1
        part_dir = self._folder(
            (write_id if covers_from is None else covers_from, write_id)
        )
        layout = self._placement()
        partitioned_df = (
            rows if placed else rows.withColumns(layout).hint("rebalance", "_bucket")
        )
        sorted_df = partitioned_df.sortWithinPartitions(*layout)

        def write_part(out_df: DataFrame) -> None:
            out_df.select(*map(column, self.schema.names), *layout).write.partitionBy(
                "_bucket"
            ).parquet(part_dir)

        stats = write_observed(sorted_df, write_part, **metrics)
        paths.commit(self.spark, part_dir)
        return stats

    def _recorded_size(self) -> int | None:
        parts = self._live_parts()
        if not parts:
            return 0
        matches = (
            re.fullmatch(r"_KEYS_(\d+)", name)
            for name in paths.list_dir(self.spark, self._folder(parts[0]))
        )
        return next((int(match[1]) for match in matches if match), None)

    def _record_size(self, size: int | None) -> None:
        if size is not None:
            paths.touch(
                self.spark,
                paths.join(self._folder(self._live_parts()[0]), f"_KEYS_{size}"),
            )

    def _fold_if_due(self) -> None:
        """Compact once ``max_parts`` is exceeded, skipping old parts larger than all newer parts combined."""
        parts = self._live_parts()
        if len(parts) > self.max_parts:
            part_sizes = [
                paths.size_bytes(self.spark, self._folder(part)) for part in parts
            ]
            while len(parts) > 2 and part_sizes[-1] > sum(part_sizes[:-1]):
                del parts[-1], part_sizes[-1]
            key_count = self._recorded_size()
            self._add_part(self._newest(self._scan(parts)), covers_from=parts[-1][0])
            self._record_size(key_count)
