"""Load batches into catalog tables and query them with SQL."""

import hashlib
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablewright import paths
from tablewright.frames import write_observed
from tablewright.functions.columns import quote_identifier

# Maps load modes to Spark save modes.
LOAD_MODES = {"replace": "overwrite", "append": "append", "create": "errorifexists"}

_VERSION_FOLDER_GLOB = "v" + "[0-9]" * 9
_DROP_MARKER = "_DROPPED"


class LoadRejectedError(ValueError):
    """Raised when a load is rejected before any data is modified."""


@dataclass(frozen=True)
class LoadResult:
    """Target table and row counts of a completed load."""

    table: str
    rows_loaded: int
    total_rows: int


class Warehouse:
    """A catalog database of Parquet tables stored under one directory.

    Each table directory contains numbered versions, and the latest committed one is current. A replacement
    is written as a new version and becomes visible only on commit, so a failed load loses no data.
    Files are never deleted; see :meth:`superseded`. Concurrent writes to a table are not supported.

    The filesystem is the source of truth for which tables exist, so later sessions find them without a
    persistent metastore. By default, the database name is derived from the directory path.
    """

    def __init__(self, spark: SparkSession, folder: str, database: str | None = None):
        self.spark = spark
        # The catalog would resolve a relative path against its warehouse directory, not the working directory.
        self.folder = paths.to_absolute_uri(spark, folder)
        self.database = (
            database
            or f"tablewright_{hashlib.sha256(self.folder.encode()).hexdigest()[:12]}"
        )
        self._registered: dict[str, str | None] = {}
        location = self.folder.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_identifier(self.database)} LOCATION '{location}'"
        )

    def has(self, name: str) -> bool:
        """Return whether the table exists."""
        return self._current_version(name) is not None

    def table(self, name: str) -> DataFrame:
        """Read the current version of the table."""
        self._register(name)
        self.spark.catalog.refreshTable(self._qualified(name))
        return self.spark.table(self._qualified(name))

    def load(self, df: DataFrame, name: str, mode: str = "replace") -> LoadResult:
        """Load a DataFrame into a table: 'replace' overwrites, 'append' adds rows, 'create' fails if it exists.

        Every mode creates the table if it does not exist.
        """
        _check_mode(mode)
        exists = self.has(name)
        if exists and mode == "create":
            raise LoadRejectedError(
                f"Table {name} already exists; load it with mode 'replace' or 'append'"
            )
        if exists and mode == "append":
            self._register(name)
            stats = write_observed(
                df,
                lambda out_df: out_df.write.saveAsTable(
                    self._qualified(name), "parquet", mode
                ),
            )
            return LoadResult(name, stats["rows"], self.table(name).count())
        version_dir = self._new_version(name)
        stats = write_observed(df, lambda out_df: out_df.write.parquet(version_dir))
        paths.commit(self.spark, version_dir)
        self._register(name, df.schema)
        return LoadResult(name, stats["rows"], stats["rows"])

    def drop(self, name: str) -> None:
        """Drop the table for this and all later sessions by writing a tombstone marker."""
        paths.touch(self.spark, paths.join(self._new_version(name), _DROP_MARKER))
        self._register(name)

    def superseded(self, name: str) -> list[str]:
        """List obsolete version directories, which a retention job may delete once no query is reading them."""
        current_version = self._current_version(name)
        return [
            version
            for version in self._versions(name)[:-1]
            if version != current_version
        ]

    def sql(self, query: str, **parameters) -> DataFrame:
        """Run a SQL query with :name parameters, resolving unqualified table names against this warehouse."""
        for name in paths.list_dir(self.spark, self.folder):
            if name.isidentifier() and paths.all_entries_match(
                self.spark, self._path(name), _VERSION_FOLDER_GLOB
            ):
                self._register(name)
        previous_database = self.spark.catalog.currentDatabase()
        self.spark.catalog.setCurrentDatabase(self.database)
        try:
            return self.spark.sql(query, args=parameters or None)
        finally:
            self.spark.catalog.setCurrentDatabase(previous_database)

    def _register(self, name: str, schema: StructType | None = None) -> None:
        """Register the current version in the catalog. Tables are external, so dropping one deletes no files."""
        current_version = self._current_version(name)
        if self._registered.get(name.lower(), "") != current_version:
            self.spark.sql(f"DROP TABLE IF EXISTS {self._qualified(name)}")
            if current_version:
                self.spark.catalog.createTable(
                    self._qualified(name), current_version, "parquet", schema
                )
            self._registered[name.lower()] = current_version

    def _versions(self, name: str) -> list[str]:
        table_dir = self._path(name)
        if not paths.all_entries_match(self.spark, table_dir, _VERSION_FOLDER_GLOB):
            raise LoadRejectedError(
                f"{table_dir} holds files that belong to no version of a table"
            )
        return [
            paths.join(table_dir, version)
            for version in paths.list_dir(self.spark, table_dir)
        ]

    def _current_version(self, name: str) -> str | None:
        for version in reversed(self._versions(name)):
            if paths.is_committed(self.spark, version):
                return version
            if paths.exists(self.spark, paths.join(version, _DROP_MARKER)):
                break
        return None

    def _new_version(self, name: str) -> str:
        next_version = (
            max(
                (int(version.rpartition("/v")[2]) for version in self._versions(name)),
                default=0,
            )
            + 1
        )
        return paths.join(self._path(name), f"v{next_version:09d}")

    def _qualified(self, name: str) -> str:
        return f"{quote_identifier(self.database)}.{quote_identifier(name)}"

    def _path(self, name: str) -> str:
        if not name.isidentifier():
            raise LoadRejectedError(f"{name!r} is not a valid table name")
        return paths.join(self.folder, name.lower())


def load_jdbc(
    df: DataFrame, url: str, table: str, mode: str = "replace", **options: str
) -> None:
    """Write to an external database using the same load modes. The JDBC driver must be on the classpath."""
    _check_mode(mode)
    df.write.jdbc(url, table, LOAD_MODES[mode], options)


def _check_mode(mode: str) -> None:
    if mode not in LOAD_MODES:
        raise LoadRejectedError(
            f"Unknown load mode {mode!r}; use one of {', '.join(LOAD_MODES)}"
        )
