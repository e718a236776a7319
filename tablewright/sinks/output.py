"""Output directory for job results."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tablewright import paths
from tablewright.frames import create_small_df
from tablewright.sinks.files import ExportResult, export
from tablewright.sinks.warehouse import Warehouse


class OutputFolder:
    """Stores catalog tables in ``tables/``, files for other tools in ``exports/`` and Parquet ``reports/``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root)

    @cached_property
    def warehouse(self) -> Warehouse:
        """The warehouse backed by the ``tables/`` directory."""
        return Warehouse(self.spark, self.path("tables"))

    def path(self, *parts: str) -> str:
        """Build a path under the output root."""
        return paths.join(self.root, *parts)

    def replace_table(self, df: DataFrame, name: str) -> DataFrame:
        """Overwrite a table and return its new contents."""
        self.warehouse.load(df, name, "replace")
        return self.warehouse.table(name)

    def export(
        self, df: DataFrame, file_name: str, compress: bool = False
    ) -> ExportResult:
        """Overwrite an export, inferring the format from the extension. ``compress`` gzips text formats."""
        return export(df, self.path("exports", file_name), compress=compress)

    def save_report(self, df: DataFrame, name: str) -> DataFrame:
        """Overwrite a report and return the saved copy."""
        result = export(df, self.path("reports", name), "parquet")
        return self.spark.read.schema(df.schema).parquet(result.path)

    def report(self, name: str) -> DataFrame:
        """Read a saved report."""
        return self.spark.read.parquet(self.path("reports", name))

    def contents(self) -> DataFrame:
        """List the kind, name and size_kb of every table, export and report."""
        rows = [
            (kind, name, paths.size_bytes(self.spark, self.path(kind, name)) / 1024)
            for kind in ("tables", "exports", "reports")
            for name in paths.list_dir(self.spark, self.path(kind))
        ]
        return create_small_df(
            self.spark, rows, "kind string, name string, size_kb double"
        )
