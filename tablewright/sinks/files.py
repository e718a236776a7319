"""CSV, Parquet and JSON exports that round-trip losslessly."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tablewright import paths
from tablewright.frames import write_observed
from tablewright.functions.columns import (
    MICROSECOND_FORMATS,
    NESTED_TYPES,
    column,
    columns_of_type,
    to_json_string,
)
from tablewright.sources.files import CSV_READ_OPTIONS

# Both JSON formats hold one object per line, since a single array could not be written in parallel.
SPARK_FORMATS = {"csv": "csv", "parquet": "parquet", "json": "json", "ndjson": "json"}

# By default Spark's CSV writer trims strings and escapes quotes with a backslash.
_CSV_WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# The fastest compression level already removes most redundancy, such as field names repeated on every JSON line.
_GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

# Gzip and multiline CSV are not splittable, so each file must be small enough for a single task to read.
_ROWS_PER_TEXT_FILE = 250_000

# Files left by a completed or interrupted write, including the marker file of a job snapshot.
_WRITER_FILES_GLOB = "{part-[0-9]*-*,.*.crc,_SUCCESS,_temporary,__magic*,_metadata,_common_metadata,_series_[0-9]*}"


@dataclass(frozen=True)
class ExportResult:
    """Path, format, row count and size of an export."""

    path: str
    file_format: str
    rows: int
    size_kb: float


def export(
    df: DataFrame, path: str, file_format: str | None = None, compress: bool = False
) -> ExportResult:
    """Write a DataFrame to a directory in ``file_format``, which defaults to the path's extension.

    Overwrites a previous export at the same path, but raises if the path contains anything else. In CSV,
    nested columns are serialized as JSON strings. With ``compress``, CSV and JSON files are gzipped;
    Parquet is compressed regardless.
    """
    spark, path = df.sparkSession, str(path)
    file_format = _resolve_format(path, file_format)
    check_safe_to_overwrite(spark, path)
    options = {} if file_format == "parquet" else dict(MICROSECOND_FORMATS)
    if file_format != "parquet":
        options.update(
            _GZIP_OPTIONS if compress else {}, maxRecordsPerFile=_ROWS_PER_TEXT_FILE
        )
    if file_format == "csv":
        options.update(_CSV_WRITE_OPTIONS)
        df = df.withColumns(
            {
                name: to_json_string(column(name))
                for name in columns_of_type(df, NESTED_TYPES)
            }
        )
    stats = write_observed(
        df,
        lambda out_df: out_df.write.save(
            path, SPARK_FORMATS[file_format], "overwrite", **options
        ),
    )
    return ExportResult(
        path, file_format, stats["rows"], paths.size_bytes(spark, path) / 1024
    )


def read_export(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    file_format: str | None = None,
) -> DataFrame:
    """Read an export losslessly. Unlike ``read_file``, this preserves strings such as '' and 'N/A'."""
    file_format = _resolve_format(path, file_format)
    options = {} if file_format == "parquet" else dict(MICROSECOND_FORMATS)
    if file_format == "csv":
        options.update(CSV_READ_OPTIONS)
    return spark.read.load(
        paths.require_exists(spark, path), SPARK_FORMATS[file_format], schema, **options
    )


def check_safe_to_overwrite(spark: SparkSession, path: str) -> None:
    """Raise if the path contains anything but Spark output files, so a typo cannot overwrite unrelated data."""
    if not paths.all_entries_match(spark, path, _WRITER_FILES_GLOB):
        raise FileExistsError(
            f"Will not replace {path}: it holds files that Spark did not write"
        )


def _resolve_format(path: str, file_format: str | None) -> str:
    file_format = file_format or paths.get_extension(path)
    if file_format not in SPARK_FORMATS:
        raise ValueError(
            f"Cannot export format {file_format!r}; use one of {', '.join(SPARK_FORMATS)}"
        )
    return file_format
