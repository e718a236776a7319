"""Read landing folders as DataFrames with one row per file."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    make_valid_utf8,
    octet_length,
    regexp_replace,
    replace,
    substring_index,
    url_decode,
    when,
    xxhash64,
)

from tablewright import paths
from tablewright.functions.media import media_type
from tablewright.functions.text import has_suffix


def read_scans(
    spark: SparkSession, source: str | DataFrame, pattern: str = "*"
) -> DataFrame:
    """Read a folder's files as scan_id, file_name, content (bytes) and modified_at.

    The ID is a hash of the path, so it is stable across runs. A DataFrame that already has this schema
    is passed through, so jobs can accept either a path or a DataFrame.
    """
    if isinstance(source, DataFrame):
        return source
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter=pattern
    )
    files_df = reader.load(paths.require_exists(spark, source))
    # Spark lists empty files but returns no rows for them. Add them back, since an empty scan is a failure
    # that must be reported.
    uris_df = _list_input_files(files_df)
    paths_df = uris_df.select(
        _normalize_path(url_decode(replace("uri", lit("+"), lit("%2B")))).alias("path")
    )
    files_df = files_df.withColumn("path", _normalize_path(col("path")))
    empty_files_df = paths_df.join(
        files_df.select("path"), "path", "left_anti"
    ).withColumn("content", lit(b""))
    return files_df.unionByName(empty_files_df, allowMissingColumns=True).select(
        xxhash64("path").alias("scan_id"),
        substring_index("path", "/", -1).alias("file_name"),
        "content",
        col("modificationTime").alias("modified_at"),
    )


def read_text_files(spark: SparkSession, source: str | DataFrame) -> DataFrame:
    """Read UTF-8 files like :func:`read_scans`, returning file_id, file_name, content (string) and landed_at."""
    if isinstance(source, DataFrame):
        return source
    decoded_df = read_scans(spark, source).withColumn(
        "content", make_valid_utf8(col("content").cast("string"))
    )
    return decoded_df.toDF("file_id", "file_name", "content", "landed_at")


def filter_invoice_images(scans_df: DataFrame) -> DataFrame:
    """Keep only invoice images, defined as files named *.png or *.jpg (case-sensitive)."""
    return scans_df.filter(_is_invoice_image())


def describe_scans(scans_df: DataFrame) -> DataFrame:
    """Return the file metadata available without model inference. Each PDF counts as one page."""
    return scans_df.select(
        "scan_id",
        "file_name",
        octet_length("content").cast("long").alias("size_bytes"),
        media_type(col("content")).alias("media_type"),
        _is_invoice_image().alias("invoice_image"),
        when(has_suffix(col("file_name"), "pdf"), 1).alias("page"),
    )


def pdf_pages(scans_df: DataFrame) -> DataFrame:
    """Return the scan_id, file_name, page and size_bytes of each PDF."""
    return (
        describe_scans(scans_df)
        .filter(isnotnull("page"))
        .select("scan_id", "file_name", "page", "size_bytes")
    )


def _list_input_files(df: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file of a DataFrame, built in the JVM to avoid transferring paths to Python."""
    spark = df.sparkSession
    input_files = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    uri_dataset = spark._jsparkSession.createDataset(
        input_files, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(uri_dataset.toDF(), spark).toDF("uri")


def _is_invoice_image() -> Column:
    return has_suffix(col("file_name"), "png", "jpg", any_case=False)


def _normalize_path(path: Column) -> Column:
    return regexp_replace(path, r"\A(\w+):///", "$1:/")
