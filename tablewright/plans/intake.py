"""Jobs that ingest a landing folder, or a table of its files, and report what could not be loaded."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, when
from pyspark.sql.types import StructType

from tablewright.functions.columns import column, sum_columns
from tablewright.operators.cleaning import null_counts
from tablewright.scratch import stage
from tablewright.session import run_concurrently
from tablewright.sinks.output import OutputFolder
from tablewright.sources import delimited, mixed
from tablewright.sources.folders import read_scans, read_text_files
from tablewright.sources.json_files import read_objects
from tablewright.sources.workbooks import read_workbooks


def ingest_delimited(
    spark: SparkSession, source: str | DataFrame, columns: Sequence[str], output: str
) -> DataFrame:
    """Load the named columns of all CSV and TSV files into the table ``delimited_records`` and return it.

    The ragged_records report counts ragged records per file; unsupported_files lists files that no reader supports.
    """
    files = read_text_files(spark, source)
    folder = OutputFolder(spark, output)
    records = folder.replace_table(
        delimited.read_records(files, columns), "delimited_records"
    )
    unsupported = files.filter(~mixed.is_readable()).select("file_id", "file_name")
    run_concurrently(
        spark,
        lambda: folder.save_report(
            delimited.count_ragged_records(records), "ragged_records"
        ),
        lambda: folder.save_report(unsupported, "unsupported_files"),
    )
    return records


def ingest_json(
    spark: SparkSession, source: str | DataFrame, schema: StructType | str, output: str
) -> DataFrame:
    """Load all JSON and JSON Lines files into the table ``json_records`` and return it.

    The malformed_json report contains each unparseable file or line with its file name.
    """
    folder = OutputFolder(spark, output)
    records = folder.replace_table(
        read_objects(read_text_files(spark, source), schema), "json_records"
    )
    folder.save_report(
        records.filter("malformed").select("file_id", "file_name", "malformed_text"),
        "malformed_json",
    )
    return records


def take_in_workbooks(
    spark: SparkSession, source: str | DataFrame, schema: StructType | str, output: str
) -> DataFrame:
    """Load every matching sheet of every workbook into the table ``workbook_records`` and return it.

    The skipped_sheets report explains why a file or sheet produced no records, and mistyped_cells counts, by
    file and field, the records in which a cell was set to null because of a type mismatch.
    """
    folder = OutputFolder(spark, output)
    rows = stage(read_workbooks(read_scans(spark, source), schema), "sheet-rows").frame
    skipped = rows.filter(isnotnull("skipped")).select(
        "scan_id", "file_name", "sheet_name", "skipped"
    )
    type_mismatches = (
        rows.filter(isnotnull("misfit"))
        .groupBy("scan_id", "file_name", "misfit")
        .count()
    )
    records, *_ = run_concurrently(
        spark,
        lambda: folder.replace_table(
            rows.filter(isnull("skipped")).drop("misfit", "skipped"), "workbook_records"
        ),
        lambda: folder.save_report(skipped, "skipped_sheets"),
        lambda: folder.save_report(type_mismatches, "mistyped_cells"),
    )
    return records


def ingest_folder(
    spark: SparkSession, source: str | DataFrame, output: str
) -> DataFrame:
    """Overwrite the table ``landed_records`` with all CSV, TSV and JSON records, and return the file_ledger report.

    The schema is inferred: every header column and top-level key becomes a typed column. The ledger has one row
    per file, with the rows_loaded and values_loaded found in the stored table, its ragged_records and
    malformed_parts, and an outcome: 'unsupported', 'failed' (only malformed parts), 'empty', 'partial' or 'loaded'.
    """
    files = read_text_files(spark, source)
    folder = OutputFolder(spark, output)
    records = stage(mixed.named_cells(files), "records").frame
    table = folder.replace_table(mixed.as_typed_table(records), "landed_records")

    value_count = sum_columns(count(column(name)) for name in table.columns[1:]).cast(
        "bigint"
    )
    loaded = (
        table.groupBy("_file_id")
        .agg(count("*"), value_count)
        .toDF("file_id", "rows_loaded", "values_loaded")
    )
    errors = records.groupBy("file_id").agg(
        count_if("ragged").alias("ragged_records"),
        count_if("malformed").alias("malformed_parts"),
    )
    count_cols = [*loaded.columns[1:], *errors.columns[1:]]
    outcome = (
        when(~mixed.is_readable(), "unsupported")
        .when(
            col("rows_loaded") == 0,
            when(col("malformed_parts") > 0, "failed").otherwise("empty"),
        )
        .when(col("ragged_records") + col("malformed_parts") > 0, "partial")
        .otherwise("loaded")
    )
    file_stats = (
        files.select("file_id", "file_name")
        .join(loaded, "file_id", "left")
        .join(errors, "file_id", "left")
    )
    ledger = file_stats.fillna(0, count_cols).select(
        "file_id", "file_name", outcome.alias("outcome"), *count_cols
    )
    return folder.save_report(ledger, "file_ledger")


def ingest_with_schema_merge(
    spark: SparkSession, source: str | DataFrame, output: str
) -> DataFrame:
    """Load every column of every CSV and TSV file into the typed table ``combined_records``.

    Returns one row per column: its unified_type, the file_count of headers that contain it, and the
    non_null and null_count of its stored values.
    """
    files = read_text_files(spark, source)
    schema_df = delimited.infer_unified_schema(files)
    combined = OutputFolder(spark, output).replace_table(
        delimited.union_files(files, schema_df), "combined_records"
    )
    non_null = (col("row_count") - col("null_count")).alias("non_null")
    return schema_df.join(null_counts(combined), "column_name").select(
        *schema_df.columns, non_null, "null_count"
    )
