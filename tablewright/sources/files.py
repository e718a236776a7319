"""Read CSV, TSV, Parquet and JSON files that share a schema, using Spark's built-in readers.

For folders where headers may differ between files, see :mod:`tablewright.sources.delimited`.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    concat,
    concat_ws,
    from_csv,
    isnotnull,
    isnull,
    lit,
    lower,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from tablewright import paths
from tablewright.frames import as_schema, create_small_df
from tablewright.functions.cell_types import (
    cast_cell,
    first_uncastable_field,
    compatible_type_mask,
    infer_type,
)
from tablewright.functions.columns import any_of, column, typed_null, string_columns
from tablewright.functions.names import snake_case_names
from tablewright.functions.text import NULL_TOKENS
from tablewright.operators.cleaning import nullify_tokens
from tablewright.operators.merging import union_relaxed
from tablewright.sources.split_csv import split_records

SEPARATORS = {"csv": ",", "tsv": "\t"}
READABLE_FORMATS = (*SEPARATORS, "parquet", "json", "ndjson")

# RFC 4180 quoting. Spark reads an unquoted empty cell as its nullValue; using a sentinel that never
# occurs in text distinguishes a quoted empty string from null.
CSV_READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "nullValue": chr(0xFFFF) + "null",
}

MALFORMED = "malformed"
_PROBLEM_COLUMN = "_problem"


def read_file(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    file_format: str | None = None,
    null_tokens: Sequence[str] = NULL_TOKENS,
    encoding: str = "UTF-8",
    problem_column: str | None = None,
) -> DataFrame:
    """Read a file, folder or glob, inferring the format from file extensions unless ``file_format`` is set.

    In delimited files, ``null_tokens`` become null, extra cells are dropped and missing cells are null.
    With a schema, headers are matched to fields by their snake_case names, regardless of naming style
    or order; without one, an extra scan infers the types from all values. Large delimited and NDJSON
    files are split across tasks.

    ``problem_column`` is null for valid records, and otherwise 'ragged', 'malformed', or 'mistyped' followed
    by the field name if known. If it is not set, malformed JSON raises an error.
    """
    path = paths.require_exists(spark, path)
    file_format = (
        file_format or paths.get_extension(path) or _infer_folder_format(spark, path)
    )
    if file_format not in READABLE_FORMATS:
        raise ValueError(
            f"Cannot read format {file_format!r}; use one of {', '.join(READABLE_FORMATS)}"
        )
    schema = schema and as_schema(schema)
    if file_format in SEPARATORS:
        strings_df = nullify_tokens(
            _read_delimited_as_strings(spark, path, SEPARATORS[file_format], encoding),
            tokens=null_tokens,
        )
        df = (
            infer_types(strings_df)
            if schema is None
            else _cast_to_schema(strings_df, schema)
        )
    elif file_format == "parquet":
        df = spark.read.load(path, "parquet", schema).withColumn(
            _PROBLEM_COLUMN, typed_null("string")
        )
    else:
        df = _read_json_records(
            spark, path, schema, file_format == "json", strict=not problem_column
        )
    return (
        df.withColumnRenamed(_PROBLEM_COLUMN, problem_column)
        if problem_column
        else df.drop(_PROBLEM_COLUMN)
    )


def read_files(spark: SparkSession, input_paths: Iterable[str], **options) -> DataFrame:
    """Read each path with :func:`read_file` and union the results by column name, widening types as needed."""
    return union_relaxed([read_file(spark, path, **options) for path in input_paths])


def from_records(
    spark: SparkSession, records: Iterable[Mapping], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from in-memory records. Missing keys become null and unknown keys are ignored."""
    schema = as_schema(schema)
    return create_small_df(
        spark,
        ([record.get(name) for name in schema.names] for record in records),
        schema,
    )


def infer_types(df: DataFrame) -> DataFrame:
    """Cast each string column to the narrowest type that fits all of its values."""
    string_cols = string_columns(df)
    if not string_cols:
        return df
    types = df.agg(
        *[infer_type(compatible_type_mask(column(name))) for name in string_cols]
    ).collect()[0]
    return df.withColumns(
        {
            name: column(name).try_cast(type_name)
            for name, type_name in zip(string_cols, types)
        }
    )


def _read_delimited_as_strings(
    spark: SparkSession, path: str, separator: str, encoding: str
) -> DataFrame:
    # Without enforceSchema=False, a file with different headers would be read into the wrong columns.
    options = {
        **CSV_READ_OPTIONS,
        "sep": separator,
        "enforceSchema": "false",
        "columnNameOfCorruptRecord": _PROBLEM_COLUMN,
    }
    header_schema = spark.read.options(**options).csv(path, encoding=encoding).schema
    read_schema = StructType(
        [*header_schema, StructField(_PROBLEM_COLUMN, StringType())]
    )
    if not header_schema.names:
        return create_small_df(spark, [], read_schema)
    if _has_large_file(spark, path) and "\n".encode(encoding) == b"\n":
        cells = from_csv("record", read_schema.toDDL(), {**options, "header": "false"})
        actual_header = lower(
            concat_ws(separator, *[col("cells")[name] for name in header_schema.names])
        )
        expected_names = [
            when(col("cells")[name] != "", name).otherwise("")
            for name in header_schema.names
        ]
        header_check = assert_true(
            actual_header == lower(concat_ws(separator, *expected_names)),
            "A CSV header does not conform",
        )
        parsed_df = split_records(spark, path, separator, encoding).select(
            "is_header", cells.alias("cells")
        )
        df = parsed_df.filter(
            when(col("is_header"), isnotnull(header_check)).otherwise(True)
        ).select("cells.*")
    else:
        df = spark.read.options(**options).csv(path, read_schema, encoding=encoding)
    # Spark disallows scanning only the corrupt-record column, so reference a data column as well.
    raw_record = concat(
        _PROBLEM_COLUMN, coalesce(column(header_schema.names[0]), lit(""))
    )
    return df.withColumn(_PROBLEM_COLUMN, when(isnotnull(raw_record), "ragged"))


def _has_large_file(spark: SparkSession, path: str) -> bool:
    """Return whether any file exceeds four times ``spark.sql.files.maxPartitionBytes``."""
    threshold_bytes = (
        4 * spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    return (
        not spark.read.format("binaryFile")
        .load(path)
        .filter(col("length") > threshold_bytes)
        .select("length")
        .isEmpty()
    )


def _cast_to_schema(strings_df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast string columns to match the schema. Fields with no matching column are null."""
    headers = strings_df.drop(_PROBLEM_COLUMN).columns
    cols_by_name = dict(zip(snake_case_names(headers), map(column, headers)))
    name_pairs = zip(schema.names, snake_case_names(schema.names))
    cells = {
        field: cols_by_name[name] for field, name in name_pairs if name in cols_by_name
    }
    typed_cols = [
        (
            cast_cell(cells[f.name], f.dataType)
            if f.name in cells
            else typed_null(f.dataType)
        )
        for f in schema
    ]
    problem = coalesce(
        _PROBLEM_COLUMN, concat(lit("mistyped "), first_uncastable_field(cells, schema))
    )
    return strings_df.select(*typed_cols, problem).toDF(*schema.names, _PROBLEM_COLUMN)


def _read_json_records(
    spark: SparkSession,
    path: str,
    schema: StructType | None,
    multiline: bool,
    strict: bool,
) -> DataFrame:
    options = {"multiLine": multiline, "columnNameOfCorruptRecord": _PROBLEM_COLUMN}
    # Spark disallows scanning only the corrupt-record column, so use a placeholder field if the files have no keys.
    data_schema = (
        schema
        or spark.read.json(path, **options).drop(_PROBLEM_COLUMN).schema
        or as_schema("_absent string")
    )
    df = spark.read.json(
        path,
        StructType([*data_schema, StructField(_PROBLEM_COLUMN, StringType())]),
        **options,
    )
    has_value = any_of(isnotnull(column(name)) for name in data_schema.names)
    if strict:
        df = df.filter(
            isnull(
                assert_true(
                    isnull(_PROBLEM_COLUMN) | has_value, f"{path} holds malformed JSON"
                )
            )
        )
    problem = when(
        isnotnull(_PROBLEM_COLUMN), when(has_value, "mistyped").otherwise(MALFORMED)
    )
    return df.withColumn(_PROBLEM_COLUMN, problem).drop("_absent")


def _infer_folder_format(spark: SparkSession, folder: str) -> str:
    """Infer the format from the extension shared by all data files in a folder."""

    def all_have_extension(extension: str) -> bool:
        case_insensitive_glob = "".join(
            f"[{letter}{letter.upper()}]" for letter in extension
        )
        return paths.all_entries_match(
            spark, folder, f"{{_*,.*,*.{case_insensitive_glob}}}"
        )

    return next(filter(all_have_extension, READABLE_FORMATS), "mixed or unknown")
