"""Parse CSV and TSV files with per-file headers from a DataFrame of file_id, file_name and content.

Spark's CSV reader applies one header to a whole directory. This module instead splits each file into
records and cells with SQL expressions, in the task that reads it, and maps cells to columns using
that file's own header. Quoting follows RFC 4180.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    arrays_zip,
    col,
    collect_set,
    concat,
    count,
    count_distinct,
    count_if,
    explode_outer,
    get,
    isnotnull,
    length,
    lit,
    map_from_arrays,
    posexplode,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    struct,
    substr,
    transform,
    when,
)

from tablewright.frames import collect_bounded, create_small_df
from tablewright.functions.cell_types import (
    compatible_type_mask,
    infer_type,
    widest_type,
)
from tablewright.functions.columns import column
from tablewright.functions.names import snake_case_header
from tablewright.functions.text import (
    NULL_TOKENS,
    has_suffix,
    strip_bom,
    replace_null_tokens,
)
from tablewright.operators.joins import join_dimension
from tablewright.sources.files import SEPARATORS

# More distinct column names than this indicates that the input includes files without a header row.
MAX_COMBINED_COLUMNS = 10_000


def is_delimited() -> Column:
    """Return whether ``file_name`` ends in .csv or .tsv (case-insensitive)."""
    return has_suffix(col("file_name"), *SEPARATORS)


def parse_headers(files: DataFrame) -> DataFrame:
    """Return one row per header cell: file_id, column_no (0-based), raw_name and snake_case column_name."""
    names = posexplode(arrays_zip("raw_names", "names")).alias("column_no", "name")
    exploded = _with_header(files).select("file_id", names)
    return exploded.select("file_id", "column_no", "name.*").toDF(
        "file_id", "column_no", "raw_name", "column_name"
    )


def read_records(
    files: DataFrame, columns: Sequence[str], null_tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Return one row per record: file_id, the requested columns as untrimmed strings, and ``ragged``.

    Columns missing from a file are null, and unrequested columns are ignored. A ragged record has more or
    fewer cells than its header; it is kept, with extra cells dropped and missing cells set to null.
    """
    positions = transform(
        lit(list(columns)), lambda name: array_position("names", name).cast("int") - 1
    )
    return _select_columns(
        _with_header(files).withColumn("positions", positions), columns, null_tokens
    )


def read_records_by_position(
    files: DataFrame, layouts: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Like :func:`read_records`, but use each file_id's 0-based ``positions`` in ``layouts`` and omit ``ragged``."""
    files_with_positions = join_dimension(
        _with_header(files), layouts.select("file_id", "positions"), ["file_id"]
    )
    return (
        _select_columns(files_with_positions, columns, NULL_TOKENS)
        .toDF("file_id", *columns, "_ragged")
        .drop("_ragged")
    )


def read_cell_maps(files: DataFrame) -> DataFrame:
    """Return one row per record: file_id, ``cells`` (a map of header name to string value) and ``ragged``."""
    cells = transform(
        "names", lambda _, position: replace_null_tokens(get("cells", position))
    )
    is_ragged = (size("cells") != size("names")).alias("ragged")
    records = _explode_records(_with_header(files), "names")
    return records.select(
        "file_id", map_from_arrays("names", cells).alias("cells"), is_ragged
    )


def sample_column_values(files: DataFrame, sample_size: int = 5) -> DataFrame:
    """Return ``columns`` for each file with a header: column_name and ``samples``, its first non-null values."""

    def sample_column(name: Column, position: Column) -> Column:
        values = transform(
            "rows", lambda cells: replace_null_tokens(get(cells, position))
        )
        return struct(
            name.alias("column_name"),
            F.slice(array_compact(values), 1, sample_size).alias("samples"),
        )

    rows = transform(
        F.filter(_extract_raw_records(), lambda _, index: index > 0), _split_cells
    )
    # Explode a single-element array so that the rows are parsed once rather than once per column.
    parsed = (
        _with_header(files)
        .filter(col("header") != "")
        .withColumn("rows", F.explode(array(rows)))
    )
    return parsed.select("file_id", transform("names", sample_column).alias("columns"))


def count_ragged_records(records: DataFrame) -> DataFrame:
    """Count total and ragged records per file."""
    return records.groupBy("file_id").agg(
        count("*").alias("records"), count_if("ragged").alias("ragged_records")
    )


def infer_file_column_types(
    files: DataFrame, null_tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Return column_no, column_name, inferred_type and the non_null count for each column of each file."""
    records = _explode_records(_with_header(files), "names", keep_header_only=True)
    exploded = records.select(
        "file_id", "cells", posexplode_outer("names").alias("column_no", "column_name")
    )
    return (
        exploded.filter(isnotnull("column_no"))
        .withColumn("cell", replace_null_tokens(get("cells", "column_no"), null_tokens))
        .groupBy("file_id", "column_no", "column_name")
        .agg(
            infer_type(compatible_type_mask(col("cell"))).alias("inferred_type"),
            count("cell").alias("non_null"),
        )
    )


def infer_unified_schema(files: DataFrame) -> DataFrame:
    """Infer a schema compatible with all files, as rows of column_name, unified_type and file_count."""
    column_stats = (
        infer_file_column_types(files)
        .groupBy("column_name")
        .agg(
            collect_set(when(col("non_null") > 0, col("inferred_type"))),
            count_distinct("file_id"),
        )
    )
    columns = sorted(
        collect_bounded(column_stats, MAX_COMBINED_COLUMNS, "distinct column names")
    )
    fields = [
        (name, widest_type(types), file_count) for name, types, file_count in columns
    ]
    return create_small_df(
        files.sparkSession,
        fields,
        "column_name string, unified_type string, file_count bigint",
    )


def union_files(files: DataFrame, schema_df: DataFrame) -> DataFrame:
    """Union all files using a schema from :func:`infer_unified_schema`, with ``_file_id`` as the first column."""
    types = {row.column_name: row.unified_type for row in schema_df.collect()}
    # Normalized names never start with an underscore, so _file_id and _ragged cannot collide with a header.
    records = read_records(files, list(types)).toDF("_file_id", *types, "_ragged")
    return records.select(
        "_file_id",
        *[column(name).try_cast(dtype).alias(name) for name, dtype in types.items()],
    )


def _cell_pattern(separator: str) -> str:
    # Possessive quantifiers keep matching linear and avoid stack overflows on long quoted cells.
    return rf'(?:"(?:[^"]++|"")*+")?+(?:[^{separator}\r\n]++|\r(?!\n))*+'


def _record_pattern(separator: str) -> str:
    cell = _cell_pattern(separator)
    return rf"(?!\r?\n|\z){cell}(?:{separator}{cell})*+"


def _switch_on_separator(build_expr: Callable[[str], Column]) -> Column:
    """Select the TSV or CSV expression. Each uses a constant pattern to avoid compiling a regex per row."""
    return when(col("tabbed"), build_expr(SEPARATORS["tsv"])).otherwise(
        build_expr(SEPARATORS["csv"])
    )


def _split_cells(record: Column) -> Column:
    def unquote(cell: Column) -> Column:
        unquoted = replace(substr(cell, lit(2), length(cell) - 2), lit('""'), lit('"'))
        return when(cell.like('"%"'), unquoted).otherwise(cell)

    def split(separator: str) -> Column:
        pattern = lit(f"{separator}({_cell_pattern(separator)})")
        parsed_cells = transform(
            regexp_extract_all(concat(lit(separator), record), pattern), unquote
        )
        return when(record.contains('"'), parsed_cells).otherwise(
            F.split(record, separator)
        )

    return _switch_on_separator(split)


def _with_header(files: DataFrame) -> DataFrame:
    """Filter to delimited files and add raw_names and normalized names, both null if there is no header."""
    first_record = _switch_on_separator(
        lambda separator: regexp_extract("text", _record_pattern(separator), 0)
    )
    return (
        files.filter(is_delimited())
        .select(
            "file_id",
            has_suffix(col("file_name"), "tsv").alias("tabbed"),
            strip_bom(col("content")).alias("text"),
        )
        .withColumn("header", first_record)
        .withColumn("raw_names", when(col("header") != "", _split_cells(col("header"))))
        .withColumn("names", snake_case_header(col("raw_names")))
    )


def _select_columns(
    files_with_positions: DataFrame, columns: Sequence[str], null_tokens: Sequence[str]
) -> DataFrame:
    records = _explode_records(
        files_with_positions, "positions", size("names").alias("width")
    )
    selected_cols = [
        replace_null_tokens(get("cells", get("positions", index)), null_tokens).alias(
            name
        )
        for index, name in enumerate(columns)
    ]
    return records.select(
        "file_id", *selected_cols, (size("cells") != col("width")).alias("ragged")
    )


def _extract_raw_records() -> Column:
    return _switch_on_separator(
        lambda separator: regexp_extract_all("text", lit(_record_pattern(separator)), 0)
    )


def _explode_records(
    files: DataFrame, *extra_cols: str | Column, keep_header_only: bool = False
) -> DataFrame:
    """Explode files into one row of ``cells`` per record, skipping the header."""
    raw_records = files.select(
        "file_id", "tabbed", *extra_cols, _extract_raw_records().alias("records")
    )
    data_records = F.slice("records", 2, size("records"))
    explode = explode_outer if keep_header_only else F.explode
    return raw_records.withColumn("record", explode(data_records)).withColumn(
        "cells", _split_cells(col("record"))
    )
