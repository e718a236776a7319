"""Parse .xlsx workbooks from a DataFrame of scan_id, file_name and binary content.

Spark has no workbook reader, so each task unzips its own files and emits their cells as strings.
Null token replacement and casting then run as SQL expressions, as they do for delimited files.
"""

from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import get
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewright.frames import as_schema
from tablewright.functions.cell_types import cast_cell, first_uncastable_field
from tablewright.functions.names import snake_case_names
from tablewright.functions.text import replace_null_tokens
from tablewright.sources.sheets import WORKBOOK_READ_ERRORS, Workbook

_SHEET_ROW_SCHEMA = "scan_id bigint, file_name string, sheet_name string, cells array<string>, skipped string"
_ROWS_PER_BATCH = 10_000


def read_workbooks(scans_df: DataFrame, schema: StructType | str) -> DataFrame:
    """Read every sheet's records as scan_id, file_name, sheet_name, the schema's fields, ``misfit`` and ``skipped``.

    Records are read from below the header, which is the first row to match at least half of the schema's fields
    by snake_case name. ``misfit`` names the first field whose value failed to cast and became null.

    Any input without records produces one row with the reason in ``skipped``: a sheet with no matching header or
    no data rows, a non-.xlsx file, or a corrupt file. A partially corrupt file contributes no records at all.
    """
    schema = as_schema(schema)
    arrow_schema = to_arrow_schema(as_schema(_SHEET_ROW_SCHEMA))
    field_names = snake_case_names(schema.names)

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (file for batch in batches for file in batch.to_pylist())
        rows = (
            file | row
            for file in files
            for row in _parse_workbook(file["file_name"], file["content"], field_names)
        )
        while chunk := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, arrow_schema)

    cells = {
        field.name: replace_null_tokens(get("cells", position))
        for position, field in enumerate(schema)
    }
    typed_cols = [
        cast_cell(cells[field.name], field.dataType).alias(field.name)
        for field in schema
    ]
    rows_df = scans_df.select("scan_id", "file_name", "content").mapInArrow(
        parse_partition, _SHEET_ROW_SCHEMA
    )
    uncastable_field = first_uncastable_field(cells, schema).alias("misfit")
    return rows_df.select(
        "scan_id", "file_name", "sheet_name", *typed_cols, uncastable_field, "skipped"
    )


def _parse_workbook(
    file_name: str, content: bytes, field_names: list[str]
) -> list[dict]:
    if not file_name.lower().endswith(".xlsx"):
        return [{"skipped": "unsupported file type"}]
    try:
        sheets = Workbook(content).sheets()
        return [
            {"sheet_name": name, **row}
            for name, rows in sheets
            for row in _parse_sheet(rows, field_names)
        ]
    except WORKBOOK_READ_ERRORS as error:
        return [{"skipped": f"damaged file: {type(error).__name__}: {error}"}]


def _parse_sheet(rows: Iterator[dict[int, str]], field_names: list[str]) -> list[dict]:
    for header in rows:
        positions_by_name = dict(zip(snake_case_names(header.values()), header))
        if 2 * len(positions_by_name.keys() & field_names) >= len(field_names):
            positions = [positions_by_name.get(name) for name in field_names]
            records = [{"cells": list(map(row.get, positions))} for row in rows]
            return records or [{"skipped": "no rows below the header"}]
    return [{"skipped": "no matching header"}]
