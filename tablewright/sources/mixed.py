"""Read CSV, TSV and JSON files without a declared schema into one DataFrame with the union of their columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_contains, col, explode

from tablewright.frames import collect_bounded
from tablewright.functions.cell_types import compatible_type_mask, infer_type
from tablewright.functions.names import snake_case_names
from tablewright.sources import delimited, json_files


def is_readable() -> Column:
    """Return whether ``file_name`` has the extension of a delimited or JSON format."""
    return delimited.is_delimited() | json_files.is_json()


def named_cells(files_df: DataFrame) -> DataFrame:
    """Return one row per record with file_id, ``cells`` (column name to string value), ``ragged`` and ``malformed``.

    ``quoted`` lists the cells that the source format explicitly types as strings. Malformed records have no cells.
    """
    records_df = delimited.read_cell_maps(files_df).unionByName(
        json_files.named_cells(files_df), allowMissingColumns=True
    )
    return records_df.fillna(False, ["ragged", "malformed"])


def as_typed_table(records_df: DataFrame) -> DataFrame:
    """Expand materialized :func:`named_cells` output into ``_file_id`` and one typed column per cell name.

    Each column gets the narrowest type that fits all of its values, so casting loses no data. Names are
    normalized to unique snake_case names, and malformed records are dropped.
    """
    valid_df = records_df.filter(~col("malformed"))
    cells_df = valid_df.select("quoted", explode("cells").alias("name", "cell"))
    type_mask = compatible_type_mask(
        col("cell"), is_text=array_contains("quoted", col("name"))
    )
    types_df = cells_df.groupBy("name").agg(infer_type(type_mask))
    # Lowercase sorts last, so reverse the order to let names already in snake_case win any collision.
    types = dict(
        sorted(
            collect_bounded(
                types_df, delimited.MAX_COMBINED_COLUMNS, "distinct column names"
            ),
            reverse=True,
        )
    )
    typed_cols = dict(
        zip(
            snake_case_names(types),
            (col("cells")[name].try_cast(dtype) for name, dtype in types.items()),
        )
    )
    return valid_df.select(
        col("file_id").alias("_file_id"),
        *[typed_cols[name].alias(name) for name in sorted(typed_cols)]
    )
