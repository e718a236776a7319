"""Parse JSON and NDJSON files from a DataFrame of file_id, file_name and content."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    forall,
    isnotnull,
    lit,
    map_filter,
    map_keys,
    nullif,
    octet_length,
    split,
    transform_values,
    when,
)
from pyspark.sql.types import StructType

from tablewright.frames import as_schema
from tablewright.functions.json_values import (
    as_string,
    elements,
    is_object,
    as_map,
    split_json_objects,
    parse_json,
    typed_fields,
    serialize_json,
)
from tablewright.functions.text import has_suffix, strip_bom

# Arrays above this size are split into objects before parsing. The result is the same either way.
_MAX_WHOLE_PARSE_BYTES = 2**20


def is_json() -> Column:
    """Return whether ``file_name`` ends in .json or .ndjson (case-insensitive)."""
    return has_suffix(col("file_name"), "json", "ndjson")


def read_objects(files_df: DataFrame, schema: StructType | str) -> DataFrame:
    """Return one row per object with file_id, file_name, the schema's fields, ``malformed`` and ``malformed_text``.

    A .json file must contain one object or an array of objects; an .ndjson file, one object per line. Any
    other file or line produces one malformed row without affecting the remaining lines. A value of the
    wrong JSON type becomes null and does not mark its record as malformed.
    """
    fields = typed_fields(col("_object"), as_schema(schema))
    return _explode_objects(files_df).select(
        "file_id", "file_name", *fields, "malformed", "malformed_text"
    )


def named_cells(files_df: DataFrame) -> DataFrame:
    """Parse like :func:`read_objects` without a schema, returning file_id, ``cells``, ``quoted`` and ``malformed``.

    ``cells`` maps each top-level key to its value as a string, and ``quoted`` lists the keys that hold JSON strings.
    """
    values = col("_values")

    def stringify_value(_: Column, value: Column) -> Column:
        return coalesce(as_string(value), nullif(serialize_json(value), lit("null")))

    quoted_keys = map_keys(
        map_filter(values, lambda _, value: isnotnull(as_string(value)))
    )
    objects_df = _explode_objects(files_df).withColumn(
        "_values", as_map(col("_object"))
    )
    cells = transform_values(values, stringify_value)
    return objects_df.select(
        "file_id", cells.alias("cells"), quoted_keys.alias("quoted"), "malformed"
    )


def _explode_objects(files_df: DataFrame) -> DataFrame:
    is_ndjson = has_suffix(col("file_name"), "ndjson")
    content = strip_bom(col("content"))
    is_large = octet_length("content") > _MAX_WHOLE_PARSE_BYTES
    json_strings = coalesce(
        when(is_ndjson, split(content, "\n")).when(
            is_large, split_json_objects(content)
        ),
        array(content),
    )
    documents_df = (
        files_df.filter(is_json())
        .select(
            "file_id",
            "file_name",
            is_ndjson.alias("_by_line"),
            explode(json_strings).alias("_text"),
        )
        .filter(col("_text").rlike(r"(?U)\S"))
        .withColumn("_value", parse_json(col("_text")))
        .withColumn(
            "_items",
            coalesce(when(~col("_by_line"), elements(col("_value"))), array("_value")),
        )
        .withColumn("malformed", ~forall("_items", is_object))
        .withColumn("malformed_text", when(col("malformed"), col("_text")))
    )
    objects = when(col("malformed"), array(lit(None).cast("variant"))).otherwise(
        col("_items")
    )
    return documents_df.withColumn("_object", explode(objects))
