"""Extract structured records from images and PDFs with a vision model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    get,
    isnotnull,
    isnull,
    lit,
    struct,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    FractionalType,
    StructField,
    StructType,
)

from tablewright.functions.columns import column, evaluate_once
from tablewright.functions.json_values import (
    coerce_number,
    as_type,
    elements,
    is_object,
    get_json_field,
    parse_json,
    strip_code_fence,
)
from tablewright.functions.media import media_type
from tablewright.functions.text import has_suffix
from tablewright.models.router import ModelRouter


def is_document() -> Column:
    """Check whether ``file_name`` ends in .png, .jpg or .pdf (case-insensitive)."""
    return has_suffix(col("file_name"), "png", "jpg", "pdf")


def extract_documents(
    scans: DataFrame,
    schema: StructType,
    models: ModelRouter,
    prompt: str = "Transcribe this document.",
    call_column: str | None = None,
) -> DataFrame:
    """Extract one record from the binary ``content`` of each row in ``scans``.

    The result has the other columns of ``scans``, ``failed``, the schema's fields, ``error_text`` and
    ``tokens_used``. A missing field uses the ``default`` in its metadata; fields without one are required.
    Invalid JSON, or a null or mistyped field, fails validation and triggers a fallback to the next provider
    that supports images. If no response is valid, the document is marked as failed: its fields are all null
    and ``error_text`` holds the last error. A failed document does not affect the others. If set,
    ``call_column`` stores the call metadata.
    """

    def validate_response(text: Column) -> Column:
        def get_validation_error(parsed: Column) -> Column:
            return when(isnull(parsed), "the reply is not JSON").otherwise(
                _value_error(parsed, schema, "reply")
            )

        return evaluate_once(parse_json(strip_code_fence(text)), get_validation_error)

    system_prompt = f"Reply with one JSON object of the shape {schema.simpleString()}. Omit what the document does not say."
    passthrough_columns = [name for name in scans.columns if name != "content"]
    content = col("content")
    response = col("_reply")
    request_options = {
        "system": system_prompt,
        "attachment": content,
        "media_type": media_type(content),
    }
    return (
        models.complete(
            scans,
            "document_extraction",
            prompt,
            passthrough_columns,
            validate_response,
            **request_options,
        )
        .withColumn("_reply", parse_json(strip_code_fence(col("_content"))))
        .withColumn("error_text", col("_call.error_text"))
        .select(
            *map(column, passthrough_columns),
            isnotnull("error_text").alias("failed"),
            *[
                when(isnotnull(response), _parse_field(response, field)).alias(
                    field.name
                )
                for field in schema
            ],
            "error_text",
            coalesce(
                col("_call.input_tokens") + col("_call.output_tokens"), lit(0)
            ).alias("tokens_used"),
            *([col("_call").alias(call_column)] if call_column else []),
        )
    )


def _value(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        return struct(
            *[_parse_field(value, field).alias(field.name) for field in data_type]
        )
    if isinstance(data_type, ArrayType):
        return transform(
            elements(value), lambda element: _value(element, data_type.elementType)
        )
    if isinstance(data_type, FractionalType):
        return coerce_number(value).try_cast(data_type)
    return as_type(value, data_type)


def _parse_field(record: Column, field: StructField) -> Column:
    default = lit(field.metadata.get("default")).cast(field.dataType.simpleString())
    return coalesce(_value(get_json_field(record, field.name), field.dataType), default)


def _value_error(value: Column, data_type: DataType, path: str) -> Column:
    """Validate a non-missing value against ``data_type``, returning an error message or null if it is valid."""
    if isinstance(data_type, StructType):
        matches_type = is_object(value)
        nested_errors = [_field_error(value, field, path) for field in data_type]
    elif isinstance(data_type, ArrayType):
        element_errors = transform(
            elements(value),
            lambda element: _value_error(element, data_type.elementType, f"{path}[]"),
        )
        matches_type = isnotnull(elements(value))
        nested_errors = [get(array_compact(element_errors), 0)]
    else:
        matches_type = isnotnull(_value(value, data_type))
        nested_errors = []
    return coalesce(
        when(~matches_type, f"{path} is not of type {data_type.typeName()}"),
        *nested_errors,
    )


def _field_error(record: Column, field: StructField, parent_path: str) -> Column:
    value = get_json_field(record, field.name)
    path = f"{parent_path}.{field.name}"
    missing_error = None if "default" in field.metadata else f"{path} is missing"
    return when(isnull(value), missing_error).otherwise(
        _value_error(value, field.dataType, path)
    )
