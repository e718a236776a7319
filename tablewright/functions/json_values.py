"""Field-by-field parsing of untrusted JSON.

``from_json`` coerces numbers to strings and lets a type mismatch in one field affect the others. These
helpers parse to a variant instead and check each value's JSON type. All of them accept and may return
null, and none raises on malformed input. Read these variants only through these helpers, since
their strings use the encoding described in :mod:`tablewright.functions.ascii_json`.
"""

from functools import reduce
from itertools import chain

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat,
    forall,
    from_json,
    get,
    isnotnull,
    lit,
    named_struct,
    regexp_replace,
    schema_of_variant,
    substring_index,
    to_json,
    transform,
    transform_keys,
    transform_values,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    IntegralType,
    MapType,
    NumericType,
    StringType,
    StructType,
)

from tablewright.functions.ascii_json import (
    encoded_key_variants,
    decode_non_ascii,
    to_escaped_json,
    encode_non_ascii,
)
from tablewright.functions.columns import evaluate_once
from tablewright.functions.text import parse_number, trim_whitespace

_END_SENTINEL = "end-of-document-7c1f0e5a"

# Matches the opening fence line, then captures the body up to the last closing fence, or to the end if unclosed.
CODE_FENCE_PATTERN = r"(?s)\A```[^\n]*+\n?+(?:(.*)```.*|(.*))"


def strip_code_fence(reply: Column) -> Column:
    """Trim a model's reply and remove the Markdown code fence around it, if there is one."""
    return regexp_replace(trim_whitespace(reply), CODE_FENCE_PATTERN, "$1$2")


def parse_json(text: Column) -> Column:
    """Parse text into a variant, returning null unless it is exactly one JSON value.

    Spark's parser stops after the first value and ignores what follows. Parsing the text as the first
    of two array elements makes trailing content a parse error.

    Duplicate object keys resolve to the last value. Spark only allows this through a session config,
    which this function enables as a side effect.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    encoded = evaluate_once(text, encode_non_ascii)
    parsed = elements(
        try_parse_json(concat(lit("["), encoded, lit(f',"{_END_SENTINEL}"]')))
    )
    return evaluate_once(
        parsed,
        lambda pair: when(
            _as_encoded_string(get(pair, 1)) == _END_SENTINEL, get(pair, 0)
        ),
    )


def split_json_objects(text: Column) -> Column:
    """Return each element as a JSON string, or null unless the text is exactly one JSON array of objects.

    Avoids building a variant, so the array is not subject to the 128 MiB variant size limit.
    """
    wrapped = concat(lit("["), text, lit(f',[{{"{_END_SENTINEL}":0}}]]'))
    strict_opts = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    parsed = from_json(
        wrapped, f"array<array<struct<`{_END_SENTINEL}`: int>>>", strict_opts
    )

    def is_valid(pair: Column) -> Column:
        return isnotnull(get(get(pair, 1), 0)[_END_SENTINEL]) & forall(
            get(pair, 0), isnotnull
        )

    return when(
        evaluate_once(parsed, is_valid),
        get(from_json(wrapped, "array<array<string>>", strict_opts), 0),
    )


def serialize_json(value: Column) -> Column:
    """Serialize a value from :func:`parse_json` to a JSON string."""
    return to_escaped_json(to_json(value))


def get_json_field(value: Column, *keys: str) -> Column:
    """Return the value at a path of object keys. A missing key gives SQL null; JSON null stays a variant."""
    path = "$" + "".join(f'["{key}"]' for key in keys)
    return reduce(
        coalesce,
        [
            try_variant_get(value, encoded, "variant")
            for encoded in encoded_key_variants(path)
        ],
    )


def elements(value: Column) -> Column:
    """Return the elements of a JSON array, or null for any other type."""
    return try_variant_get(value, "$", "array<variant>")


def as_map(value: Column) -> Column:
    """Return a JSON object as a map, or null for any other type."""
    return transform_keys(
        try_variant_get(value, "$", "map<string,variant>"),
        lambda key, _: decode_non_ascii(key),
    )


def is_object(value: Column) -> Column:
    """Return whether the value is a JSON object; never null."""
    return isnotnull(try_variant_get(value, "$", "struct<>"))


def as_string(value: Column) -> Column:
    """Return a JSON string's original value, or null for any other type."""
    return evaluate_once(_as_encoded_string(value), decode_non_ascii)


def as_integer(value: Column) -> Column:
    """Return a JSON integer that fits in 64 bits, or null for anything else."""
    return _cast_if_type(value, "bigint", "BIGINT")


def as_number(value: Column) -> Column:
    """Return a JSON number as a double, or null for any other type."""
    return _cast_if_type(value, "double", "BIGINT", "DECIMAL", "DOUBLE")


def coerce_number(value: Column) -> Column:
    """Return a JSON number or numeric string as a double, since models often quote numbers."""
    return coalesce(as_number(value), parse_number(_as_encoded_string(value)))


def as_string_array(value: Column) -> Column:
    """Return the string elements of a JSON array, or an empty array for any other type."""
    return coalesce(array_compact(transform(elements(value), as_string)), array())


def as_type(value: Column, data_type: DataType) -> Column:
    """Convert the value to the given type. A type mismatch nulls only the affected field or element."""
    if isinstance(data_type, StringType):
        return as_string(value)
    if isinstance(data_type, IntegralType):
        return as_integer(value).try_cast(data_type)
    if isinstance(data_type, NumericType):
        return _cast_if_type(
            value, data_type.simpleString(), "BIGINT", "DECIMAL", "DOUBLE"
        )
    if isinstance(data_type, BooleanType):
        return _cast_if_type(value, "boolean", "BOOLEAN")
    if isinstance(data_type, ArrayType):
        return transform(
            elements(value), lambda element: as_type(element, data_type.elementType)
        )
    if isinstance(data_type, MapType):
        return transform_values(
            as_map(value), lambda _, entry: as_type(entry, data_type.valueType)
        )
    if isinstance(data_type, StructType):
        fields = [
            (
                lit(field.name),
                as_type(get_json_field(value, field.name), field.dataType),
            )
            for field in data_type
        ]
        return when(is_object(value), named_struct(*chain.from_iterable(fields)))
    return try_variant_get(value, "$", data_type.simpleString())


def typed_fields(value: Column, schema: StructType) -> list[Column]:
    """Extract one named column per schema field from a JSON object, matching keys exactly."""
    return [
        as_type(get_json_field(value, field.name), field.dataType).alias(field.name)
        for field in schema
    ]


def _as_encoded_string(value: Column) -> Column:
    return _cast_if_type(value, "string", "STRING")


def _cast_if_type(value: Column, target_type: str, *allowed_types: str) -> Column:
    source_type = substring_index(schema_of_variant(value), "(", 1)
    return when(
        source_type.isin(*allowed_types), try_variant_get(value, "$", target_type)
    )
