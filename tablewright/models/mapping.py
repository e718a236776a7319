"""Model-based schema mapping: match source to target columns semantically, using names and sample values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_sort,
    coalesce,
    col,
    collect_list,
    exists,
    explode,
    get,
    isnull,
    lit,
    signum,
    sort_array,
    struct,
    to_json,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import DataType

from tablewright.functions.columns import evaluate_once
from tablewright.functions.json_values import (
    as_type,
    get_json_field,
    parse_json,
    strip_code_fence,
)
from tablewright.models.router import ModelRouter

_INSTRUCTIONS = (
    'The message describes the "source" columns of a table and the "target" columns to load it into. Reply with a '
    'JSON object holding "mappings", a list that pairs each "source_column" with the "target_column" of the same '
    'meaning, with your "confidence" from 0 to 1 and a "transform_hint" if the values need converting. Omit columns '
    "without a partner."
)
_MAPPINGS_SCHEMA = "array<struct<source_column: string, target_column: string, confidence: double, transform_hint: string>>"


def propose_mappings(
    tables: DataFrame, models: ModelRouter, context: str = ""
) -> DataFrame:
    """Send one request per row and add ``proposals``, with ``error_text`` set if there is no valid response.

    Each row has ``source`` and ``target`` arrays with one struct per column, holding its ``column_name`` and any
    other metadata to send to the model. A response with a confidence outside [0, 1] is rejected, and proposals that
    reference an unknown column are dropped.
    """

    def parse_mappings(response: Column) -> Column:
        return as_type(
            get_json_field(parse_json(strip_code_fence(response)), "mappings"),
            DataType.fromDDL(_MAPPINGS_SCHEMA),
        )

    def get_validation_error(mappings: Column) -> Column:
        has_invalid_confidence = exists(
            mappings, lambda mapping: ~mapping["confidence"].between(0, 1)
        )
        return when(isnull(mappings), "the reply has no mappings").when(
            has_invalid_confidence, "a confidence is not from 0 to 1"
        )

    def validate_response(response: Column) -> Column:
        return evaluate_once(parse_mappings(response), get_validation_error)

    def has_known_columns(mapping: Column) -> Column:
        in_source = array_contains("source.column_name", mapping["source_column"])
        return in_source & array_contains(
            "target.column_name", mapping["target_column"]
        )

    prompt = to_json(struct(lit(context).alias("context"), "source", "target"))
    response_df = models.complete(
        tables, "schema_mapping", prompt, check=validate_response, system=_INSTRUCTIONS
    )
    proposals = coalesce(
        F.filter(parse_mappings(col("_content")), has_known_columns), array()
    )
    return response_df.select(
        "*", proposals.alias("proposals"), "_call.error_text"
    ).drop("_content", "_call")


def select_one_to_one_mappings(proposals: Column) -> Column:
    """Greedily select proposals in order, skipping any whose source or target is already mapped."""

    def append_if_unmapped(acc: Column, mapping: Column) -> Column:
        source_mapped, target_mapped = (
            array_contains(acc[field], mapping[field])
            for field in ("source_column", "target_column")
        )
        return when(source_mapped | target_mapped, acc).otherwise(
            array_append(acc, mapping)
        )

    return aggregate(proposals, array().cast(_MAPPINGS_SCHEMA), append_if_unmapped)


def columns_from_names(names: Sequence[str]) -> Column:
    """Build a ``source`` or ``target`` array for :func:`propose_mappings` from column names alone."""
    return transform(
        lit(list(names)).cast("array<string>"),
        lambda name: struct(name.alias("column_name")),
    )


def map_columns_with_model(
    source: DataFrame,
    target: DataFrame | Sequence[str],
    models: ModelRouter,
    context: str = "",
) -> DataFrame:
    """Map the columns of a ``summarize_columns`` profile to those of another profile or to a list of names.

    Returns one row per source_column with target_column, confidence and transform_hint, which are null for unmatched
    columns. Each target is used at most once, and higher-confidence proposals take precedence.
    """

    def collect_profiles(side: str) -> Column:
        return sort_array(
            collect_list(when(col("side") == side, struct(*profiles_df.columns[1:])))
        )

    profiles_df = source.select(lit("source").alias("side"), "*")
    if isinstance(target, DataFrame):
        profiles_df = profiles_df.unionByName(
            target.withColumn("side", lit("target")), allowMissingColumns=True
        )
    targets = (
        collect_profiles("target")
        if isinstance(target, DataFrame)
        else columns_from_names(target)
    )
    proposals_df = propose_mappings(
        profiles_df.agg(collect_profiles("source"), targets).toDF("source", "target"),
        models,
        context,
    )

    def compare_confidence_desc(left: Column, right: Column) -> Column:
        return signum(
            zeroifnull(right["confidence"]) - zeroifnull(left["confidence"])
        ).cast("int")

    selected_mappings = select_one_to_one_mappings(
        array_sort("proposals", compare_confidence_desc)
    ).alias("chosen")
    column_mapping = get(
        F.filter(
            "chosen", lambda mapping: mapping["source_column"] == col("source_column")
        ),
        0,
    )
    return (
        proposals_df.select(
            selected_mappings, explode("source.column_name").alias("source_column")
        )
        .select("source_column", column_mapping.alias("own"))
        .select(
            "source_column", "own.target_column", "own.confidence", "own.transform_hint"
        )
    )
