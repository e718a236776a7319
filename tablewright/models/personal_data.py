"""Model-based redaction of PII that has no fixed format, such as names and addresses."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    lower,
    size,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import DataType

from tablewright.functions.columns import any_of, column, string_columns, sum_columns
from tablewright.functions.json_values import as_type, get_json_field
from tablewright.models.router import ModelRouter
from tablewright.operators.phrases import mask_phrases
from tablewright.operators.pii import MASK
from tablewright.scratch import stage

NOT_CHECKED = "not_checked"

_INSTRUCTIONS = (
    "Each item is a table row. List everything in it that identifies a person, such as names and street "
    'addresses, under "entities": objects with the "column", the exact "text" and a "type".'
)
_ENTITIES_SCHEMA = "array<struct<column: string, text: string, type: string>>"


def redact_with_model(
    df: DataFrame,
    models: ModelRouter,
    columns: Iterable[str] | None = None,
    mask: str = MASK,
    findings_column: str = "pii_found",
    batch_size: int = 30,
    withhold_unchecked: bool = False,
    count_column: str | None = None,
) -> DataFrame:
    """Detect PII with a model and mask every occurrence in the column where it was detected.

    Each row's selected string columns are sent in full, unless they are all null. A name detected in
    one row is also masked in rows where the model missed it. ``findings_column`` lists the column_name
    and pii_type of each finding in that row, without the matched text, and ``count_column`` holds the
    row's replacement count.

    A row with no findings list, because its request failed or the response omitted it, gets the pii_type
    ``NOT_CHECKED`` for each column; with ``withhold_unchecked``, its text values are fully masked.
    """
    text_columns = string_columns(df, columns)
    has_text = any_of(isnotnull(column(name)) for name in text_columns)
    item = when(has_text, to_json(struct(*map(column, text_columns))))
    response_df = models.complete_in_batches(
        df, "pii_detection", _INSTRUCTIONS, item, batch_size
    )
    entities = as_type(
        get_json_field(col("_answer"), "entities"), DataType.fromDDL(_ENTITIES_SCHEMA)
    )
    valid_entities = F.filter(
        entities,
        lambda entity: entity["column"].isin(text_columns) & (entity["text"] != ""),
    )
    annotated_df = response_df.withColumn("_entities", valid_entities).withColumn(
        "_unchecked", has_text & isnull("_entities")
    )
    # Materialize once: parsing responses is expensive, and phrase extraction, masking and reporting all reuse it.
    annotated_df = stage(
        annotated_df.drop("_answer", "_request_failed", "_call"), "judged-rows"
    ).frame
    phrases_df = (
        annotated_df.select(inline("_entities")).select("column", "text").distinct()
    )
    staged_phrases = stage(phrases_df, "personal-data", columns=collect_set("column"))

    masked_df, temp_count_columns = annotated_df, []
    for name in sorted(staged_phrases.metrics["columns"]):
        temp_count_columns.append(f"_count_{len(temp_count_columns)}")
        masked_df = mask_phrases(
            masked_df,
            name,
            staged_phrases.frame.filter(col("column") == name).select("text"),
            mask,
            temp_count_columns[-1],
        )

    def build_finding(column_name: Column, pii_type: Column) -> Column:
        return struct(column_name.alias("column_name"), pii_type.alias("pii_type"))

    is_unchecked = col("_unchecked")
    default_type = lit("other")
    findings = transform(
        "_entities",
        lambda entity: build_finding(
            entity["column"], coalesce(lower(entity["type"]), default_type)
        ),
    )
    unchecked_findings = array(
        *[build_finding(lit(name), lit(NOT_CHECKED)) for name in text_columns]
    )
    output_columns = {
        findings_column: when(is_unchecked, unchecked_findings).otherwise(
            coalesce(findings, array())
        )
    }
    if count_column:
        output_columns[count_column] = when(
            is_unchecked & lit(withhold_unchecked), 0
        ).otherwise(sum_columns(map(col, temp_count_columns)))
    for name in text_columns if withhold_unchecked else []:
        output_columns[name] = when(
            is_unchecked & (column(name) != ""), mask
        ).otherwise(column(name))
    return masked_df.withColumns(output_columns).drop(
        "_entities", "_unchecked", *temp_count_columns
    )


def count_pii_findings(findings: Column, pii_type: str) -> Column:
    """Count a row's findings of the given PII type."""
    return size(F.filter(findings, lambda finding: finding["pii_type"] == pii_type))


def summarize_pii_findings(df: DataFrame, findings: Column) -> DataFrame:
    """Count findings across all rows as match_count, grouped by column_name and pii_type."""
    return (
        df.select(inline(findings))
        .groupBy("column_name", "pii_type")
        .agg(count("*").alias("match_count"))
    )
