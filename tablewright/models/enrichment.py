"""Enrich a text column with sentiment, entities, category, language and summaries."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    length,
    lit,
    struct,
    substring,
    to_json,
    transform,
    when,
)

from tablewright.functions.columns import column
from tablewright.functions.json_values import (
    coerce_number,
    as_string,
    elements,
    get_json_field,
)
from tablewright.models.router import ModelRouter

# Prompt fragment describing the expected output of each operation.
OPERATIONS = {
    "sentiment": '"sentiment": its "label" (positive, negative, neutral or mixed) and a "score" from -1 to 1',
    "entities": '"entities": a list with the "text" and "type" of each person, brand, product or place named',
    "category": '"category": the main topic in a word or two',
    "language": '"language": the two-letter code of the language it is written in',
    "summary": '"summary": what it says, in one sentence',
}
DEFAULT_OPERATIONS = ("sentiment", "entities", "category", "language")


def enrich_text(
    df: DataFrame,
    name: str,
    models: ModelRouter,
    operations: Sequence[str] = DEFAULT_OPERATIONS,
    batch_size: int = 10,
    max_chars: int | None = None,
    call_column: str | None = None,
) -> DataFrame:
    """Add the :func:`enrichment_fields` columns for a text column, using batched model requests.

    Each text is truncated to ``max_chars`` if set. Null texts are not sent; they get the default values,
    as do texts with no result. If set, ``call_column`` stores the call metadata for each request.
    """
    if name not in df.columns:
        raise ValueError(f"There is no column {name} to enrich")
    if unknown_operations := set(operations) - set(OPERATIONS):
        raise ValueError(
            f"Unknown enrichment {', '.join(sorted(unknown_operations))}; use {', '.join(OPERATIONS)}"
        )
    text = column(name) if max_chars is None else substring(column(name), 1, max_chars)
    item = when(isnotnull(text), to_json(struct(text.alias("text"))))
    instructions = "\n".join(
        [
            "Read the text of each item and report:",
            *[OPERATIONS[operation] for operation in operations],
        ]
    )
    response_df = models.complete_in_batches(
        df, "enrichment", instructions, item, batch_size
    )
    call_metadata = {call_column: col("_call")} if call_column else {}
    enriched_df = response_df.withColumns(
        {**enrichment_fields(col("_answer"), operations), **call_metadata}
    )
    return enriched_df.drop("_answer", "_request_failed", "_call")


def summarize_truncation(df: DataFrame, name: str, max_chars: int) -> DataFrame:
    """Return one row of truncation statistics for a character limit: max_chars, texts, texts_cut and chars_cut."""
    excess_chars = greatest(length(column(name)) - max_chars, lit(0))
    return df.agg(
        lit(max_chars).alias("max_chars"),
        count(column(name)).alias("texts"),
        count_if(excess_chars > 0).alias("texts_cut"),
        coalesce(F.sum(excess_chars), lit(0)).alias("chars_cut"),
    )


def enrichment_fields(
    response: Column, operations: Sequence[str] = DEFAULT_OPERATIONS
) -> dict[str, Column]:
    """Extract typed columns from a response. An invalid field uses its default without affecting the others."""

    def get_label(key: str) -> Column:
        return coalesce(
            as_string(get_json_field(response, key)),
            as_string(get_json_field(response, key, "label")),
            lit(""),
        )

    entity_texts = transform(
        elements(get_json_field(response, "entities")),
        lambda entity: as_string(get_json_field(entity, "text")),
    )
    score = coerce_number(get_json_field(response, "sentiment", "score"))
    columns_by_operation = {
        "sentiment": {
            "sentiment_label": coalesce(
                as_string(get_json_field(response, "sentiment", "label")),
                lit("unknown"),
            ),
            "sentiment_score": coalesce(score, lit(0.0)),
        },
        "entities": {"entities": coalesce(array_compact(entity_texts), array())},
        "category": {"category": get_label("category")},
        "language": {"detected_language": get_label("language")},
        "summary": {"summary": get_label("summary")},
    }
    return {
        name: value
        for operation in operations
        for name, value in columns_by_operation[operation].items()
    }
