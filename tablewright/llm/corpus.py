"""Helpers for avoiding name collisions between caller and operator columns, and for joining results to documents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tablewright.functions.columns import column

DOCUMENT_KEY = ("doc_id", "variant")


def isolate_inputs(df: DataFrame, **input_types: str) -> DataFrame:
    """Cast an operator's input columns to the given types and give all other columns temporary passthrough names."""
    passthrough = [
        column(name).alias(_passthrough_name(i))
        for i, name in enumerate(df.columns)
        if name not in input_types
    ]
    return df.select(
        *[col(name).cast(data_type) for name, data_type in input_types.items()],
        *passthrough,
    )


def restore_columns(
    result_df: DataFrame, original_df: DataFrame, *added_columns: str
) -> DataFrame:
    """Restore the original column names and order after ``isolate_inputs``, then append ``added_columns``."""
    replaced_names = {name.lower() for name in added_columns}
    original_columns = [
        col(
            _passthrough_name(i) if _passthrough_name(i) in result_df.columns else name
        ).alias(name)
        for i, name in enumerate(original_df.columns)
        if name.lower() not in replaced_names
    ]
    return result_df.select(*original_columns, *added_columns)


def add_document_key(docs: DataFrame) -> DataFrame:
    """Isolate the input columns and add ``variant``, a hash that distinguishes different texts with the same id.

    ``DOCUMENT_KEY`` defines document order, and rows with the same key are treated as one document.
    """
    return isolate_inputs(docs, doc_id="bigint", text="string").withColumn(
        "variant", F.hash("text")
    )


def join_on_document_key(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join documents to results on ``DOCUMENT_KEY``.

    Null-safe equality adds no null filter on the document side, so all such joins in a plan reuse one shuffle of it.
    """
    aliases = {key: f"_result_{key}" for key in DOCUMENT_KEY}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return docs.join(results.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def _passthrough_name(index: int) -> str:
    return f"_other_{index}"
