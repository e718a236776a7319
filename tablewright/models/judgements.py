"""Model-based semantic row validation and anomaly explanation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    coalesce,
    col,
    count_if,
    explode,
    isnull,
    lit,
    stack,
    struct,
    when,
)

from tablewright.functions.columns import column, to_json_string
from tablewright.functions.json_values import (
    coerce_number,
    as_string,
    get_json_field,
    as_string_array,
)
from tablewright.models.router import ModelRouter
from tablewright.operators.anomalies import ANOMALY_TYPES, SEVERITIES
from tablewright.operators.dedup import distinct_rows

_VALIDATION_PROMPT = (
    "Each item is a table row. Judge whether its values are possible and fit together. Give short "
    'snake_case names of what is certainly wrong under "errors" and of what is merely odd under "warnings".'
)
_EXPLANATION_PROMPT = (
    "Each item is a value that a statistical rule flagged, with the row it comes from. Give its "
    f'"type" ({", ".join(ANOMALY_TYPES)}), its "severity" ({", ".join(SEVERITIES)}), an "explanation" for an '
    'analyst, the "action" to take in one word, and your "confidence" from 0 to 1 that it is really wrong.'
)


def validate_semantically(
    df: DataFrame,
    keys: Sequence[str],
    models: ModelRouter,
    context: str = "",
    batch_size: int = 20,
) -> DataFrame:
    """Validate each distinct row with a model, returning the keys, ``finding`` and ``severity`` (error or warning).

    ``context`` describes the table to the model. Rows in a failed request get the warning
    'not_checked', so an outage is visible without marking the data as invalid.
    """
    item = to_json_string(struct(*map(column, df.columns)))
    instructions = (
        f"{_VALIDATION_PROMPT}\nAbout the table: {context or 'nothing is known.'}"
    )
    response_df = models.complete_in_batches(
        distinct_rows(df), "semantic_validation", instructions, item, batch_size
    )
    errors, warnings = (
        array_distinct(as_string_array(get_json_field(col("_answer"), key)))
        for key in ("errors", "warnings")
    )
    unchecked_warning = when(col("_request_failed"), array(lit("not_checked")))
    warnings = unchecked_warning.otherwise(array_except(warnings, errors))
    findings_by_severity = stack(
        lit(2), lit("error"), errors, lit("warning"), warnings
    ).alias("severity", "findings")
    return response_df.select(*keys, findings_by_severity).select(
        *keys, explode("findings").alias("finding"), "severity"
    )


def summarize_semantic_validation(findings: DataFrame) -> DataFrame:
    """Return one row with is_valid (true if there are no errors) and the error and warning counts."""
    error_count = count_if(col("severity") == "error")
    warning_count = count_if(col("severity") == "warning")
    return findings.agg(
        (error_count == 0).alias("is_valid"),
        error_count.alias("errors"),
        warning_count.alias("warnings"),
    )


def explain_findings(
    findings: DataFrame, models: ModelRouter, batch_size: int = 30
) -> DataFrame:
    """Explain and reclassify anomaly findings with a model, and add ``recommended_action``.

    All columns are sent to the model, so include the source row's columns in ``findings``. If a response
    field is missing or invalid, the finding keeps its original value.
    """
    item = to_json_string(struct(*map(column, findings.columns)))
    response_df = models.complete_in_batches(
        findings, "anomaly_explanation", _EXPLANATION_PROMPT, item, batch_size
    )
    response = col("_answer")

    def get_valid_field(key: str, allowed_values: Sequence[str] = ()) -> Column:
        text = as_string(get_json_field(response, key))
        return when(text.isin(*allowed_values) if allowed_values else text != "", text)

    confidence = coerce_number(get_json_field(response, "confidence"))
    action = coalesce(get_valid_field("action"), lit("investigate"))
    return response_df.withColumns(
        {
            "anomaly_type": coalesce(
                get_valid_field("type", ANOMALY_TYPES), "anomaly_type"
            ),
            "severity": coalesce(get_valid_field("severity", SEVERITIES), "severity"),
            "confidence": coalesce(
                when(confidence.between(0, 1), confidence), "confidence"
            ),
            "explanation": coalesce(get_valid_field("explanation"), "explanation"),
            "recommended_action": when(isnull(response), "").otherwise(action),
        }
    ).drop("_answer", "_request_failed", "_call")
