"""Table-level model output: column descriptions, quality summaries and transformation recommendations.

Spark profiles the table; the model receives only the resulting summary, which has one row per column.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat,
    format_string,
    get,
    greatest,
    inline,
    isnull,
    lit,
    map_entries,
    nullif,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import DataType

from tablewright.functions.columns import column
from tablewright.functions.json_values import (
    as_string,
    as_type,
    get_json_field,
    parse_json,
    strip_code_fence,
    as_string_array,
)
from tablewright.models.router import ModelRouter
from tablewright.operators.profiling import profile_columns, sample_values

POINTS_PER_ISSUE = 10
PRIORITIES = ("high", "medium", "low")

_DESCRIBE_PROMPT = (
    'The message is the profile of a table. Reply with a JSON object holding "columns", a list with the '
    '"column_name", "semantic_type", a one-sentence "description" and a list of quality "issues" for each '
    'column; a short "summary" of the table; and lists of "relationships" and "recommendations".'
)
_NARRATE_PROMPT = (
    "The message holds the quality scores of a table, from 0 to 100. Reply with a JSON object holding a "
    'short "summary" for a manager and lists of "critical_issues" and "recommendations".'
)
_ADVISE_PROMPT = (
    "The message is the profile of a raw table and what it will be used for. Reply with a JSON object "
    'holding a "summary"; "transforms", the steps to apply in order, each with a "step_name", "description", '
    '"priority" (high, medium or low) and "reason"; a list of "validations"; a "schema" object from column '
    'name to target type; and a list of "warnings".'
)

_COLUMN_NOTES_SCHEMA = "array<struct<column_name: string, semantic_type: string, description: string, issues: array<string>>>"
_TRANSFORMS_SCHEMA = "array<struct<step_name: string, description: string, priority: string, reason: string>>"
_TARGET_SCHEMA = "array<struct<column_name: string, data_type: string>>"


@dataclass(frozen=True)
class DescribedProfile:
    """An annotated profile.

    ``columns`` has one row per column; ``dataset`` is a single row with summary, relationships and recommendations.
    """

    columns: DataFrame
    dataset: DataFrame


def summarize_columns(
    df: DataFrame, sample_key: str | None = None, sample_count: int = 5
) -> DataFrame:
    """Build the column profile to send to a model.

    Setting ``sample_key`` adds ``samples``, which means real data values leave the cluster.
    """
    profile = profile_columns(df)
    if sample_key is None:
        return profile
    sorted_samples = sort_array(collect_list(struct("sample_no", "sample_value")))[
        "sample_value"
    ]
    samples = (
        sample_values(df, sample_key, sample_count)
        .groupBy("column_name")
        .agg(sorted_samples.alias("samples"))
    )
    return profile.join(samples, "column_name", "left")


def describe_profile(
    profile: DataFrame, dataset: str, models: ModelRouter
) -> DescribedProfile:
    """Add semantic_type, description and issues to a column profile.

    Each issue lowers the column's quality_score by ten points. Without a valid response, descriptions
    are empty and scores are unchanged.
    """
    response_df = _query_model(
        models, "profiling", _DESCRIBE_PROMPT, profile, dataset=dataset
    )
    response = col("answer")
    notes = as_type(
        get_json_field(response, "columns"), DataType.fromDDL(_COLUMN_NOTES_SCHEMA)
    )
    matching_note = get(
        F.filter("_notes", lambda note: note["column_name"] == col("column_name")), 0
    )
    issues = coalesce(array_compact("_note.issues"), array())
    columns_df = (
        response_df.select(notes.alias("_notes"), "rows")
        .select("_notes", inline("rows"))
        .withColumn("_note", matching_note)
        .withColumns(
            {
                "quality_score": greatest(
                    col("quality_score") - size(issues) * POINTS_PER_ISSUE, lit(0)
                ),
                "semantic_type": _null_to_empty(col("_note.semantic_type")),
                "description": _null_to_empty(col("_note.description")),
                "issues": issues,
            }
        )
        .drop("_notes", "_note")
    )
    overview_df = response_df.select(
        _null_to_empty(as_string(get_json_field(response, "summary"))).alias("summary"),
        *_string_array_fields(response, "relationships", "recommendations"),
    )
    return DescribedProfile(columns_df, overview_df)


def narrate_quality(scores: DataFrame, dataset: str, models: ModelRouter) -> DataFrame:
    """Add summary, critical_issues and recommendations to each row of quality scores.

    Without a valid response, the summary falls back to the overall score.
    """
    prompt = to_json(
        struct(lit(dataset).alias("dataset"), *map(column, scores.columns))
    )
    response = parse_json(strip_code_fence(col("_content")))
    default_summary = format_string("Quality score: %d/100", "overall")
    return (
        models.complete(scores, "quality_scoring", prompt, system=_NARRATE_PROMPT)
        .withColumn("_answer", response)
        .select(
            *map(column, scores.columns),
            coalesce(
                nullif(as_string(get_json_field(col("_answer"), "summary")), lit("")),
                default_summary,
            ).alias("summary"),
            *_string_array_fields(col("_answer"), "critical_issues", "recommendations"),
        )
    )


def advise_with_model(
    summary: DataFrame, dataset: str, models: ModelRouter, use_case: str = ""
) -> DataFrame:
    """Return one row of recommendations for the output of :func:`summarize_columns`.

    The row has dataset, summary, transforms, validations, target_schema and warnings. Without a valid
    response, the arrays are empty except for a warning that describes the failure.
    """
    response_df = _query_model(
        models, "advice", _ADVISE_PROMPT, summary, dataset=dataset, use_case=use_case
    )
    response = col("answer")

    def with_valid_priority(step: Column) -> Column:
        priority = when(step["priority"].isin(*PRIORITIES), step["priority"]).otherwise(
            "medium"
        )
        return step.withField("priority", priority)

    proposed_steps = as_type(
        get_json_field(response, "transforms"), DataType.fromDDL(_TRANSFORMS_SCHEMA)
    )
    steps = F.filter(proposed_steps, lambda step: step["step_name"] != "")
    target_types = as_type(
        get_json_field(response, "schema"), DataType.fromDDL("map<string,string>")
    )
    error_message = concat(
        lit("No advice: "), coalesce("_call.error_text", lit("the reply is not JSON"))
    )
    return response_df.select(
        lit(dataset).alias("dataset"),
        _null_to_empty(as_string(get_json_field(response, "summary"))).alias("summary"),
        coalesce(transform(steps, with_valid_priority), array()).alias("transforms"),
        *_string_array_fields(response, "validations"),
        coalesce(map_entries(target_types), array())
        .cast(_TARGET_SCHEMA)
        .alias("target_schema"),
        when(isnull(response), array(error_message))
        .otherwise(as_string_array(get_json_field(response, "warnings")))
        .alias("warnings"),
    )


def _query_model(
    models: ModelRouter,
    task: str,
    instructions: str,
    summary: DataFrame,
    **context: str
) -> DataFrame:
    """Send a per-column summary in one request and return its ``rows`` with the parsed ``answer``."""
    aggregated_df = summary.agg(sort_array(collect_list(struct("*"))).alias("rows"))
    context_columns = [lit(value).alias(name) for name, value in context.items()]
    prompt = to_json(struct(*context_columns, col("rows").alias("columns")))
    response_df = models.complete(aggregated_df, task, prompt, system=instructions)
    return response_df.withColumn(
        "answer", parse_json(strip_code_fence(col("_content")))
    )


def _string_array_fields(response: Column, *keys: str) -> list[Column]:
    return [as_string_array(get_json_field(response, key)).alias(key) for key in keys]


def _null_to_empty(text: Column) -> Column:
    return coalesce(text, lit(""))
