"""Parse the raw, often malformed replies in a model call log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    coalesce,
    col,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    posexplode,
    struct,
    when,
)

from tablewright.functions.json_values import (
    as_string,
    elements,
    is_object,
    get_json_field,
    parse_json,
    strip_code_fence,
)
from tablewright.models.enrichment import enrichment_fields
from tablewright.operators.dedup import keep_last

_RECENCY_COLUMNS = ("called_at", "call_id", "item_no")


def parse_enrichment_results(calls: DataFrame) -> DataFrame:
    """Return one row per review sent in an enrichment call, with its parsed result.

    Columns: call_id, called_at, item_no (1-based), review_id, answered and the enrichment fields. Results are
    matched to reviews by position. If a reply is too short or unparseable, unmatched reviews get the defaults.
    """
    pairs = F.slice(arrays_zip("review_ids", "results"), 1, array_size("review_ids"))
    items = (
        _enrichment_calls(calls)
        .withColumn("results", coalesce("results", array()))
        .select("call_id", "called_at", posexplode(pairs).alias("position", "item"))
    )
    result = col("item.results")
    return items.select(
        "call_id",
        "called_at",
        (col("position") + 1).alias("item_no"),
        col("item.review_ids").alias("review_id"),
        is_object(result).alias("answered"),
        *[value.alias(name) for name, value in enrichment_fields(result).items()],
    )


def find_malformed_replies(calls: DataFrame) -> DataFrame:
    """Return enrichment calls flagged as 'unreadable' or 'wrong_length', with their review and result counts."""
    lengths = struct(
        array_size("review_ids").alias("reviews_sent"),
        array_size("results").alias("results"),
    )
    lengths_df = _enrichment_calls(calls).select("call_id", inline(array(lengths)))
    wrong_length = col("results") != coalesce("reviews_sent", lit(0))
    problem = when(isnull("results"), "unreadable").when(wrong_length, "wrong_length")
    return lengths_df.withColumn("problem", problem).filter(isnotnull("problem"))


def get_latest_answers(calls: DataFrame, field: str, default: str) -> DataFrame:
    """Return the latest non-default value of an enrichment field for each review_id, with its call_id."""
    non_default_df = parse_enrichment_results(calls).filter(
        isnotnull("review_id") & (col(field) != default)
    )
    latest_df = keep_last(
        non_default_df.select("review_id", *_RECENCY_COLUMNS, field),
        ["review_id"],
        _RECENCY_COLUMNS,
    )
    return latest_df.select("review_id", field, "call_id")


def get_detected_pii(calls: DataFrame, column_name: str) -> DataFrame:
    """Return the texts that pii_detection calls flagged in a column, skipping replies that are not JSON arrays."""
    replies = calls.filter(col("task") == "pii_detection").select("reply").distinct()
    findings = replies.select(explode(elements(_parse_reply())).alias("finding"))
    column_findings = findings.filter(
        as_string(get_json_field(col("finding"), "column")) == column_name
    )
    return column_findings.select(
        as_string(get_json_field(col("finding"), "text")).alias("text")
    )


def _parse_reply() -> Column:
    return parse_json(strip_code_fence(col("reply")))


def _enrichment_calls(calls: DataFrame) -> DataFrame:
    """Return deduplicated enrichment calls with their ``results``, which are null if the reply is unparseable."""
    reply = col("reply")
    return (
        calls.filter(col("task") == "enrichment")
        .select("call_id", "called_at", "review_ids", "reply")
        .distinct()
        .withColumn("reply", _parse_reply())
        .withColumn(
            "results",
            coalesce(elements(reply), elements(get_json_field(reply, "results"))),
        )
    )
