"""Regex-based detection, counting and masking of personally identifiable information (PII)."""

from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    lit,
    posexplode,
    regexp_extract_all,
    size,
    split,
    stack,
    struct,
    when,
)

from tablewright.functions.columns import (
    any_of,
    column,
    evaluate_once,
    string_columns,
    sum_columns,
)

MASK = "***"

# Regex for each PII type, in masking order.
PATTERNS = {
    "email": r"\b[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Z|a-z]{2,}\b",
    "phone": r"\b(?:\+?\d{1,3}[-.\s]?)?\(?\d{3}\)?[-.\s]?\d{3}[-.\s]?\d{4}\b",
    "ssn": r"\b\d{3}-\d{2}-\d{4}\b",
    "credit_card": r"\b(?:\d{4}[-\s]?){3}\d{4}\b",
    "ip_address": r"\b\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}\b",
}

# Prefilters: every non-email PII match also matches both of these. They are much cheaper than four
# searches with Unicode word boundaries, and prose and identifiers rarely match both.
_DIGIT_GROUPS = r"(?U)\d(?:\d\d[-.\s]?\d{4}|\d-\d{4}|\.\d{1,3}\.\d)"
_LEADING_DIGIT = r"(?U)\d(?<![A-Za-z0-9][0-9])"


def matches(text: Column, pii_type: str) -> Column:
    """Extract all matches of one PII type from a string, left to right."""
    return regexp_extract_all(text, lit(_get_pattern(pii_type)), 0)


def contains_pii(text: Column) -> Column:
    """Return whether a string matches any PII pattern. The result is never null."""
    return any_of(
        [_may_contain_pii(text) & text.rlike("|".join(map(_get_pattern, PATTERNS)))]
    )


def find_entities(
    df: DataFrame, keys: Sequence[str] = (), columns: Iterable[str] | None = None
) -> DataFrame:
    """Return one row per PII match with the keys, column_name, pii_type, match_no (1-based) and matched_text.

    Each pattern runs independently on the original text, so matches of different types may overlap.
    """
    map_args = [
        arg for name in string_columns(df, columns) for arg in (lit(name), column(name))
    ]
    unpivoted_df = df.select(
        *keys,
        explode(create_map(*map_args).cast("map<string,string>")).alias(
            "column_name", "_text"
        ),
    )
    stack_args = [
        arg
        for pii_type in PATTERNS
        for arg in (lit(pii_type), matches(col("_text"), pii_type))
    ]
    return (
        unpivoted_df.filter(_may_contain_pii(col("_text")))
        .select(
            *keys,
            "column_name",
            stack(lit(len(PATTERNS)), *stack_args).alias("pii_type", "_matches"),
        )
        .select(
            *keys,
            "column_name",
            "pii_type",
            posexplode("_matches").alias("match_no", "matched_text"),
        )
        .withColumn("match_no", col("match_no") + 1)
    )


def detect_pii_types(df: DataFrame, columns: Iterable[str] | None = None) -> Column:
    """Return an array with the column_name and pii_type of each match in a row. Safe to retain after masking."""

    def detect_in_column(name: str) -> Column:
        tags_by_type = {
            pii_type: array_repeat(
                struct(lit(name).alias("column_name"), lit(pii_type).alias("pii_type")),
                size(matches(column(name), pii_type)),
            )
            for pii_type in PATTERNS
        }
        email_tags = when(
            column(name).contains("@"), tags_by_type.pop("email")
        ).otherwise(array())
        numeric_tags = when(
            _has_long_number(column(name)), concat(*tags_by_type.values())
        ).otherwise(array())
        return concat(email_tags, numeric_tags)

    return concat(*map(detect_in_column, string_columns(df, columns)))


def summarize_entities(entities_df: DataFrame) -> DataFrame:
    """Return match_count, rows_affected and distinct_values per column and PII type, omitting the matched text."""
    return entities_df.groupBy("column_name", "pii_type").agg(
        count("*").alias("match_count"),
        count_if(col("match_no") == 1).alias("rows_affected"),
        count_distinct("matched_text").alias("distinct_values"),
    )


def redact(
    df: DataFrame,
    columns: Iterable[str] | None = None,
    mask: str = MASK,
    count_column: str | None = None,
) -> DataFrame:
    """Mask all PII matches in string columns, applying each pattern to the output of the previous one.

    Nulls are preserved. ``count_column`` receives the replacement count per row. Supports streaming DataFrames.
    """
    temp_columns = {
        name: f"_masked_{index}"
        for index, name in enumerate(string_columns(df, columns))
    }
    updates = {
        name: coalesce(f"{temp_column}.text", column(name))
        for name, temp_column in temp_columns.items()
    }
    if count_column:
        counts = [
            coalesce(f"{temp_column}.replacements", lit(0))
            for temp_column in temp_columns.values()
        ]
        updates[count_column] = sum_columns(counts)
    masked_df = df.withColumns(
        {
            temp_column: _mask_matches(column(name), mask)
            for name, temp_column in temp_columns.items()
        }
    )
    return masked_df.withColumns(updates).drop(*temp_columns.values())


def _mask_matches(text: Column, mask: str) -> Column:
    """Return a struct with the masked text and replacement count, or null if the prefilter rules out a match."""

    def mask_pii_type(pii_type: str, state: Column) -> Column:
        may_match = (
            state["text"].contains("@") if pii_type == "email" else state["has_number"]
        )

        def join_with_mask(segments: Column) -> Column:
            replacements = state["replacements"] + size(segments) - 1
            return build_state(
                array_join(segments, mask), replacements, state["has_number"]
            )

        # Splitting on the pattern gives both the masked text and the match count in one regex pass.
        return when(
            may_match,
            evaluate_once(split(state["text"], _get_pattern(pii_type)), join_with_mask),
        ).otherwise(state)

    def build_state(*values: Column) -> Column:
        return struct(*values).cast(
            "struct<text: string, replacements: int, has_number: boolean>"
        )

    result = build_state(text, lit(0), _has_long_number(text))
    for pii_type in PATTERNS:
        result = evaluate_once(result, partial(mask_pii_type, pii_type))
    return when(_may_contain_pii(text), result)


def _get_pattern(pii_type: str) -> str:
    return f"(?U){PATTERNS[pii_type]}"


def _has_long_number(text: Column) -> Column:
    return text.rlike(_DIGIT_GROUPS) & text.rlike(_LEADING_DIGIT)


def _may_contain_pii(text: Column) -> Column:
    return text.contains("@") | _has_long_number(text)
