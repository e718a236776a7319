"""Recommend cleaning steps by profiling a raw table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count_if,
    format_string,
    inline,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from tablewright.functions.columns import (
    column,
    to_orderable,
    literal_at,
    numeric_columns,
    string_columns,
)
from tablewright.functions.dates import parse_date
from tablewright.functions.text import is_padded, parse_number, trim_whitespace
from tablewright.operators.anomalies import zscore_rules
from tablewright.operators.cells import value_counts
from tablewright.operators.joins import prefilter_by_keys
from tablewright.operators.pii import contains_pii
from tablewright.operators.statistics import summarize
from tablewright.scratch import stage

# Step name -> (priority, reason). In the output, the reason is prefixed with the affected count.
STEPS = {
    "deduplicate": ("high", "rows repeat an earlier row"),
    "drop_column": ("high", "values are missing, more than half of the column"),
    "redact_pii": ("high", "values contain personal data"),
    "fill_nulls": ("medium", "values are missing"),
    "coerce_number": ("medium", "values are numbers stored as text"),
    "coerce_date": ("medium", "values are dates stored as text"),
    "review_outliers": (
        "medium",
        "values lie more than three standard deviations from the mean",
    ),
    "trim": ("low", "values start or end with white space"),
}


def recommend_transforms(df: DataFrame) -> DataFrame:
    """Return one row per recommended step, with column_name, step_name, priority, affected and reason."""
    steps_df = _recommend_deduplication(df).union(_recommend_column_steps(df))
    if string_columns(df):
        steps_df = steps_df.union(_recommend_text_steps(df))
    step_index = array_position(lit(list(STEPS)), col("step_name")).cast("int") - 1
    priorities, reasons = zip(*STEPS.values())
    return steps_df.filter(col("affected") > 0).select(
        "column_name",
        "step_name",
        literal_at(priorities, step_index).alias("priority"),
        "affected",
        format_string("%d %s", "affected", literal_at(reasons, step_index)).alias(
            "reason"
        ),
    )


def _recommend_deduplication(df: DataFrame) -> DataFrame:
    """Count duplicate rows. Hashes are counted first, so only rows that share a hash are shuffled and compared."""
    values_df = df.select(
        *[
            to_orderable(df, name).alias(f"value_{index}")
            for index, name in enumerate(df.columns)
        ]
    )
    hashed_df = values_df.withColumn("hash", xxhash64(*values_df.columns))
    hash_counts_df = value_counts(
        stage(hashed_df.select("hash"), "row-hashes").frame, ["hash"]
    )
    duplicate_hashes = stage(
        hash_counts_df.filter(col("count") > 1).select(
            col("whole_value").alias("hash")
        ),
        "repeated-hashes",
    )
    row_counts_df = (
        prefilter_by_keys(hashed_df, duplicate_hashes, ["hash"])
        .groupBy(*values_df.columns)
        .agg(F.count("*").alias("_copies"))
    )
    duplicate_count = F.sum(col("_copies") - 1)
    return row_counts_df.agg(
        _build_step(lit("*"), "deduplicate", duplicate_count).alias("step")
    ).select("step.*")


def _recommend_column_steps(df: DataFrame) -> DataFrame:
    row_count, steps = F.count("*"), []
    for name in df.columns:
        null_count = count_if(isnull(column(name)))
        mostly_null = null_count * 2 > row_count
        steps.append(
            _build_step(lit(name), "drop_column", when(mostly_null, null_count))
        )
        steps.append(
            _build_step(
                lit(name),
                "fill_nulls",
                when(~mostly_null & (null_count * 20 > row_count), null_count),
            )
        )
    for rule in zscore_rules(summarize(df, numeric_columns(df))):
        steps.append(
            _build_step(lit(rule.column), "review_outliers", count_if(rule.condition))
        )
    return df.agg(array(*steps).alias("steps")).select(inline("steps"))


def _recommend_text_steps(df: DataFrame) -> DataFrame:
    """Recommend steps for string columns, counting values first so matching and parsing run once per distinct value."""
    names = string_columns(df)
    text = col("text_value")

    def count_matching(condition: Column) -> Column:
        return F.sum(when(condition, col("count")))

    def count_if_mostly_parseable(parsed: Column) -> Column:
        parsed_count = count_matching(parsed.isNotNull())
        return when(
            parsed_count * 10 >= count_matching(text.isNotNull()) * 9, parsed_count
        )

    affected_counts = {
        "trim": count_matching(is_padded(text)),
        "redact_pii": count_matching(contains_pii(text)),
        "coerce_number": count_if_mostly_parseable(parse_number(col("trimmed"))),
        "coerce_date": count_if_mostly_parseable(parse_date(col("trimmed"))),
    }
    steps = [
        _build_step(literal_at(names, col("column_no")), step_name, count)
        for step_name, count in affected_counts.items()
    ]
    value_counts_df = value_counts(df, names).withColumn(
        "trimmed", trim_whitespace(text)
    )
    return (
        value_counts_df.groupBy("column_no")
        .agg(array(*steps).alias("steps"))
        .select(inline("steps"))
    )


def _build_step(column_name: Column, step_name: str, affected_count: Column) -> Column:
    return struct(
        column_name.alias("column_name"),
        lit(step_name).alias("step_name"),
        affected_count.alias("affected"),
    )
