"""Data quality scoring across five dimensions, per table or per group."""

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    bool_or,
    call_function,
    coalesce,
    col,
    count_if,
    greatest,
    inline,
    isnull,
    lit,
    stddev_samp,
    struct,
    try_divide,
    unhex,
    unix_micros,
    when,
)

from tablewright.frames import join_aggregates
from tablewright.functions.columns import (
    TIME_TYPES,
    column,
    columns_of_type,
    row_digest,
    finite_or_null,
    numeric_columns,
    string_columns,
    sum_columns,
)
from tablewright.functions.dates import MICROS_PER_DAY, epoch_micros
from tablewright.functions.text import is_padded
from tablewright.operators.statistics import summarize

# Weight of each dimension in the overall score, in percent.
WEIGHTS = {
    "completeness": 25,
    "uniqueness": 20,
    "consistency": 20,
    "accuracy": 25,
    "freshness": 10,
}
SCORES = (*WEIGHTS, "overall")

CONSISTENCY_PENALTY = 10
ACCURACY_PENALTY = 15
EXTREME_Z_SCORE = 5
MIN_TEXT_VALUES = 2
MIN_NUMERIC_VALUES = 5

# Negative values are an accuracy issue in numeric columns whose name contains one of these words.
NON_NEGATIVE_HINTS = ("price", "amount", "total", "quantity")

# Maps an age threshold in days to the freshness score when the stalest date column exceeds it.
FRESHNESS_BY_AGE = {365: 40, 90: 70}
FRESHNESS_WITHOUT_DATES = 50


def quality_aggregates(df: DataFrame, as_of: dt.datetime) -> list[Column]:
    """Build the aggregate expressions for every quality dimension except uniqueness."""
    text_issues = [
        affected_count > 0
        for name in string_columns(df)
        for affected_count in _text_issues(name).values()
    ]
    numeric_issues = [
        issue for name in numeric_columns(df) for issue in _has_numeric_issues(name)
    ]
    return [
        F.count("*").alias("row_count"),
        sum_columns(F.count(column(name)) for name in df.columns).alias("filled_cells"),
        _apply_penalties(text_issues, CONSISTENCY_PENALTY).alias("consistency"),
        _apply_penalties(numeric_issues, ACCURACY_PENALTY).alias("accuracy"),
        _freshness_score(df, as_of).alias("freshness"),
    ]


def compute_quality_scores(
    df: DataFrame,
    as_of: dt.datetime,
    group_by: Mapping[str, Column] | None = None,
    measured: Sequence[DataFrame] = (),
) -> DataFrame:
    """Return one row with row_count and the per-dimension and overall quality scores, each from 0 to 100.

    * completeness: percentage of non-null cells.
    * uniqueness: distinct rows as a percentage of all rows.
    * consistency: penalized per string column for mixed casing and for leading or trailing whitespace.
    * accuracy: penalized per numeric column with extreme outliers and per amount column with negative values.
    * freshness: based on the age of each date column's latest value relative to ``as_of``.

    With ``group_by``, each group is scored independently. Scores are rounded down using integer
    arithmetic to avoid floating-point error. Rows are deduplicated by digest to avoid shuffling full rows.
    To skip the scans, pass DataFrames with precomputed :func:`quality_aggregates` and distinct_rows as ``measured``.
    """
    group_exprs = [expr.alias(name) for name, expr in (group_by or {}).items()]
    group_keys = list(group_by or {})
    if not measured:
        digests_df = df.select(
            *group_exprs, unhex(row_digest(df, df.columns)).alias("_digest")
        )
        distinct_counts_df = (
            digests_df.distinct()
            .groupBy(*group_keys)
            .agg(F.count("*").alias("distinct_rows"))
        )
        measured = (
            df.groupBy(*group_exprs).agg(*quality_aggregates(df, as_of)),
            distinct_counts_df,
        )

    scores_df = join_aggregates(*measured, keys=group_keys).withColumns(
        {
            "completeness": floor_percent(
                col("filled_cells"), col("row_count") * len(df.columns)
            ),
            "uniqueness": floor_percent(col("distinct_rows"), col("row_count")),
        }
    )
    weighted_sum_sql = " + ".join(
        f"{weight} * {dimension}" for dimension, weight in WEIGHTS.items()
    )
    return scores_df.select(
        *group_keys,
        "row_count",
        *WEIGHTS,
        F.expr(f"int(({weighted_sum_sql}) div 100)").alias("overall"),
    )


def build_scorecard(scores_df: DataFrame) -> DataFrame:
    """Unpivot the output of :func:`compute_quality_scores` to one row per dimension."""
    return scores_df.select(
        *[col(name).alias(name.title()) for name in SCORES]
    ).unpivot([], None, "dimension", "score")


def find_quality_issues(df: DataFrame) -> DataFrame:
    """Return the issues that lower the quality scores: column_name, issue and the number of affected values."""
    issue_counts = {
        (name, "nulls"): count_if(isnull(column(name))) for name in df.columns
    }
    for name in string_columns(df):
        issue_counts.update(
            {(name, issue): count for issue, count in _text_issues(name).items()}
        )
    for name, summary in summarize(df, numeric_columns(df)).items():
        value = finite_or_null(column(name))
        if summary.count >= MIN_NUMERIC_VALUES and summary.varies:
            is_outlier = F.abs(value - summary.mean) / summary.std > EXTREME_Z_SCORE
            issue_counts[name, "extreme_outliers"] = count_if(is_outlier)
        if summary.count >= MIN_NUMERIC_VALUES and _is_amount_column(name):
            issue_counts[name, "negative_values"] = count_if(value < 0)
    entries = [
        struct(
            lit(name).alias("column_name"),
            lit(issue).alias("issue"),
            count.alias("affected"),
        )
        for (name, issue), count in issue_counts.items()
    ]
    return (
        df.agg(array(*entries).alias("entries"))
        .select(inline("entries"))
        .filter(col("affected") > 0)
    )


def floor_percent(numerator: Column, denominator: Column) -> Column:
    """Return a percentage rounded down by integer division, or 100 if the denominator is zero."""
    return (
        when(denominator == 0, 100)
        .otherwise(call_function("div", numerator * 100, denominator))
        .cast("int")
    )


def _text_issues(name: str) -> dict[str, Column]:
    """Build aggregate expressions that count the values affected by each issue in a string column."""
    text = column(name)
    # A string between "A" and "Z" starts with an uppercase letter, so most values skip the regex.
    non_null_count = F.count(text)
    uppercase_count = count_if(text.between("A", "Z") | text.rlike("[A-Z]"))
    has_mixed_casing = (
        (uppercase_count > 0)
        & (uppercase_count * 10 < non_null_count * 9)
        & bool_or(text.rlike("[a-z]"))
    )
    return {
        "mixed_casing": when(has_mixed_casing, non_null_count - uppercase_count),
        "extra_whitespace": when(
            non_null_count >= MIN_TEXT_VALUES, count_if(is_padded(text))
        ),
    }


def _has_numeric_issues(name: str) -> list[Column]:
    # The largest absolute z-score is always at the min or max, so a single scan is enough.
    value = finite_or_null(column(name))
    min_value = F.min(value)
    max_value = F.max(value)
    mean = avg(value)
    max_z_score = try_divide(
        greatest(max_value - mean, mean - min_value), stddev_samp(value)
    )
    issues = [
        (min_value < max_value) & (max_z_score > EXTREME_Z_SCORE),
        *([min_value < 0] if _is_amount_column(name) else []),
    ]
    return [(F.count(value) >= MIN_NUMERIC_VALUES) & issue for issue in issues]


def _is_amount_column(name: str) -> bool:
    return any(hint in name.lower() for hint in NON_NEGATIVE_HINTS)


def _apply_penalties(issues: Sequence[Column], penalty: int) -> Column:
    total_penalty = sum_columns(when(issue, penalty).otherwise(0) for issue in issues)
    return greatest(100 - total_penalty, lit(0))


def _freshness_score(df: DataFrame, as_of: dt.datetime) -> Column:
    date_columns = columns_of_type(df, TIME_TYPES)
    if not date_columns:
        return lit(FRESHNESS_WITHOUT_DATES)
    latest_micros = [
        epoch_micros(F.max(column(name)), df.schema[name].dataType)
        for name in date_columns
    ]
    as_of_micros = unix_micros(
        lit(as_of if as_of.tzinfo else as_of.replace(tzinfo=dt.UTC))
    )
    age_days = call_function(
        "div", as_of_micros - array_min(array(*latest_micros)), lit(MICROS_PER_DAY)
    )
    return coalesce(
        *[when(age_days > days, score) for days, score in FRESHNESS_BY_AGE.items()],
        lit(100),
    )
