"""Anomaly detection: outliers, business rules, negative amounts, duplicate content, sparse rows and invalid dates.

Column statistics are computed first and embedded in the rules as literals. All rules are then evaluated
in a single scan, producing either a list of findings or a flag per row. Findings are never capped.
"""

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    datediff,
    explode,
    expr,
    format_string,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    try_divide,
    when,
)

from tablewright.frames import get_observed_metrics, create_small_df
from tablewright.functions.columns import (
    any_of,
    column,
    finite_or_null,
    is_orderable,
    typed_null,
    numeric_columns,
    sum_columns,
)
from tablewright.functions.dates import parse_date
from tablewright.functions.text import trim_whitespace
from tablewright.operators.joins import join_dimension
from tablewright.operators.statistics import QUARTILES, NumericSummary, summarize
from tablewright.operators.validation import find_condition_errors
from tablewright.scratch import Staged, stage
from tablewright.session import run_concurrently

logger = logging.getLogger(__name__)

ANOMALY_TYPES = (
    "data_error",
    "potential_fraud",
    "legitimate_outlier",
    "system_error",
    "inconsistency",
)
SEVERITIES = ("critical", "warning", "info")

# A numeric column whose name contains one of these words should not be negative.
POSITIVE_HINTS = (
    "price",
    "amount",
    "total",
    "quantity",
    "count",
    "cost",
    "revenue",
    "salary",
)

MIN_VALUES = 10
CRITICAL_Z_SCORE = 5
MEASURES = ("observed", "z_score", "lower_fence", "upper_fence")

_GROUP_SIZE = "_group_size"


@dataclass(frozen=True)
class BusinessRule:
    """A user-defined SQL condition that matches anomalous rows, and the column to report them under."""

    name: str
    condition: str
    column: str = "multiple"


@dataclass(frozen=True)
class Rule:
    """A row-level condition and the metadata of the finding it produces."""

    name: str
    column: str
    condition: Column
    anomaly_type: str
    severity: Column | str
    confidence: Column | float
    explanation: Column | str
    measures: Mapping[str, Column | float] = field(default_factory=dict)

    def finding(self) -> Column:
        """Return the finding as a struct, or null for rows that do not match the condition."""
        fields = {
            "rule_name": self.name,
            "column_name": self.column,
            **{name: lit(self.measures.get(name)).cast("double") for name in MEASURES},
            "anomaly_type": self.anomaly_type,
            "severity": self.severity,
            "confidence": self.confidence,
            "explanation": self.explanation,
        }
        return when(
            self.condition,
            struct(*[lit(value).alias(name) for name, value in fields.items()]),
        )


@dataclass(frozen=True)
class AnomalyScan:
    """A DataFrame and the rules to evaluate on it. ``helpers`` names temporary columns used only by the rules.

    ``total_rows`` is set only if the row count was computed while preparing the rules.
    """

    rows: DataFrame
    rules: Sequence[Rule]
    helpers: Sequence[str] = ()
    total_rows: int | None = None

    def findings(self, *id_columns: str | Column) -> DataFrame:
        """Return one row per input row and matching rule, starting with ``id_columns`` to identify the input row."""
        rules = self.rules or [Rule("none", "none", lit(False), "", "", 0.0, "")]
        row_findings = array_compact(array(*[rule.finding() for rule in rules]))
        return self.rows.filter(self._any_rule_met()).select(
            *id_columns, inline(row_findings)
        )

    def flagged(
        self,
        labels: tuple[str, str] = ("anomaly", "normal"),
        flag_column: str = "anomaly_flag",
    ) -> DataFrame:
        """Return all rows, labelled by whether they match any rule."""
        label = when(self._any_rule_met(), labels[0]).otherwise(labels[1])
        return self.rows.withColumn(flag_column, label).drop(*self.helpers)

    def _any_rule_met(self) -> Column:
        return any_of(rule.condition for rule in self.rules)


def scan_anomalies(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    business_rules: Iterable[BusinessRule] = (),
    z_threshold: float = 3.0,
    iqr_multiplier: float = 1.5,
    id_columns: Sequence[str] | None = None,
    quantile_method: str = "nearest",
    trial: bool = False,
) -> AnomalyScan:
    """Build all anomaly rules for a table. ``columns`` selects the numeric columns to check (default: all)."""
    numeric_names = numeric_columns(df, columns)
    content_columns = select_content_columns(df, id_columns)
    summaries, duplicate_groups = run_concurrently(
        df.sparkSession,
        lambda: summarize(df, numeric_names, QUARTILES, quantile_method),
        lambda: find_duplicate_groups(df, content_columns) if content_columns else None,
    )
    rules = [
        *zscore_rules(summaries, z_threshold),
        *iqr_rules(summaries, iqr_multiplier, z_threshold),
        *compile_business_rules(df, business_rules, trial),
        *negative_value_rules(numeric_names),
    ]
    total_rows = duplicate_groups and duplicate_groups.metrics["total_rows"]
    if not duplicate_groups or not duplicate_groups.rows:
        return AnomalyScan(df, rules, total_rows=total_rows)
    joined_df = join_dimension(df, duplicate_groups, content_columns, nulls_match=True)
    return AnomalyScan(
        joined_df,
        [*rules, duplicate_content_rule(content_columns)],
        [_GROUP_SIZE],
        total_rows,
    )


def z_score(value: Column, mean: Column | float, std: Column | float) -> Column:
    """Return the absolute z-score, or null if the value is not finite or ``std`` is zero."""
    return try_divide(F.abs(finite_or_null(value) - mean), lit(std))


def z_severity(score: Column) -> Column:
    """Map an outlier's z-score to a severity level."""
    return when(score < CRITICAL_Z_SCORE, "warning").otherwise("critical")


def zscore_rules(
    summaries: Mapping[str, NumericSummary], threshold: float = 3.0
) -> list[Rule]:
    """Build rules that flag values more than ``threshold`` standard deviations from the column mean."""
    rules = []
    for name, summary in summaries.items():
        if summary.count >= MIN_VALUES and summary.varies:
            score = z_score(column(name), summary.mean, summary.std)
            rules.append(
                Rule(
                    "zscore",
                    name,
                    score > threshold,
                    "data_error",
                    z_severity(score),
                    least(score / 10, lit(1.0)),
                    format_string(
                        f"%.2f standard deviations from the mean of {summary.mean:.2f}",
                        score,
                    ),
                    {"observed": column(name), "z_score": score},
                )
            )
    return rules


def iqr_rules(
    summaries: Mapping[str, NumericSummary],
    multiplier: float = 1.5,
    z_threshold: float = 3.0,
) -> list[Rule]:
    """Build rules that flag values outside the IQR fences, excluding those already flagged by the z-score rule."""
    rules = []
    for name, summary in summaries.items():
        if (
            summary.count >= MIN_VALUES
            and summary.quantiles[0.25] < summary.quantiles[0.75]
        ):
            lower, upper = summary.fences(multiplier)
            is_zscore_outlier = any_of(
                [z_score(column(name), summary.mean, summary.std) > z_threshold]
            )
            rules.append(
                Rule(
                    "iqr",
                    name,
                    ~finite_or_null(column(name)).between(lower, upper)
                    & ~(is_zscore_outlier & lit(summary.varies)),
                    "data_error",
                    "warning",
                    0.7,
                    f"Outside the usual range of {lower:.2f} to {upper:.2f}",
                    {
                        "observed": column(name),
                        "lower_fence": lower,
                        "upper_fence": upper,
                    },
                )
            )
    return rules


def compile_business_rules(
    df: DataFrame, business_rules: Iterable[BusinessRule], trial: bool = False
) -> list[Rule]:
    """Compile business rules, logging and skipping any that fail analysis against the DataFrame.

    With ``trial``, rules that fail at runtime on the data are also skipped, at the cost of an extra scan.
    """
    conditions, errors = {}, {}
    for rule in business_rules:
        try:
            df.filter(rule.condition)
            conditions[rule] = expr(rule.condition)
        except AnalysisException as error:
            errors[rule] = error
    if trial:
        errors |= find_condition_errors(df, conditions)
    for rule, error in errors.items():
        logger.warning(
            "Business rule %s cannot be evaluated: %s",
            rule.name,
            str(error).strip().splitlines()[0],
        )

    def compile_rule(rule: BusinessRule) -> Rule:
        measures = {
            "observed": column(name) for name in numeric_columns(df, [rule.column])
        }
        explanation = f"The row meets: {rule.condition}"
        return Rule(
            rule.name,
            rule.column,
            conditions[rule],
            "inconsistency",
            "warning",
            0.9,
            explanation,
            measures,
        )

    return [compile_rule(rule) for rule in conditions if rule not in errors]


def negative_value_rules(
    columns: Iterable[str], hints: Sequence[str] = POSITIVE_HINTS
) -> list[Rule]:
    """Build rules that flag negative values in numeric columns whose names contain one of ``hints``."""
    return [
        Rule(
            "negative_value",
            name,
            column(name) < 0,
            "data_error",
            "critical",
            0.95,
            f"{name} should not be negative",
            {"observed": column(name)},
        )
        for name in columns
        if any(hint in name.lower() for hint in hints)
    ]


def select_content_columns(
    df: DataFrame, id_columns: Sequence[str] | None = None
) -> list[str]:
    """Return the columns used to detect duplicate content: the first five orderable, non-numeric, non-id columns.

    ``id_columns`` defaults to ``id`` and ``*_id``. The result is empty if there are no id columns or fewer
    than two candidates, since duplicate content is not meaningful in those cases.
    """
    if id_columns is None:
        id_columns = [
            name for name in df.columns if name.lower().rpartition("_")[2] == "id"
        ]
    excluded = {*id_columns, *numeric_columns(df)}
    candidates = [
        schema_field.name
        for schema_field in df.schema
        if schema_field.name not in excluded and is_orderable(schema_field.dataType)
    ]
    return candidates[:5] if id_columns and len(candidates) >= 2 else []


def find_duplicate_groups(
    df: DataFrame,
    columns: Sequence[str],
    normal_percent: int | None = 10,
    **aggregates: Column,
) -> Staged:
    """Group by ``columns`` and stage the groups with two or more rows, with their sizes and any extra aggregates.

    If these rows make up at least ``normal_percent`` of the table, duplicates are considered normal and the
    result is empty; pass None to disable this check. The ``total_rows`` metric holds the input row count.
    """
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    groups_df = df.groupBy(*map(column, columns)).agg(
        count("*").alias(_GROUP_SIZE), *agg_exprs
    )
    observation = Observation()
    observed_df = groups_df.observe(observation, F.sum(_GROUP_SIZE).alias("rows"))
    duplicate_groups = stage(
        observed_df.filter(col(_GROUP_SIZE) > 1),
        "repeated-content",
        suspects=F.sum(_GROUP_SIZE),
    )
    duplicate_count = duplicate_groups.metrics["suspects"]
    total_rows = (get_observed_metrics(observation) or {}).get("rows") or df.count()
    if (
        duplicate_count
        and normal_percent is not None
        and 100 * duplicate_count >= normal_percent * total_rows
    ):
        logger.warning(
            "%d of %d rows repeat another's content, too many to call them anomalies",
            duplicate_count,
            total_rows,
        )
        duplicate_groups = Staged(duplicate_groups.frame.filter(lit(False)), 0, 0)
    return replace(duplicate_groups, metrics={"total_rows": total_rows})


def duplicate_content_rule(columns: Sequence[str]) -> Rule:
    """Build a rule that flags rows joined to a group from :func:`find_duplicate_groups` as potential fraud."""
    group_size = col(_GROUP_SIZE)
    explanation = format_string(
        "%d rows have the same %s", group_size, lit(", ".join(columns))
    )
    return Rule(
        "duplicate_content",
        "multiple",
        group_size > 1,
        "potential_fraud",
        "warning",
        0.6,
        explanation,
    )


def find_duplicate_content(
    df: DataFrame,
    id_column: str,
    columns: Sequence[str] | None = None,
    normal_percent: int | None = 10,
) -> DataFrame:
    """Return findings for rows duplicated on ``columns``, with each group's ``group_size`` and ``first_id``."""
    content_columns = columns or select_content_columns(df)
    if not content_columns:
        raise ValueError(
            "Repeated content needs an id column and at least two other non-numeric columns"
        )
    duplicate_groups = find_duplicate_groups(
        df, content_columns, normal_percent, first_id=F.min(column(id_column))
    )
    duplicates_df = join_dimension(
        df, duplicate_groups, content_columns, "inner", nulls_match=True
    )
    scan = AnomalyScan(duplicates_df, [duplicate_content_rule(content_columns)])
    return scan.findings(id_column, "first_id", col(_GROUP_SIZE).alias("group_size"))


def count_findings(findings_df: DataFrame) -> DataFrame:
    """Count findings by rule, column and severity."""
    return findings_df.groupBy("rule_name", "column_name", "severity").agg(
        count("*").alias("findings")
    )


def count_by_severity(findings_df: DataFrame) -> DataFrame:
    """Return a single row with the total number of findings and the count per severity."""
    severity_counts = [
        count_if(col("severity") == level).alias(f"{level}_count")
        for level in SEVERITIES
    ]
    return findings_df.agg(count("*").alias("anomaly_count"), *severity_counts)


def count_iqr_outliers(
    df: DataFrame,
    columns: Sequence[str],
    multiplier: float = 1.5,
    method: str = "approx",
) -> DataFrame:
    """Return quartiles, IQR fences and exact counts of values beyond each fence for numeric columns."""
    entries = []
    for name, summary in summarize(
        df, numeric_columns(df, columns), QUARTILES, method
    ).items():
        if summary.count >= MIN_VALUES:
            q1, q3 = summary.quantiles.values()
            lower, upper = summary.fences(multiplier)
            value = finite_or_null(column(name)) if q1 < q3 else typed_null("double")
            summary_literals = map(lit, (name, summary.count, q1, q3, lower, upper))
            entries.append(
                struct(
                    *summary_literals, count_if(value < lower), count_if(value > upper)
                )
            )
    result_schema = (
        "column_name string, value_count bigint, q1 double, q3 double, lower_fence double, upper_fence double, "
        "below_count bigint, above_count bigint"
    )
    if not entries:
        return create_small_df(df.sparkSession, [], result_schema)
    typed_entries = [entry.cast(f"struct<{result_schema}>") for entry in entries]
    return df.agg(array(*typed_entries).alias("entries")).select(inline("entries"))


def find_sparse_rows(df: DataFrame, z_threshold: float = 3.0) -> DataFrame:
    """Return rows with an unusually high null count, adding null_count, null_columns and z_score."""
    null_count = sum_columns(isnull(column(name)).cast("int") for name in df.columns)
    null_columns = array_compact(
        array(*[when(isnull(column(name)), name) for name in df.columns])
    )
    null_counts_df = df.withColumn("null_count", null_count)
    summary = summarize(null_counts_df, ["null_count"])["null_count"]
    can_score = summary.count >= MIN_VALUES and summary.varies
    score = (
        (col("null_count") - summary.mean) / summary.std
        if can_score
        else typed_null("double")
    )
    return null_counts_df.filter(score > z_threshold).withColumns(
        {"null_columns": null_columns, "z_score": score}
    )


def find_invalid_dates(df: DataFrame, name: str, max_date: Column) -> DataFrame:
    """Return rows whose date string is unparseable or after ``max_date``, adding parsed_date, problem and days_ahead.

    ``max_date`` is a date column or literal, used instead of the current date so that reruns are reproducible.
    """
    parsed_date = parse_date(trim_whitespace(column(name)))
    # Exploding a single-element array blocks pushdown of the filter below, which would parse the string twice.
    parsed_df = df.filter(column(name).isNotNull()).withColumn(
        "parsed_date", explode(array(parsed_date))
    )
    days_ahead = datediff("parsed_date", max_date)
    problem = when(isnull("parsed_date"), "invalid").when(days_ahead > 0, "future")
    return parsed_df.withColumns({"problem": problem, "days_ahead": days_ahead}).filter(
        isnotnull("problem")
    )
