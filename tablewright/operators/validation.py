"""Rule-based validation: flag or quarantine invalid rows, and count the failures of each rule."""

import logging
from collections.abc import Callable, Hashable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.errors import PySparkException, UnknownException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    count_distinct,
    count_if,
    datediff,
    expr,
    flatten,
    format_string,
    inline,
    isnotnull,
    lit,
    struct,
    when,
)

from tablewright.frames import union_all
from tablewright.functions.columns import any_of, column, to_orderable, typed_null
from tablewright.functions.dates import utc_date
from tablewright.functions.text import parse_number, trim_whitespace
from tablewright.operators.joins import join_dimension

logger = logging.getLogger(__name__)

FAILED_COLUMN = "validation_failed"

_FINDING_SCHEMA = "struct<check_name: string, affected: bigint, message: string>"


@dataclass(frozen=True)
class Check:
    """A validation rule, created by the factory functions below.

    A row-level check has ``violated``, which builds the condition that matches invalid rows. A table-level
    check has ``count_failures``, which returns a DataFrame with a single count. With ``marks_repeats``, it
    also flags every row that has a duplicate value in the column.
    """

    name: str
    column: str
    reason: str
    violated: Callable[[], Column] | None = None
    count_failures: Callable[[DataFrame], DataFrame] | None = None
    marks_rows: bool = False
    also_needs: tuple[str, ...] = ()
    marks_repeats: bool = False


def not_null(name: str) -> Check:
    """Require the column to be non-null."""
    return Check(
        "not_null", name, f"{name}_null", lambda: column(name).isNull(), marks_rows=True
    )


def in_range(name: str, low: float, high: float) -> Check:
    """Require the column to lie within inclusive bounds. Null passes and NaN fails."""
    return Check(
        "range",
        name,
        f"{name}_range",
        lambda: ~column(name).between(low, high),
        marks_rows=True,
    )


def unique(name: str, mark: bool = False) -> Check:
    """Require unique values, null included. Only extra rows count as failures; ``mark`` flags every occurrence."""

    def count_duplicates(df: DataFrame) -> DataFrame:
        counts = df.groupBy(to_orderable(df, name).alias("value")).count()
        return counts.agg(coalesce(F.sum(col("count") - 1), lit(0)))

    return Check(
        "unique",
        name,
        f"{name}_repeated",
        count_failures=count_duplicates,
        marks_repeats=mark,
    )


def column_rule(
    rule_name: str, name: str, predicate: Callable[[Column], Column] | str
) -> Check:
    """Create a custom single-column rule from a function or SQL expression that valid rows satisfy. Null passes."""

    def violated() -> Column:
        return ~(
            expr(predicate) if isinstance(predicate, str) else predicate(column(name))
        )

    return Check(rule_name, name, rule_name, violated, marks_rows=True)


def cross_column_rule(
    rule_name: str, names: Sequence[str], violated_when: str, marks_rows: bool = False
) -> Check:
    """Create a multi-column rule from a SQL condition matching invalid rows. It is reported under the first column."""
    first, *others = names
    return Check(
        rule_name,
        first,
        rule_name,
        lambda: expr(violated_when),
        None,
        marks_rows,
        tuple(others),
    )


def table_rule(
    rule_name: str,
    find_violations: Callable[[DataFrame], DataFrame],
    weight_col: str | None = None,
) -> Check:
    """Create a custom table-level rule from a function that returns the violations.

    Each returned row counts as one failure, or as the value of ``weight_col`` if given.
    """

    def count_failures(df: DataFrame) -> DataFrame:
        return find_violations(df).agg(
            coalesce(F.sum(column(weight_col) if weight_col else lit(1)), lit(0))
        )

    return Check(rule_name, "*", rule_name, count_failures=count_failures)


def no_dominant_value(rule_name: str, name: str, max_percent: int) -> Check:
    """Limit the most frequent non-null value to ``max_percent`` of all rows. Above that, its rows count as failures."""

    def find_dominant(df: DataFrame) -> DataFrame:
        counts = df.groupBy(column(name).alias("value")).count()
        top = counts.agg(
            F.max(when(isnotnull("value"), col("count"))).alias("rows"),
            F.sum("count").alias("all"),
        )
        return top.filter(100 * col("rows") > max_percent * col("all"))

    return replace(table_rule(rule_name, find_dominant, "rows"), column=name)


def no_missing_days(rule_name: str, name: str) -> Check:
    """Require a row for every UTC day in a timestamp column's range. Each missing day counts as a failure."""

    def count_missing_days(df: DataFrame) -> DataFrame:
        day = utc_date(column(name))
        return df.agg(
            (datediff(F.max(day), F.min(day)) + 1 - count_distinct(day)).alias("days")
        )

    return replace(table_rule(rule_name, count_missing_days, "days"), column=name)


class Validation:
    """A set of checks bound to one DataFrame.

    A check on a missing column is skipped, and one that fails query analysis becomes a warning; neither
    affects the others. With ``trial``, the row-level checks are also run once up front, which catches rules
    that raise only on certain values at the cost of an extra scan.
    """

    def __init__(self, df: DataFrame, checks: Sequence[Check], trial: bool = False):
        self.df = df
        self._conditions: dict[Check, Column] = {}
        self._counts: dict[Check, DataFrame] = {}
        self._sharers: dict[Check, str] = {}
        self._unusable: dict[Check, tuple[str, str]] = {}
        for check in checks:
            self._bind(check)
        if trial:
            for check, error in find_condition_errors(df, self._conditions).items():
                self._give_up(check, error)

    def failed(self) -> Column:
        """Return whether a row violates any row-level check that flags rows; never null."""
        return any_of(
            condition
            for check, condition in self._conditions.items()
            if check.marks_rows
        )

    def marked(self, flag_col: str = FAILED_COLUMN) -> DataFrame:
        """Return all rows, with a boolean column flagging the invalid ones."""
        return self._rows.withColumn(flag_col, any_of(self._marks.values())).drop(
            *self._sharers.values()
        )

    def valid_rows(self) -> DataFrame:
        """Return the rows not flagged by any check."""
        return self._rows.filter(~any_of(self._marks.values())).drop(
            *self._sharers.values()
        )

    def quarantine(self) -> DataFrame:
        """Return the flagged rows with all their ``reasons``: row-level checks in order, then duplicates."""
        reasons = [
            when(violated, check.reason) for check, violated in self._marks.items()
        ]
        reasons_array = array_compact(array(*reasons).cast("array<string>"))
        invalid_df = self._rows.filter(any_of(self._marks.values()))
        return invalid_df.withColumn("reasons", reasons_array).drop(
            *self._sharers.values()
        )

    def findings(self, *keys: str) -> DataFrame:
        """Return one row per flagged row and check, plus one with null keys per failed table-level check.

        Columns: check_name, the keys, ``affected`` (the row count of a duplicated value, the failure count of a
        table-level check, or otherwise 1) and message.
        """

        def build_finding(check: Check, affected: Column, message: str) -> Column:
            values = (
                lit(check.name),
                affected,
                format_string(message, affected, lit(check.column)),
            )
            return struct(*values).cast(_FINDING_SCHEMA)

        def build_row_finding(check: Check) -> Column:
            if check in self._sharers:
                return build_finding(
                    check, col(self._sharers[check]), "%d rows have this %s"
                )
            return build_finding(check, lit(1), "The value of %2$s is not allowed")

        row_findings = array(
            *[
                when(violated, build_row_finding(check))
                for check, violated in self._marks.items()
            ]
        )
        parts = [
            self._rows.select(
                *map(column, keys),
                inline(array_compact(row_findings.cast(f"array<{_FINDING_SCHEMA}>"))),
            )
        ]
        for check, count in self._counts.items():
            if check not in self._sharers:
                table_finding = build_finding(
                    check,
                    col("failures"),
                    "%d failures in the whole table, concerning %s",
                )
                parts.append(
                    count.toDF("failures")
                    .filter("failures > 0")
                    .select(inline(array(table_finding)))
                )
        return union_all(parts).select(
            "check_name", *map(column, keys), "affected", "message"
        )

    def measures(self) -> list[Column]:
        """Return the aggregate expressions that :meth:`report` uses to count row-level check failures."""
        entries = [
            _build_check_result(check, count_if(violated))
            for check, violated in self._conditions.items()
        ]
        entries += [
            _build_check_result(check, typed_null("long"), *status)
            for check, status in self._unusable.items()
        ]
        entries.append(
            _build_check_result(
                Check("marked_rows", "*", "marked"),
                count_if(any_of(self._marks.values())),
            )
        )
        return [F.count("*").alias("rows_checked"), array(*entries).alias("entries")]

    def report(self, measured: DataFrame | None = None) -> DataFrame:
        """Return one row per check, plus a 'marked_rows' total of the rows flagged by any check.

        Columns: check_name, column_name, rows_checked, failed_rows, outcome (passed, error, warning or
        skipped) and message. Row-level checks share one scan, or none if ``measured`` holds the :meth:`measures` results.
        """
        measured = self._rows.agg(*self.measures()) if measured is None else measured
        parts = [measured.select("rows_checked", "entries")]
        for check, count in self._counts.items():
            parts.append(
                count.toDF("failures").select(
                    array(_build_check_result(check, col("failures"))).alias("entries")
                )
            )

        combined = union_all(parts).agg(
            F.max("rows_checked").alias("rows_checked"),
            flatten(collect_list("entries")).alias("entries"),
        )
        measured = when(col("failed_rows") > 0, "error").otherwise("passed")
        default_message = format_string(
            "%d of %d rows fail", "failed_rows", "rows_checked"
        )
        return combined.select("rows_checked", inline("entries")).select(
            "check_name",
            "column_name",
            "rows_checked",
            "failed_rows",
            coalesce("outcome", measured).alias("outcome"),
            coalesce("message", default_message).alias("message"),
        )

    @property
    def _marks(self) -> dict[Check, Column]:
        row_conditions = {
            check: condition
            for check, condition in self._conditions.items()
            if check.marks_rows
        }
        return row_conditions | {
            check: isnotnull(count_col) for check, count_col in self._sharers.items()
        }

    @cached_property
    def _rows(self) -> DataFrame:
        """The input rows with a count for each duplicated value. Aggregating before the join tolerates skewed keys."""
        df = self.df
        for check, count_col in self._sharers.items():
            join_key = to_orderable(self.df, check.column).alias("_value")
            duplicates = (
                self.df.groupBy(join_key)
                .agg(F.count("*").alias(count_col))
                .filter(col(count_col) > 1)
            )
            df = join_dimension(
                df.select("*", join_key), duplicates, ["_value"], nulls_match=True
            ).drop("_value")
        return df

    def _bind(self, check: Check) -> None:
        missing_cols = {check.column, *check.also_needs} - {"*", *self.df.columns}
        if missing_cols:
            self._unusable[check] = (
                "skipped",
                f"No column {', '.join(sorted(missing_cols))}",
            )
            return
        try:
            if check.violated:
                condition = check.violated()
                # Trigger analysis of the filter to surface unresolved names and type mismatches.
                self.df.filter(condition)
                self._conditions[check] = condition
            else:
                self._counts[check] = check.count_failures(self.df)
            if check.marks_repeats:
                self._sharers[check] = f"_sharers_{len(self._sharers)}"
        except Exception as error:
            self._give_up(check, error)

    def _give_up(self, check: Check, error: Exception) -> None:
        message = f"{type(error).__name__}: {error}".strip().splitlines()[0]
        logger.warning(
            "Rule %s on %s cannot be evaluated: %s", check.name, check.column, message
        )
        self._conditions.pop(check, None)
        self._unusable[check] = ("warning", message)


def find_condition_errors(
    df: DataFrame, conditions: Mapping[Hashable, Column]
) -> dict[Hashable, Exception]:
    """Evaluate conditions on every row and return the errors they raise, such as division by zero.

    This takes one scan if none raises, and otherwise one additional scan per condition.
    """
    if not conditions:
        return {}
    try:
        df.agg(*map(count_if, conditions.values())).collect()
    except UnknownException:
        raise
    except PySparkException as error:
        if len(conditions) == 1:
            return dict.fromkeys(conditions, error)
        per_condition = [
            find_condition_errors(df, {key: condition})
            for key, condition in conditions.items()
        ]
        return {key: cause for errors in per_condition for key, cause in errors.items()}
    return {}


def verdict(report: DataFrame) -> DataFrame:
    """Summarize a validation report in one row. The data is valid if there are no errors; warnings are allowed."""
    is_total = col("check_name") == "marked_rows"
    error_count = count_if(~is_total & (col("outcome") == "error"))
    return report.agg(
        (error_count == 0).alias("is_valid"),
        F.max("rows_checked").alias("rows_checked"),
        F.max(when(is_total, col("failed_rows"))).alias("rows_failed"),
        error_count.alias("errors"),
        count_if(col("outcome") == "warning").alias("warnings"),
    )


def rating_conflict(rating_text: Column, sentiment_label: Column) -> Column:
    """Classify a conflict between star rating and text sentiment; null if there is none or the rating is not numeric."""
    stars = parse_number(trim_whitespace(rating_text))
    return when(
        (stars >= 4) & (sentiment_label == "negative"), "high_rating_negative"
    ).when((stars <= 2) & (sentiment_label == "positive"), "low_rating_positive")


def _build_check_result(
    check: Check,
    failed_rows: Column,
    outcome: str | None = None,
    message: str | None = None,
) -> Column:
    return struct(
        lit(check.name).alias("check_name"),
        lit(check.column).alias("column_name"),
        failed_rows.alias("failed_rows"),
        lit(outcome).cast("string").alias("outcome"),
        lit(message).cast("string").alias("message"),
    )
