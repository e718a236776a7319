import math

import pytest
from pyspark.sql.functions import col

from tablewright.operators.validation import (
    Validation,
    column_rule,
    cross_column_rule,
    in_range,
    not_null,
    rating_conflict,
    table_rule,
    unique,
    verdict,
)
from tablewright.plans.screening import split_valid_and_rejected
from tests.comparison import rows


@pytest.fixture
def people(frame):
    return frame(
        "id int, age double",
        [(1, 0.0), (2, 120.0), (2, 150.0), (None, -5.0), (None, None), (3, math.nan)],
    )


def collect_check_outcomes(validation):
    return {
        row.check_name: (row.outcome, row.failed_rows)
        for row in validation.report().collect()
    }


def test_failures_are_counted_per_check_and_rows_are_flagged_once(people):
    validation = Validation(
        people, [not_null("id"), unique("id"), in_range("age", 0, 120)]
    )
    assert collect_check_outcomes(validation) == {
        "not_null": ("error", 2),
        "unique": ("error", 2),
        "range": ("error", 3),
        "marked_rows": ("error", 4),
    }
    assert (
        rows(validation.marked(), "validation_failed") == [(False,)] * 2 + [(True,)] * 4
    )
    assert rows(verdict(validation.report())) == [(False, 6, 4, 3, 0)]


def test_invalid_and_inapplicable_rules_do_not_block_other_checks(people):
    def raise_error(_):
        raise RuntimeError("not written yet")

    checks = [
        column_rule("unknown_name", "age", "age < limit_age"),
        column_rule("bad_syntax", "age", "age <"),
        column_rule("raises", "age", raise_error),
        column_rule("absent", "height", lambda height: height > 0),
        column_rule("fine", "id", lambda person_id: person_id > 0),
    ]
    validation = Validation(people, checks)
    expected_warnings = dict.fromkeys(
        ["unknown_name", "bad_syntax", "raises"], ("warning", None)
    )
    assert collect_check_outcomes(validation) == {
        **expected_warnings,
        "absent": ("skipped", None),
        "fine": ("passed", 0),
        "marked_rows": ("passed", 0),
    }
    assert verdict(validation.report()).first().is_valid


def test_trial_run_catches_data_dependent_rule_errors(frame):
    checks = [
        column_rule("casts", "rating", "int(rating) <= 5"),
        column_rule("short", "rating", "length(rating) = 1"),
    ]
    outcomes = collect_check_outcomes(
        Validation(
            frame("rating string", ["4", "five"]).repartition(2), checks, trial=True
        )
    )
    assert (outcomes["casts"], outcomes["short"]) == (("warning", None), ("error", 1))


def test_cross_column_and_table_rules_count_failures_without_flagging_rows(frame):
    sales_df = frame(
        "quantity int, price double, total double",
        [(2, 5.0, 10.0), (3, 5.0, 99.0), (None, 5.0, 1.0)],
    )
    checks = [
        cross_column_rule(
            "adds_up",
            ["total", "quantity", "price"],
            "abs(total - quantity * price) > 0.01",
        ),
        table_rule(
            "one_sale_per_price",
            lambda df: df.groupBy("price").count().filter("count > 1"),
        ),
    ]
    assert collect_check_outcomes(Validation(sales_df, checks)) == {
        "adds_up": ("error", 1),
        "one_sale_per_price": ("error", 1),
        "marked_rows": ("passed", 0),
    }


def test_empty_table_passes_validation(people):
    assert set(
        collect_check_outcomes(
            Validation(people.limit(0), [not_null("id"), unique("id")])
        ).values()
    ) == {("passed", 0)}


def test_split_preserves_all_rows_and_lists_rejection_reasons_in_order(
    people, tmp_path
):
    split = split_valid_and_rejected(
        people, [not_null("id"), in_range("age", 0, 120)], tmp_path
    )
    assert (split.rows_checked, split.rows_failed) == (6, 4)
    assert people.exceptAll(
        split.valid.union(split.quarantine.drop("reasons"))
    ).isEmpty()
    assert split.quarantine.filter("age = -5").first().reasons == [
        "id_null",
        "age_range",
    ]


def test_only_numeric_ratings_can_conflict(frame):
    cases = {
        (" 5", "negative"): "high_rating_negative",
        ("2.0", "positive"): "low_rating_positive",
    }
    cases |= dict.fromkeys(
        [
            ("3", "negative"),
            ("five", "negative"),
            ("5", "positive"),
            (None, "positive"),
            ("1", None),
        ]
    )
    conflicts_df = frame("rating string, label string", list(cases)).select(
        rating_conflict(col("rating"), col("label"))
    )
    assert [conflict for (conflict,) in conflicts_df.collect()] == list(cases.values())


def test_all_duplicate_rows_are_flagged_including_hot_keys(frame, either_join):
    df = frame(
        "id int, n int", [(7, 1)] * 300 + [(None, 1), (None, 1), (1, -1), (2, 1)]
    )
    checks = [
        unique("id", mark=True),
        in_range("n", 0, 9),
        table_rule("negative", lambda df: df.filter("n < 0")),
    ]
    validation = Validation(df, checks)
    assert rows(validation.valid_rows()) == [(2, 1)]
    assert rows(validation.marked().filter("NOT validation_failed")) == [(2, 1, False)]
    assert rows(
        validation.findings("id").groupBy("check_name", "id", "affected").count()
    ) == [
        ("negative", None, 1, 1),
        ("range", 1, 1, 1),
        ("unique", None, 2, 2),
        ("unique", 7, 300, 300),
    ]
    assert verdict(validation.report()).first().rows_failed == 303
    assert rows(Validation(df.limit(0), checks).findings("id")) == []
