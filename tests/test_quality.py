import datetime as dt

from pyspark.sql.functions import col

from tablewright.operators.advice import recommend_transforms
from tablewright.operators.quality import find_quality_issues, compute_quality_scores
from tests.comparison import get_physical_plan, rows

AS_OF = dt.datetime(2026, 6, 30, tzinfo=dt.UTC)


def test_each_issue_lowers_its_quality_dimension_score(frame):
    df = frame(
        "name string, price double",
        [("lamp", 1.0)] * 38 + [("Desk ", -900.0), (None, None)],
    )
    assert rows(compute_quality_scores(df, AS_OF)) == [(40, 97, 7, 80, 70, 50, 64)]
    assert rows(find_quality_issues(df)) == [
        ("name", "extra_whitespace", 1),
        ("name", "mixed_casing", 38),
        ("name", "nulls", 1),
        ("price", "extreme_outliers", 1),
        ("price", "negative_values", 1),
        ("price", "nulls", 1),
    ]


def test_small_samples_do_not_lower_consistency_or_accuracy(frame):
    df = frame("name string, price double", [(" a", -1.0), (None, 2.0)])
    assert rows(compute_quality_scores(df, AS_OF), "consistency", "accuracy") == [
        (100, 100)
    ]


def test_empty_table_scores_100_on_all_dimensions(frame):
    assert rows(
        compute_quality_scores(frame("name string, price double, day date", []), AS_OF)
    ) == [(0, *[100] * 6)]


def test_freshness_uses_stalest_column_age_in_whole_days(frame):
    expected_by_age = {90.9: 100, 91.0: 70, 365.9: 70, 366.0: 40, -5.0: 100, None: 100}
    input_rows = [
        (age, None if age is None else AS_OF - dt.timedelta(days=age), AS_OF.date())
        for age in expected_by_age
    ]
    scores_df = compute_quality_scores(
        frame("age double, seen timestamp, day date", input_rows),
        AS_OF,
        {"feed": col("age")},
    )
    assert dict(rows(scores_df, "feed", "freshness")) == expected_by_age


def test_recommends_transform_for_each_issue(frame):
    # The email address is synthetic test data.
    base_rows = [(str(n), "2025-01-01", None, float(n % 3)) for n in range(18)]
    df = frame(
        "count string, day string, note string, size double",
        [
            *base_rows,
            base_rows[0],
            (" 7", None, "jo@mail.example", 99.0),
            ("x", None, None, 1.0),
        ],
    )
    assert rows(
        recommend_transforms(df), "column_name", "step_name", "priority", "affected"
    ) == [
        ("*", "deduplicate", "high", 1),
        ("count", "coerce_number", "medium", 20),
        ("count", "trim", "low", 1),
        ("day", "coerce_date", "medium", 19),
        ("day", "fill_nulls", "medium", 2),
        ("note", "drop_column", "high", 20),
        ("note", "redact_pii", "high", 1),
        ("size", "review_outliers", "medium", 1),
    ]


def test_duplicate_detection_prefilters_by_hash_then_compares_exactly(frame):
    # Spark's hash skips nulls, so the first two rows collide even though they differ.
    colliding_rows = [("x", None), (None, "x"), *[("y", "z")] * 3, *[(None, None)] * 2]
    recommendations_df = recommend_transforms(
        frame(
            "hash string, count string",
            colliding_rows + [(f"a{n}", "b") for n in range(50)],
        )
    )
    assert rows(recommendations_df.filter("step_name = 'deduplicate'"), "affected") == [
        (3,)
    ]
    assert "BroadcastHashJoin LeftSemi" in get_physical_plan(recommendations_df)
