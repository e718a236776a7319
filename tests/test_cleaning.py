import datetime as dt
import math

import pytest

from tablewright.operators import cleaning
from tablewright.operators.dedup import distinct_rows, keep_first, keep_last
from tests.comparison import rows


def test_dedup_runs_before_trim_so_padded_duplicates_remain(frame):
    df = frame(
        "a int, b string",
        [(1, "x"), (1, "x"), (1, "x\xa0"), (None, None), (None, None)],
    )
    assert rows(cleaning.clean(df)) == [(None, None), (1, "x"), (1, "x")]


def test_fill_runs_before_parsing_so_unparseable_values_stay_null(frame):
    df = frame(
        "price string, day string",
        [(" 10.5", "03/07/2025"), ("invalid", "soon"), (None, None)],
    )
    cleaned_df = cleaning.clean(
        df, fill={"price": "0"}, number_columns=["price"], date_columns=["day"]
    )
    assert rows(cleaned_df) == [(None, None), (0.0, None), (10.5, dt.date(2025, 3, 7))]


def test_missing_and_already_typed_columns_are_skipped(frame):
    df = frame("a int", [1])
    cleaned_df = cleaning.clean(
        df,
        remove_columns=["x"],
        fill={"x": 0},
        number_columns=["x", "a"],
        date_columns=["x", "a"],
    )
    assert cleaned_df.dtypes == df.dtypes


def test_handles_column_names_with_dots_and_backticks(frame):
    df = frame("a string, b double", [(" x ", None)]).toDF("TILL NO.", "odd`name")
    assert rows(cleaning.clean(df, fill={"odd`name": 1.0}, max_null_fraction=1.0)) == [
        ("x", 1.0)
    ]
    assert cleaning.normalize_column_names(df).columns == ["till_no", "odd_name"]


def test_drops_only_columns_strictly_above_max_null_fraction(frame):
    df = frame(
        "a int, b int, c int",
        [(1, None, 1), (2, None, None), (3, None, None), (4, 1, 4)],
    )
    assert cleaning.clean(df, max_null_fraction=0.5).columns == ["a", "c"]
    assert cleaning.clean(df.limit(0), max_null_fraction=0.0).columns == df.columns


def test_fill_value_type_mismatch_fails_fast(frame):
    with pytest.raises(TypeError, match="quantity"):
        cleaning.fill_nulls(frame("quantity bigint", [None]), {"quantity": "none"})


def test_median_fill_interpolates_and_skips_all_null_columns(frame):
    df = frame(
        "age double, fare double",
        [(1.0, None), (2.0, None), (4.0, None), (90.0, None), (None, None)],
    )
    assert (3.0, None) in rows(cleaning.fill_with_median(df, ["age", "fare"]))


def test_coercion_distinguishes_invalid_from_missing_values(frame):
    flagged_df = cleaning.coerce_and_flag_invalid(
        frame("rating string", ["\t4", "five", None]), {"rating": "rejected"}, {}
    )
    assert rows(flagged_df) == [(None, False), (None, True), (4.0, False)]


def test_outlier_removal_drops_nulls_unless_keep_nulls_is_set(frame):
    df = frame(
        "value double, blank double",
        [(value, None) for value in [1.0, 2.0, 3.0, 4.0, 5.0, 100.0, None, math.nan]],
    )
    inliers = [(1.0,), (2.0,), (3.0,), (4.0,), (5.0,)]
    assert (
        rows(cleaning.remove_iqr_outliers(df, ["value", "blank", "absent"]), "value")
        == inliers
    )
    assert rows(
        cleaning.remove_iqr_outliers(df, ["value"], keep_nulls=True), "value"
    ) == [(None,), *inliers]


def test_dedup_keeps_rows_intact_and_is_independent_of_partitioning(frame):
    df = frame(
        "key string, note string, seen int",
        [("a", "z", 1), ("a", None, 1), ("a", "b", 2), (None, "n", 5), (None, "n", 5)],
    )
    for partitioned_df in (df.coalesce(1), df.repartition(4)):
        assert rows(keep_first(partitioned_df, ["key"], ["seen"], "dropped")) == [
            (None, "n", 5, 1),
            ("a", None, 1, 2),
        ]
    assert rows(keep_last(df, ["key"], ["seen"])) == [(None, "n", 5), ("a", "b", 2)]
    assert len(rows(cleaning.clean(df, duplicate_keys=["key"]))) == 2


def test_rows_with_maps_can_be_deduplicated(frame):
    df = frame(
        "id int, tags map<string,int>",
        [(1, {"a": 1, "b": 2}), (1, {"b": 2, "a": 1}), (1, {"a": 1}), (1, None)],
    )
    deduplicated_df = distinct_rows(df)
    assert deduplicated_df.dtypes == df.dtypes and deduplicated_df.count() == 3
