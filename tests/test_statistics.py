"""Test distributed quantiles and IQR fences against an in-memory, sort-based reference."""

import math
import random
from itertools import zip_longest

import numpy as np
import pytest

from tablewright.operators import statistics
from tablewright.operators.group_fences import (
    compute_group_fences,
    find_group_outliers,
    compute_converged_fences,
)
from tablewright.operators.statistics import QUARTILES, summarize
from tablewright.session import override_settings
from tests.comparison import assert_same_rows, rows

NULL_AND_NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]


def expected_iqr_fences(values):
    sorted_values = sorted(values)
    q1, q3 = (
        sorted_values[math.floor((len(sorted_values) - 1) * probability + 0.5)]
        for probability in QUARTILES
    )
    return q1, q3, q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)


@pytest.fixture
def groups():
    """Return values by key: one large group, one with zero IQR, and several too small for meaningful quartiles."""
    rng = random.Random(7)
    small_groups = {
        f"size {size}": [float(rng.randint(0, 9)) for _ in range(size)]
        for size in range(1, 9)
    }
    return {
        **small_groups,
        None: [round(rng.expovariate(0.1), 1) for _ in range(400)],
        "flat": [2.0] * 30 + [50.0],
    }


@pytest.fixture
def grouped(spark, frame, groups):
    pairs = [
        (key, value)
        for key, values in groups.items()
        for value in [*values, *NULL_AND_NON_FINITE_VALUES]
    ]
    with override_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        yield frame("key string, amount double", [*pairs, ("no values", None)])


@pytest.mark.parametrize("size", [1, 2, 3, 6, 7, 1000])
def test_quartiles_are_exact_at_any_size(frame, size):
    rng = random.Random(size)
    values = [round(rng.gauss(0, 50)) / 4 for _ in range(size)]
    summary = summarize(
        frame("value double", values + NULL_AND_NON_FINITE_VALUES), ["value"], QUARTILES
    )["value"]
    assert (*summary.quantiles.values(), *summary.fences()) == expected_iqr_fences(
        values
    )
    assert (summary.count, summary.minimum, summary.maximum) == (
        size,
        min(values),
        max(values),
    )
    assert (summary.mean, summary.std) == pytest.approx(
        (np.mean(values), np.std(values, ddof=1) if size > 1 else None)
    )


@pytest.mark.parametrize("method", ["nearest", "linear"])
def test_bin_refinement_converges_to_exact_quantiles(spark, monkeypatch, method):
    monkeypatch.setattr(statistics, "BINS_PER_SPLIT", 8)
    df = spark.range(200_001).selectExpr(
        "if(id % 3 = 0, 0.5, exp(hash(id) / 1e8)) AS value"
    )
    probabilities = [0.0, 0.123456, 0.5, 0.75, 1.0]
    expected = np.quantile(
        df.toArrow()["value"].to_numpy(), probabilities, method=method
    )
    assert list(
        summarize(df, ["value"], probabilities, method)["value"].quantiles.values()
    ) == pytest.approx(expected, rel=1e-12)


def test_quartiles_are_exact_for_adjacent_and_extreme_doubles(frame):
    adjacent_values = [1e15 + step / 8 for step in range(101)] + [1.01e15]
    extreme_values = [
        sign * magnitude
        for sign in (-1, 1)
        for magnitude in (0.0, 5e-324, 1e-323, 1.7e308)
    ]
    df = frame(
        "near double, far double", list(zip_longest(adjacent_values, extreme_values))
    )
    quartiles = [
        tuple(summary.quantiles.values())
        for summary in summarize(df, df.columns, QUARTILES).values()
    ]
    assert quartiles == [
        expected_iqr_fences(adjacent_values)[:2],
        expected_iqr_fences(extreme_values)[:2],
    ]


def test_column_without_finite_values_has_no_statistics(frame):
    summary = summarize(
        frame("value double", NULL_AND_NON_FINITE_VALUES), ["value"], QUARTILES
    )["value"]
    assert (summary.count, summary.mean, summary.quantiles, summary.varies) == (
        0,
        None,
        {},
        False,
    )


def test_unknown_quantile_method_is_rejected(frame):
    with pytest.raises(ValueError, match="midpoint"):
        summarize(frame("value double", []), ["value"], QUARTILES, "midpoint")


def test_group_fences_are_exact_when_group_spans_partitions(grouped, groups):
    expected = [
        (key, len(values), *expected_iqr_fences(values))
        for key, values in groups.items()
    ]
    assert_same_rows(compute_group_fences(grouped, ["key"], "amount"), expected)


def test_outliers_are_detected_per_group(frame, either_join):
    low_amounts = [*map(float, range(1, 12)), 90.0]
    high_amounts = [*map(float, range(85, 97))]
    pairs = [
        (key, value)
        for key, values in {
            "cheap": low_amounts,
            "dear": high_amounts,
            None: low_amounts,
            "few": low_amounts[-5:],
        }.items()
        for value in values
    ]
    assert rows(
        find_group_outliers(
            frame("key string, amount double", pairs), ["key"], "amount"
        ),
        "key",
        "amount",
    ) == [("cheap", 90.0)]


@pytest.mark.parametrize("values_per_task", [1_000_000, 3])
def test_iterative_outlier_removal_matches_in_single_task_and_distributed_modes(
    grouped, groups, values_per_task
):
    expected = []
    for key, values in groups.items():
        remaining, iterations = values, 0
        while True:
            *_, lower, upper = expected_iqr_fences(remaining)
            inliers = [value for value in remaining if lower <= value <= upper]
            if inliers == remaining:
                break
            remaining, iterations = inliers, iterations + 1
        expected.append(
            (
                key,
                iterations,
                len(remaining),
                len(values) - len(remaining),
                lower,
                upper,
            )
        )
    assert max(row[1] for row in expected) > 1
    assert_same_rows(
        compute_converged_fences(
            grouped, ["key"], "amount", values_per_task=values_per_task
        ),
        expected,
    )
