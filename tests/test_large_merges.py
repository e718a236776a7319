"""Tests for keyed table merges and reads when the key set exceeds the broadcast threshold."""

import random

import pytest

from tablewright.frames import write_observed
from tablewright.operators import joins
from tablewright.scratch import stage
from tablewright.session import override_settings
from tablewright.sinks import keyed_table
from tablewright.sinks.keyed_table import KeyedTable, MergeCounts
from tests.comparison import get_physical_plan, rows

VERSIONED_SCHEMA = "key string, version int, note string"


@pytest.fixture
def table(spark, tmp_path):
    with override_settings(
        spark,
        {joins.BROADCAST_SETTING: "512", "spark.sql.autoBroadcastJoinThreshold": "-1"},
    ):
        yield KeyedTable(spark, tmp_path, VERSIONED_SCHEMA, ["key"], ["version"])


def test_large_merge_shuffles_once_without_sort_merge_join(table, frame, monkeypatch):
    plans = []

    def capture_plan_and_write(df, write, **metrics):
        plans.append(get_physical_plan(df))
        return write_observed(df, write, **metrics)

    table.merge(frame(VERSIONED_SCHEMA, [(str(key), 1, "old") for key in range(100)]))
    monkeypatch.setattr(keyed_table, "write_observed", capture_plan_and_write)
    assert table.merge(
        frame(VERSIONED_SCHEMA, [(str(key), 2, None) for key in range(90, 150)])
    ) == MergeCounts(50, 10)
    assert [
        plans[0].count(operator)
        for operator in ("SortMergeJoin", "REBALANCE", "rangepartitioning")
    ] == [0, 0, 1]


@pytest.mark.parametrize("busy_key_rows", [1, 1_000])
def test_large_merges_keep_max_row_per_key(table, frame, monkeypatch, busy_key_rows):
    monkeypatch.setattr(keyed_table, "_BUSY_KEY_ROWS", busy_key_rows)
    rng = random.Random(2)
    keys = [None, *map(str, range(600))]
    expected = {}
    first_batch, second_batch = (
        [
            (key, rng.randrange(3), rng.choice("ab"))
            for key in [None, *rng.choices(keys, k=500)]
        ]
        for _ in range(2)
    )
    for batch in (first_batch, second_batch, first_batch):
        previous = dict(expected)
        for key, *values in batch:
            expected[key] = max(values, expected.get(key, values))
        updated_count = sum(expected[key] != values for key, values in previous.items())
        assert table.merge(frame(VERSIONED_SCHEMA, batch)) == MergeCounts(
            len(expected) - len(previous), updated_count
        )
    for lookup_keys, actual_df in [
        (keys, table.read()),
        (keys[:300], table.read(frame("key string", keys[:300]))),
    ]:
        assert rows(actual_df) == rows(
            frame(
                VERSIONED_SCHEMA,
                [(key, *expected[key]) for key in lookup_keys if key in expected],
            )
        )


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    fact_df = spark.range(20_000).selectExpr("nullif(id, 0) AS key")
    staged_keys = stage(fact_df.filter("key IS NULL OR key % 20 = 0"))
    candidate_rows = set(rows(joins.prefilter_by_keys(fact_df, staged_keys, ["key"])))
    assert (
        candidate_rows >= set(rows(staged_keys.frame)) and len(candidate_rows) < 1_300
    )
