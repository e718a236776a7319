import datetime as dt
import math
import statistics
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, spark_partition_id

from tablewright.operators import cells, profiling
from tablewright.operators.overlap import find_relationships, value_overlap
from tablewright.operators.running_profile import IncrementalProfile
from tablewright.operators.schema_matching import apply_mapping, match_schemas
from tablewright.session import override_settings
from tests.comparison import collect_by_key, get_physical_plan, rows


def test_profiles_numeric_and_string_columns(frame):
    df = frame(
        "n double, s string",
        [(10.0, "é"), (30.0, ""), (50.0, "N/A"), (math.inf, "N/A"), (math.nan, None)],
    )
    profile = collect_by_key(profiling.profile_columns(df), "column_name")
    assert profile["n"][1:] == (
        "double",
        5,
        0,
        0.0,
        5,
        100.0,
        10.0,
        50.0,
        30.0,
        20.0,
        100,
    )
    assert profile["s"][1:] == ("string", 5, 1, 20.0, 4, 80.0, 0.0, 3.0, None, None, 95)


def test_distinct_counts_preserve_precision_across_data_types(frame):
    timestamp = dt.datetime(2025, 1, 1, tzinfo=dt.UTC)
    base_row = (
        2**60,
        timestamp,
        Decimal("1.10"),
        True,
        b"\xff",
        ["a, b"],
        {"k": 1},
        dt.date(2025, 1, 1),
    )
    similar_row = (
        2**60 + 1,
        timestamp.replace(microsecond=1),
        Decimal("1.11"),
        False,
        b"\xfe",
        ["a", "b"],
        {"k": 2},
        dt.date(2025, 1, 2),
    )
    schema = "a bigint, b timestamp, c decimal(5,2), d boolean, e binary, f array<string>, g map<string,int>, h date"
    df = frame(schema, [base_row, base_row, similar_row, (None,) * 8])
    assert set(rows(profiling.profile_columns(df), "null_count", "unique_count")) == {
        (1, 3)
    }
    assert set(rows(profiling.approx_profile(df), "null_count", "approx_unique")) == {
        (1, 3)
    }


def test_scores_penalize_nulls_and_low_cardinality(spark):
    null_exprs = [
        f"if(id < {null_count}, NULL, id) AS gaps_{null_count}"
        for null_count in (10, 11, 41, 101)
    ]
    scores_df = profiling.score_columns(
        spark.range(200).selectExpr(*null_exprs, "1 AS constant")
    )
    expected = {
        "gaps_10": 100,
        "gaps_11": 95,
        "gaps_41": 85,
        "gaps_101": 70,
        "constant": 90,
    }
    assert dict(rows(scores_df, "column_name", "quality_score")) == expected
    assert rows(profiling.score_dataset(scores_df)) == [(200, 5, 88, "gaps_101", 70)]


def test_empty_table_profile_includes_all_columns_and_scores_100(frame):
    profile_df = profiling.profile_columns(frame("b int, a string", []))
    assert rows(profile_df, "column_name", "unique_count", "null_pct", "min_value") == [
        ("a", 0, 0.0, None),
        ("b", 0, 0.0, None),
    ]
    assert rows(profiling.score_dataset(profile_df)) == [(0, 2, 100, "a", 100)]


def test_samples_skip_nulls_and_duplicates(frame):
    df = frame(
        "id int, rare string",
        [(0, None)] * 50 + [(n, "x" if n % 400 == 0 else None) for n in range(1, 1000)],
    )
    expected = [("id", n + 1, n, str(n)) for n in range(5)] + [
        ("rare", 1, 400, "x"),
        ("rare", 2, 800, "x"),
    ]
    assert rows(profiling.sample_values(df, "id")) == expected


def test_semantic_type_inference_requires_90_percent_match(frame):
    columns = {
        "email": ["a@shop.example"] * 9 + ["a@"],
        "date": [" 07-Mar-2025"] * 10,
        "number": ["1.5"] * 5 + [""] * 5,
        "id": [f"TX-{n}" for n in range(10)],
        "category": ["1"] * 8 + ["x"] * 2,
        "free_text": [f"note {n}" for n in range(10)],
        "empty": [None, " "] * 5,
    }
    df = frame(
        ", ".join(f"{name} string" for name in columns), list(zip(*columns.values()))
    )
    types_df = profiling.infer_semantic_types(df, max_categories=5)
    assert rows(types_df, "column_name", "semantic_type") == sorted(
        zip(columns, columns)
    )
    assert profiling.infer_semantic_types(frame("n int", [1])).isEmpty()


def test_reprocessing_period_overwrites_only_its_summary(spark, frame, tmp_path):
    def record_batch(batch_rows):
        incremental_profile.record(
            frame("month string, amount double", batch_rows), col("month"), ["amount"]
        )

    incremental_profile = IncrementalProfile(spark, tmp_path / "profile")
    amounts = [1e9 + 1, 1e9 + 2, 1e9 + 2, 1e9 + 6]
    record_batch([("01", None), ("02", amounts[0]), ("02", amounts[1]), ("03", -7.0)])
    record_batch([("03", amounts[2]), ("03", amounts[3])])
    profile = collect_by_key(incremental_profile.cumulative(), "period")
    assert profile["01"][2:] == (1, 1, 0, None, None, None, None)
    assert profile["03"][2:] == pytest.approx(
        (
            5,
            1,
            3,
            amounts[0],
            amounts[3],
            statistics.mean(amounts),
            statistics.stdev(amounts),
        )
    )


def test_relationships_are_directed_and_ignore_padding_and_blanks(frame):
    sales_df = frame(
        "product string, blank string", [("a ", ""), ("a", ""), ("b", None), ("", " ")]
    )
    catalog_df = frame(
        "id string, twin string",
        [
            (product_id, product_id.upper())
            for product_id in ["a", "b", "c", "d", "e", ""]
        ],
    )
    relationships_df = find_relationships(
        {"sales": sales_df, "catalog": catalog_df, "numbers": frame("n int", [1])}
    )
    assert rows(relationships_df) == [
        ("sales", "product", "catalog", "id", 2, 5, 2, 1.0)
    ]


def test_overlap_handles_more_columns_than_fit_in_64_bit_mask(spark):
    wide_df = spark.range(3).selectExpr(*[f"id + {10 * n} AS c{n}" for n in range(70)])
    overlap_df = value_overlap(
        {
            "wide": wide_df,
            "narrow": spark.range(2).selectExpr("id + 630 AS a", "id + 692 AS b"),
        }
    )
    assert rows(
        overlap_df.filter("source_table = 'narrow'"),
        "source_column",
        "target_column",
        "containment",
    ) == [
        ("a", "c63", 1.0),
        ("b", "c69", 0.5),
    ]


def test_schemas_are_matched_one_to_one_by_name_and_values(frame):
    source_df = frame(
        "code string, cust_name string, weight double",
        [("P1", "Ada", 1.0), ("P2", None, 2.0)],
    )
    target_df = frame(
        "product_id string, customer_name string, units bigint",
        [("P1", "Ada", 1), ("P2", "Bo", 2)],
    )
    match = match_schemas(source_df, target_df)
    expected = [
        ("code", "product_id", True),
        ("cust_name", "customer_name", True),
        ("weight", None, False),
    ]
    assert rows(match.matches, "source_column", "target_column", "accepted") == expected
    assert match.unmapped_targets == ["units"]
    assert apply_mapping(source_df, match.mapping).columns == [
        "product_id",
        "customer_name",
        "weight",
    ]


def test_mapping_allows_name_swaps_and_rejects_collisions(frame):
    df = frame("a int, b int, c int", [])
    assert apply_mapping(
        df, [("a", "b", 0.5), ("b", "a", 1.0), ("c", "d", 0.49), ("x", "c", 1.0)]
    ).columns == ["b", "a", "c"]
    with pytest.raises(ValueError, match="name c"):
        apply_mapping(df, [("a", "C", 0.9)])


def test_scores_stay_exact_above_per_task_value_limit(spark):
    df = spark.range(6_000).selectExpr(
        "id",
        "id % 3 AS few",
        "CASE id % 4 WHEN 0 THEN 'busy' WHEN 1 THEN string(id) WHEN 2 THEN '' END AS skewed",
        "CASE id % 500 WHEN 0 THEN -0D WHEN 1 THEN 0D WHEN 2 THEN double('NaN') WHEN 3 THEN null ELSE id END AS real",
        "CASE WHEN id = 1 THEN -0D WHEN id % 2 = 0 THEN 0D ELSE id END AS zeros",
    )
    expected = rows(profiling.score_columns(df))
    with override_settings(spark, {cells.TASK_VALUES_SETTING: "100"}):
        assert rows(profiling.score_columns(df)) == expected


def test_value_counts_repartitions_before_aggregating(spark):
    with override_settings(spark, {cells.TASK_VALUES_SETTING: "500"}):
        counts_df = cells.value_counts(spark.range(0, 20_000, numPartitions=1), ["id"])
    plan = get_physical_plan(counts_df).split("\n\n")[0]
    assert plan.rindex("HashAggregate") < plan.index("Exchange")
    partition_sizes = [
        count for _, count in counts_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 750
