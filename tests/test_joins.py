import random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from tablewright.operators.joins import join_dimension
from tablewright.operators.merging import (
    join_details,
    union_relaxed,
    find_unmatched_keys,
)
from tablewright.operators.overlap import value_overlap
from tablewright.operators.rings import connected_components, find_rings
from tablewright.queries.integration import MONTHLY_CATEGORY_SALES
from tablewright.session import override_settings
from tablewright.sinks.warehouse import Warehouse
from tests.comparison import get_physical_plan, rows


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_join_dimension_matches_standard_join(frame, either_join, how):
    fact_df = frame(
        "key string, amount int",
        [("hot", 1)] * 40 + [("a", 2), ("unknown", 3), (None, 4)],
    )
    dim_df = frame(
        "key string, label string",
        [("hot", "H"), ("a", "A"), ("unused", "U"), (None, "N")],
    )
    assert rows(join_dimension(fact_df, dim_df, ["key"], how)) == rows(
        fact_df.join(dim_df, "key", how)
    )


def test_join_dimension_supports_null_safe_keys(frame, either_join):
    joined_df = join_dimension(
        frame("key int", [None] * 20),
        frame("key bigint, label string", [(None, "N")]),
        ["key"],
        nulls_match=True,
    )
    assert rows(joined_df) == [(None, "N")] * 20


def test_join_dimension_distributes_identical_rows_across_partitions(
    spark, no_broadcasts
):
    fact_df = spark.range(0, 90_000, numPartitions=64).selectExpr(
        "if(id % 3 = 0, 0, id) AS key"
    )
    dim_df = spark.range(90_000).selectExpr("id AS key", "-id AS label")
    with override_settings(
        spark,
        {"spark.sql.shuffle.partitions": "64", "spark.sql.adaptive.enabled": "false"},
    ):
        partition_counts = (
            join_dimension(fact_df, dim_df, ["key"])
            .groupBy(spark_partition_id())
            .agg(F.count("label"))
            .collect()
        )
    assert sum(count for _, count in partition_counts) == 90_000
    assert max(count for _, count in partition_counts) < 9_000


def test_monthly_sales_query_uses_aqe_skew_join(spark, no_broadcasts, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    ids_df = spark.range(0, 90_000, numPartitions=8)
    sales_exprs = [
        "string(id) AS customer_id",
        "id AS quantity",
        "1D AS total",
        "timestamp_seconds(id) AS landed_at",
    ]
    warehouse.load(
        ids_df.selectExpr("string(if(id % 3 = 0, 0, id)) AS product_id", *sales_exprs),
        "sales",
    )
    warehouse.load(
        ids_df.selectExpr("string(id) AS product_id", "'tools' AS category"), "catalog"
    )
    skew_settings = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
    }
    with override_settings(spark, skew_settings):
        result_df = warehouse.sql(MONTHLY_CATEGORY_SALES)
        assert [row.sale_count for row in result_df.collect()] == [90_000]
    assert "skew=true" in get_physical_plan(result_df)


def test_join_details_does_not_duplicate_or_drop_fact_rows(frame):
    sales_df = frame(
        "product_id string, category string",
        [("p", "own"), ("p", "own"), ("q", None), (None, None)],
    )
    catalog_df = frame(
        "product_id string, name string, category string",
        [("p", None, "a"), ("p", "Lamp", "z"), (None, "?", "?")],
    )
    joined_df = join_details(
        sales_df, catalog_df, "product_id", ["name", "category", "absent"]
    )
    assert joined_df.columns == ["product_id", "category", "name", "category_product"]
    assert rows(joined_df, "name", "category_product") == [
        (None, None),
        (None, None),
        ("Lamp", "z"),
        ("Lamp", "z"),
    ]


def test_union_relaxed_widens_types_and_fills_missing_columns(frame):
    union_df = union_relaxed(
        [
            frame("a int, b int", [(1, 2)]),
            frame("b string, a double, c date", [("x", 0.5, None)]),
        ]
    )
    assert union_df.dtypes == [("a", "double"), ("b", "string"), ("c", "date")]
    assert rows(union_df) == [(0.5, "x", None), (1.0, "2", None)]


def test_unmatched_keys_are_counted_per_referencing_table(frame):
    fact_tables = {
        "sold": frame("id string", ["a", "b", "b", " a", None]),
        "rated": frame("id string", ["b", "c"]),
    }
    unmatched_df = find_unmatched_keys(
        fact_tables, frame("id string", ["a", "a", "c\t", None]), "id"
    )
    assert rows(unmatched_df) == [
        (" a", 1, 0, True),
        ("b", 2, 1, False),
        ("c", 0, 1, True),
    ]


@pytest.mark.parametrize("links_per_task", [1_000_000, 40])
def test_connected_components_match_label_propagation(frame, links_per_task):
    rng = random.Random(3)
    chain = rng.sample(range(100), 100)
    pairs = [
        *zip(chain, chain[1:]),
        *[(399, leaf) for leaf in range(300, 399)],
        (500, 500),
        (501, None),
    ]
    pairs += [(rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(90)]
    edges = [(a, b) for a, b in pairs if b is not None and a != b]
    labels = {node: node for edge in edges for node in edge}
    while any(labels[a] != labels[b] for a, b in edges):
        for a, b in edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    assert rows(
        connected_components(frame("a int, b int", pairs), links_per_task)
    ) == sorted(labels.items())


def test_find_rings_links_accounts_transitively_and_ignores_short_texts(
    frame, either_join
):
    posts_df = frame(
        "account string, text string",
        [
            ("é", "first"),
            ("b", "first"),
            ("b", "second"),
            ("c", "second"),
            ("c", None),
            ("c", "hi"),
            ("d", "hi"),
            ("e", "third"),
            ("e", "third"),
        ],
    )
    rings_df = find_rings(posts_df, col("account"), col("text"), min_length=5)
    assert rows(rings_df) == [("b", "b", 3, 2), ("c", "b", 3, 3), ("é", "b", 3, 1)]


def test_single_source_overlap_matches_filtered_full_overlap(spark, either_join):
    tables = {
        "sales": spark.range(3_000).selectExpr(
            "string(id) AS product", "id % 7 AS units", "-double(id) AS price"
        ),
        "stock": spark.range(90).selectExpr(
            "string(nullif(id * 50, 0)) AS item", "id AS held", "id / 2 AS cost"
        ),
    }
    expected_df = (
        value_overlap(tables).filter("source_table = 'stock'").drop("target_values")
    )
    actual_rows = rows(value_overlap(tables, source_table="stock"))
    assert actual_rows == rows(expected_df) and len(actual_rows) == 3
