"""Tests for the physical plan properties that determine how operators scale to large tables."""

import datetime as dt
import re

import pytest
from pyspark.sql.functions import col, lit

from tablewright.operators import pii
from tablewright.operators.anomalies import AnomalyScan, iqr_rules, zscore_rules
from tablewright.operators.cleaning import clean
from tablewright.operators.dedup import keep_first
from tablewright.operators.invoices import validate_invoices
from tablewright.operators.joins import BROADCAST_SETTING, join_dimension
from tablewright.operators.profiling import approx_profile, score_columns
from tablewright.operators.quality import compute_quality_scores
from tablewright.operators.statistics import QUARTILES, summarize
from tablewright.operators.validation import Validation
from tablewright.plans.sales import ROW_CHECKS
from tablewright.queries import quality
from tablewright.session import override_settings
from tablewright.sources import api, delimited, html
from tablewright.tables import INVENTORY_RECORD_SCHEMA, open_table
from tests.comparison import get_physical_plan, rows


@pytest.fixture
def table(spark, data_dir):
    return lambda name: open_table(spark, data_dir, name)


def count_plan_nodes(df, node_pattern):
    return len(
        re.findall(rf"^\(\d+\) {node_pattern}", get_physical_plan(df), re.MULTILINE)
    )


def get_scanned_columns(df):
    return set(
        re.findall(
            r"(\w+):", " ".join(re.findall(r"ReadSchema: (.*)", get_physical_plan(df)))
        )
    )


def test_row_wise_operators_avoid_shuffles_and_python_udfs(table):
    row_wise_dfs = [
        clean(
            table("store_transactions"), deduplicate=False, date_columns=["txn_date"]
        ),
        pii.redact(table("product_reviews")),
        pii.find_entities(table("product_reviews")),
        validate_invoices(table("invoice_records"), "record_id"),
        delimited.read_records(table("landed_files"), ["total"]),
        html.extract_table_rows(table("fetched_responses"), ["url"]),
    ]
    for df in row_wise_dfs:
        assert (
            count_plan_nodes(df, "Scan"),
            count_plan_nodes(df, r"\w*(Exchange|Python|Arrow)"),
        ) == (1, 0)


def test_reports_share_scans_across_columns(table):
    sales_df = table("store_transactions")
    for report_df in (
        score_columns(sales_df),
        approx_profile(sales_df),
        Validation(sales_df, ROW_CHECKS).report(),
    ):
        assert count_plan_nodes(report_df, "Scan parquet") == 1
    assert (
        count_plan_nodes(
            compute_quality_scores(sales_df, dt.datetime(2026, 1, 1)), "Scan parquet"
        )
        == 2
    )


def test_outlier_rules_use_single_scan_with_column_pruning(table):
    sales_df = table("store_transactions")
    summaries = summarize(sales_df, ["quantity", "total"], QUARTILES)
    findings_df = AnomalyScan(
        sales_df, zscore_rules(summaries) + iqr_rules(summaries)
    ).findings("transaction_id")
    assert get_scanned_columns(findings_df) == {"transaction_id", "quantity", "total"}
    assert (
        count_plan_nodes(findings_df, "Scan"),
        count_plan_nodes(findings_df, r"\w*Exchange"),
    ) == (1, 0)


def test_deduplication_uses_partial_aggregation_before_shuffle(table):
    deduplicated_df = keep_first(
        table("store_transactions"), ["product_id"], ["landed_at"]
    )
    assert (
        "partial_min" in get_physical_plan(deduplicated_df)
        and count_plan_nodes(deduplicated_df, "Window") == 0
    )


def test_api_source_pushes_down_filter_and_parses_json_once(table):
    pages_df = api.parse_pages(table("fetched_responses"), INVENTORY_RECORD_SCHEMA)
    plan = get_physical_plan(api.explode_page_records(api.get_latest_pages(pages_df)))
    assert (
        "EqualTo(content_type,application/json)" in plan
        and plan.count("parseJson") == 1
    )


def test_dimension_broadcast_uses_in_memory_size_not_disk_size(spark):
    fact_df = spark.range(100).toDF("key")
    compressible_dim_df = spark.range(2_000).select(
        col("id").alias("key"), lit("x" * 1_000).alias("text")
    )
    for threshold, expected_shuffle_joins in [(10**7, 0), (10**6, 1)]:
        with override_settings(spark, {BROADCAST_SETTING: str(threshold)}):
            assert (
                count_plan_nodes(
                    join_dimension(fact_df, compressible_dim_df, ["key"]),
                    "SortMergeJoin",
                )
                == expected_shuffle_joins
            )


def test_dataset_advice_does_not_recompute_sales_join_per_scan(
    spark, frame, no_broadcasts, monkeypatch, tmp_path
):
    sales_df = frame(
        "transaction_id string, product_id string",
        [("t1", "p"), ("t2", "p"), ("t3", None)],
    )
    sales_df.write.parquet(str(tmp_path / "store_transactions.parquet"))
    catalog_df = frame("product_id string, product_name string", [("p", "Lamp")])
    catalog_df.write.parquet(str(tmp_path / "product_catalog.parquet"))
    monkeypatch.setattr(quality, "advise_with_model", lambda summary_df, *_: summary_df)
    summary_df = quality.model_dataset_advice(spark, str(tmp_path))
    assert not any("store_transactions" in path for path in summary_df.inputFiles())
    name_summary_df = summary_df.filter("column_name = 'product_name'")
    assert rows(name_summary_df, "row_count", "null_count", "samples") == [
        (3, 1, ["Lamp", "Lamp"])
    ]
