import datetime as dt
import math

from pyspark.sql.functions import lit

from tablewright.operators import anomalies
from tablewright.operators.anomalies import BusinessRule, scan_anomalies
from tests.comparison import rows


def collect_findings(df, **options):
    return rows(
        scan_anomalies(df, **options).findings(),
        "rule_name",
        "column_name",
        "observed",
        "severity",
    )


def test_small_sample_outlier_is_detected_only_by_iqr(frame):
    assert collect_findings(
        frame("value int", [10, 11, 12, 10, 11, 13, 12, 10, 11, 1000])
    ) == [("iqr", "value", 1000.0, "warning")]


def test_z_score_outlier_is_not_also_reported_by_iqr(frame):
    values = [*[1.0, 2.0, 3.0] * 40, 500.0, 500.0, None, math.nan, math.inf]
    assert (
        collect_findings(frame("value double", values))
        == [("zscore", "value", 500.0, "critical")] * 2
    )


def test_negative_values_are_flagged_only_for_amount_like_column_names(frame):
    df = frame(
        "price double, offset double", [(10.0, -1.0), (-5.0, -1.0), (None, None)]
    )
    assert collect_findings(df) == [("negative_value", "price", -5.0, "critical")]


def test_empty_constant_and_string_only_tables_have_no_findings(frame):
    for df in (
        frame("value double", []),
        frame("value double", [0.1] * 30),
        frame("name string", ["a"]),
    ):
        findings_df = scan_anomalies(df).findings()
        assert rows(anomalies.count_by_severity(findings_df)) == [(0, 0, 0, 0)]


def test_invalid_business_rules_are_skipped_with_warning(frame, caplog):
    rules = [
        BusinessRule("typo", "amout > 1"),
        BusinessRule("syntax", "size >"),
        BusinessRule("big", "size > 1", "size"),
    ]
    assert collect_findings(frame("size int", [1, 2, None]), business_rules=rules) == [
        ("big", "size", 2.0, "warning")
    ]
    assert "typo" in caplog.text and "syntax" in caplog.text


def test_trial_run_skips_rule_that_divides_by_zero(frame, caplog):
    rules = [
        BusinessRule("ratio", "10 / size > 1"),
        BusinessRule("big", "size > 1", "size"),
    ]
    assert collect_findings(
        frame("size int", [0, 2]), business_rules=rules, trial=True
    ) == [("big", "size", 2.0, "warning")]
    assert "DIVIDE_BY_ZERO" in caplog.text


def test_duplicate_content_is_flagged_only_when_rare(frame, either_join):
    duplicate_rows = [(1, "same", None), (2, "same", None)]
    unique_rows = [(post_id, f"text {post_id}", "x") for post_id in range(3, 22)]
    schema = "post_id int, text string, author string"
    flagged_df = scan_anomalies(frame(schema, duplicate_rows + unique_rows)).flagged()
    assert flagged_df.columns == ["post_id", "text", "author", "anomaly_flag"]
    assert rows(flagged_df.filter("anomaly_flag = 'anomaly'"), "post_id") == [
        (1,),
        (2,),
    ]
    assert anomalies.find_duplicate_content(
        frame(schema, duplicate_rows + unique_rows[1:]), "post_id"
    ).isEmpty()


def test_content_column_selection_requires_id_and_two_other_columns(frame):
    assert anomalies.select_content_columns(
        frame("ID int, a string, n double, b date", [])
    ) == ["a", "b"]
    assert (
        anomalies.select_content_columns(frame("paid string, a string, b string", []))
        == []
    )
    assert anomalies.select_content_columns(
        frame("code string, a string, b string", []), ["code"]
    ) == ["a", "b"]


def test_sparse_rows_list_their_null_columns(frame):
    df = frame("a int, b string, c string", [(1, "", "N/A")] * 30 + [(None, "x", None)])
    assert rows(anomalies.find_sparse_rows(df), "null_count", "null_columns") == [
        (2, ["a", "c"])
    ]
    assert anomalies.find_sparse_rows(df.filter("a = 1")).isEmpty()


def test_nulls_are_counted_across_hundreds_of_columns(spark):
    wide_df = spark.range(30).selectExpr(
        *[f"nullif(id, 0) AS c{i}" for i in range(600)]
    )
    assert rows(anomalies.find_sparse_rows(wide_df), "null_count") == [(600,)]


def test_dates_are_validated_against_reference_date(frame):
    df = frame("day string", ["2025-01-10", " 01/12/2025", "2025-02-30", "", None])
    flagged_df = anomalies.find_invalid_dates(df, "day", lit(dt.date(2025, 1, 10)))
    assert rows(flagged_df, "day", "problem", "days_ahead") == [
        ("", "invalid", None),
        (" 01/12/2025", "future", 2),
        ("2025-02-30", "invalid", None),
    ]


def test_outlier_count_is_zero_when_iqr_is_zero(frame):
    df = frame("flat int, short int", [(5, 1)] + [(5, None)] * 20 + [(900, None)])
    assert rows(anomalies.count_iqr_outliers(df, df.columns)) == [
        ("flat", 22, 5.0, 5.0, 5.0, 5.0, 0, 0)
    ]
    assert anomalies.count_iqr_outliers(df, ["short"]).isEmpty()
