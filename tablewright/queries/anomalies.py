"""Anomaly detection queries for sales and reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, lower

from tablewright.functions.dates import utc_date
from tablewright.functions.text import trim_whitespace
from tablewright.models.judgements import explain_findings
from tablewright.models.offline import bulk_order_triage_provider
from tablewright.models.router import ModelRouter
from tablewright.operators import anomalies
from tablewright.operators.anomalies import AnomalyScan, BusinessRule
from tablewright.operators.group_fences import find_group_outliers
from tablewright.operators.rings import find_rings
from tablewright.operators.statistics import QUARTILES, summarize
from tablewright.plans.sales import BUSINESS_RULES
from tablewright.queries.inputs import (
    read_distinct_reviews,
    sales,
    create_scratch_output,
)
from tablewright.scratch import stage
from tablewright.session import run_concurrently
from tablewright.tables import open_table

AMOUNTS = ("quantity", "unit_price", "total")
_CLASSIFICATION_COLUMNS = ("anomaly_type", "severity", "confidence")


def zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales amounts more than three standard deviations from their column's mean."""
    findings = _zscore_scan(sales(spark, data_dir)).findings("transaction_id")
    return findings.select(
        "transaction_id", "column_name", "observed", "z_score", *_CLASSIFICATION_COLUMNS
    )


def iqr_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales amounts outside the IQR fences that the z-score rule does not flag."""
    sales_df = sales(spark, data_dir)
    findings = AnomalyScan(
        sales_df, anomalies.iqr_rules(summarize(sales_df, AMOUNTS, QUARTILES))
    ).findings("transaction_id")
    return findings.select(
        "transaction_id",
        "column_name",
        "observed",
        "lower_fence",
        "upper_fence",
        "severity",
        "confidence",
    )


def business_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatched totals, large cash payments and negative amounts. A rule on an unknown column only warns."""
    sales_df = sales(spark, data_dir)
    rules = [
        *BUSINESS_RULES,
        BusinessRule("deep_discount", "discount_pct > 50", "discount_pct"),
    ]
    scan = AnomalyScan(
        sales_df,
        [
            *anomalies.compile_business_rules(sales_df, rules),
            *anomalies.negative_value_rules(AMOUNTS),
        ],
    )
    findings = scan.findings("transaction_id", "landed_at")
    return findings.select(
        "transaction_id",
        "landed_at",
        "rule_name",
        "column_name",
        *_CLASSIFICATION_COLUMNS
    )


def duplicate_content_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reviews that duplicate another review's content under a different ID."""
    reviews = stage(
        open_table(spark, data_dir, "product_reviews").distinct(), "distinct-reviews"
    ).frame
    findings = anomalies.find_duplicate_content(reviews, "review_id")
    return findings.select(
        "review_id",
        col("first_id").alias("first_review_id"),
        "group_size",
        *_CLASSIFICATION_COLUMNS
    )


def anomaly_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every anomaly rule over the sales, export the findings, and count them by rule, column and severity."""
    sales_df = sales(spark, data_dir)
    output = create_scratch_output(spark, "anomalies")
    scan = anomalies.scan_anomalies(sales_df, business_rules=BUSINESS_RULES)
    findings = output.save_report(
        scan.findings("transaction_id", "landed_at"), "findings"
    )
    run_concurrently(
        spark,
        lambda: output.export(findings, "findings.csv"),
        lambda: output.save_report(
            anomalies.count_by_severity(findings), "severity_totals"
        ),
    )
    return anomalies.count_findings(findings).withColumn(
        "total_rows", lit(scan.total_rows).cast("long")
    )


def date_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales whose date is unparseable, invalid, or later than their ingestion date."""
    flagged_df = anomalies.find_invalid_dates(
        sales(spark, data_dir), "txn_date", utc_date(col("landed_at"))
    )
    return flagged_df.select(
        "transaction_id", "txn_date", "parsed_date", "problem", "days_ahead"
    )


def null_pattern_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales with an unusually high null count and list their null columns."""
    flagged_df = anomalies.find_sparse_rows(sales(spark, data_dir))
    return flagged_df.select(
        "transaction_id", "landed_at", "null_count", "null_columns", "z_score"
    )


def per_product_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales whose total is outside the exact IQR fences for their product."""
    totals = sales(spark, data_dir).select("transaction_id", "product_id", "total")
    flagged_df = find_group_outliers(totals, ["product_id"], "total")
    return flagged_df.withColumnRenamed("group_size", "product_rows")


def approx_iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute IQR fences from approximate quartiles of each sales amount column, with exact outlier counts."""
    return anomalies.count_iqr_outliers(sales(spark, data_dir), AMOUNTS)


def anomaly_explanations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the z-score findings with a model's explanation and recommended action, based on the full sale record."""
    sales_df = sales(spark, data_dir)
    explained_df = explain_findings(
        _zscore_scan(sales_df).findings(*sales_df.columns),
        ModelRouter(bulk_order_triage_provider()),
    )
    return explained_df.select(
        "transaction_id",
        "column_name",
        "observed",
        *_CLASSIFICATION_COLUMNS,
        "recommended_action",
        "explanation"
    )


def fake_review_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of email accounts linked by posting identical long reviews."""
    reviews = read_distinct_reviews(spark, data_dir, "email", "review_text").filter(
        col("email").contains("@")
    )
    rings = find_rings(
        reviews,
        lower(trim_whitespace(col("email"))),
        trim_whitespace(col("review_text")),
    )
    return rings.withColumnRenamed("post_count", "review_count")


def _zscore_scan(sales_df: DataFrame) -> AnomalyScan:
    return AnomalyScan(sales_df, anomalies.zscore_rules(summarize(sales_df, AMOUNTS)))
