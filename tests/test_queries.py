"""Check each built-in query against its DuckDB SQL equivalent, a brute-force reference, or its guaranteed bounds."""

import json

import pytest
from pyspark.sql.functions import col, size

from tablewright.queries import (
    anomalies,
    anomalies_sql,
    cleaning,
    cleaning_sql,
    integration,
    integration_sql,
    invoices,
    invoices_sql,
    landed_files,
    landed_files_sql,
    model_calls,
    model_calls_sql,
    operations,
    operations_sql,
    privacy,
    privacy_sql,
    profiling,
    profiling_sql,
    quality,
    quality_sql,
    reviews,
    reviews_sql,
    validation,
    validation_sql,
)
from tests.comparison import assert_same_rows, collect_by_key

FULL_SQL_EQUIVALENTS = {
    anomalies.anomaly_report: anomalies_sql.FINDING_COUNTS,
    anomalies.business_rule_violations: anomalies_sql.RULE_VIOLATIONS,
    anomalies.date_anomalies: anomalies_sql.INVALID_DATES,
    anomalies.duplicate_content_reviews: anomalies_sql.DUPLICATE_REVIEWS,
    anomalies.fake_review_rings: anomalies_sql.REVIEW_RINGS,
    anomalies.iqr_outliers: anomalies_sql.IQR_OUTLIERS,
    anomalies.null_pattern_anomalies: anomalies_sql.SPARSE_SALES,
    anomalies.per_product_outliers: anomalies_sql.PRODUCT_OUTLIERS,
    anomalies.zscore_outliers: anomalies_sql.ZSCORE_OUTLIERS,
    cleaning.clean_transactions: cleaning_sql.CLEAN_TRANSACTIONS,
    cleaning.coerce_review_types: cleaning_sql.COERCED_REVIEWS,
    cleaning.dedup_keep_first: cleaning_sql.FIRST_PURCHASES,
    cleaning.drop_sparse_columns: cleaning_sql.SPARSE_COLUMN_DECISIONS,
    cleaning.fill_median_ages: cleaning_sql.MEDIAN_FILLED_PASSENGERS,
    cleaning.remove_iqr_outliers: cleaning_sql.SALES_WITHIN_FENCES,
    cleaning.trim_outliers_until_stable: cleaning_sql.STABLE_EVENT_RANGES,
    integration.api_inventory_records: integration_sql.INVENTORY_RECORDS,
    integration.api_listing_records: integration_sql.LISTING_RECORDS,
    integration.api_pagination_chains: integration_sql.LISTING_SUMMARIES,
    integration.apply_schema_mapping: integration_sql.RENAMED_INVENTORY,
    integration.html_table_rows: integration_sql.HTML_TABLE_ROWS,
    integration.inventory_sales_reconciliation: integration_sql.PRODUCT_RECONCILIATION,
    integration.sales_with_product_details: integration_sql.SALES_WITH_PRODUCT_DETAILS,
    integration.schema_match: integration_sql.COLUMN_MATCHES,
    integration.sql_over_loaded_tables: integration_sql.MONTHLY_CATEGORY_SALES,
    integration.supplier_price_comparison: integration_sql.BEST_OFFERS,
    invoices.document_intake: invoices_sql.SCANNED_FILES,
    invoices.invoice_cross_checks: invoices_sql.INVOICE_ISSUES,
    invoices.invoice_processing_job: invoices_sql.LOADED_INVOICES,
    invoices.invoice_totals: invoices_sql.TOTALS_BY_CURRENCY,
    invoices.resubmitted_invoices: invoices_sql.RESUBMITTED_INVOICES,
    landed_files.ingest_json_files: landed_files_sql.JSON_SALES,
    model_calls.model_call_costs: model_calls_sql.CALL_COSTS,
    model_calls.model_usage_ledger: model_calls_sql.USAGE_LEDGER,
    model_calls.parse_enrichment_replies: model_calls_sql.PARSED_REPLIES,
    operations.column_lineage: operations_sql.COLUMN_LINEAGE,
    operations.run_totals: operations_sql.RUN_TOTALS,
    privacy.model_pii_detection: privacy_sql.REVIEWS_WITH_DETECTED_PII_REDACTED,
    privacy.pii_contextual_redaction: privacy_sql.REVIEWS_WITH_KNOWN_PII_REDACTED,
    privacy.pii_entities: privacy_sql.REVIEW_ENTITIES,
    privacy.pii_redact_documents: privacy_sql.REDACTED_DOCUMENTS,
    privacy.pii_report: privacy_sql.PII_BY_COLUMN,
    profiling.column_profile: profiling_sql.SALES_PROFILE,
    profiling.column_relationships: profiling_sql.COLUMN_RELATIONSHIPS,
    profiling.column_sample_values: profiling_sql.REVIEW_SAMPLE_VALUES,
    profiling.dataset_profile_scores: profiling_sql.TABLE_SCORES,
    profiling.semantic_column_types: profiling_sql.SEMANTIC_TYPES,
    quality.quality_by_store: quality_sql.STORE_SCORES,
    quality.quality_gated_load: quality_sql.SCORES_BEFORE_AND_AFTER_CLEANING,
    quality.quality_issue_details: quality_sql.QUALITY_ISSUES,
    quality.quality_scorecard: quality_sql.SALES_SCORECARD,
    reviews.lexicon_enrichment: reviews_sql.LEXICON_LABELS,
    reviews.model_review_enrichment: reviews_sql.MODEL_LABELS,
    reviews.rating_sentiment_conflicts: reviews_sql.RATING_CONFLICTS,
    reviews.review_distributions: reviews_sql.LABEL_DISTRIBUTIONS,
    reviews.whole_text_review_enrichment: reviews_sql.WHOLE_TEXT_MODEL_LABELS,
    validation.custom_rule_checks: validation_sql.REVIEW_RULE_OUTCOMES,
    validation.semantic_validation: validation_sql.PASSENGER_FINDINGS,
    validation.unknown_product_ids: validation_sql.UNKNOWN_PRODUCT_IDS,
    validation.validation_quarantine: validation_sql.QUARANTINED_SALES,
    validation.validation_report: validation_sql.CHECK_FAILURES,
}

# Maps each query to reference SQL for the columns expressible in SQL and a predicate the remaining columns must satisfy.
PARTIAL_SQL_EQUIVALENTS = {
    anomalies.anomaly_explanations: (
        anomalies_sql.EXPLAINED_OUTLIERS,
        "explanation != ''",
    ),
    invoices.document_extraction: (
        invoices_sql.EXTRACTED_INVOICES,
        "failed = isnotnull(error_text)",
    ),
    model_calls.model_fallback_completion: (
        model_calls_sql.FALLBACK_ANSWERS,
        "failed = isnotnull(error_text)",
    ),
    operations.export_file_formats: (
        operations_sql.EXPORT_CONTROL_TOTALS,
        "size_kb > 0",
    ),
    operations.step_audit: (operations_sql.AUDITED_ROW_COUNTS, "duration_seconds >= 0"),
    quality.transform_advice: (
        quality_sql.RECOMMENDED_STEPS,
        "startswith(reason, string(affected))",
    ),
    validation.whole_table_checks: (
        validation_sql.WHOLE_TABLE_FINDINGS,
        "message != ''",
    ),
}


@pytest.mark.parametrize("query", FULL_SQL_EQUIVALENTS)
def test_query_matches_full_sql_equivalent(spark, data_dir, duck, query):
    assert_same_rows(query(spark, data_dir), duck.sql(FULL_SQL_EQUIVALENTS[query]))


@pytest.mark.parametrize("query", PARTIAL_SQL_EQUIVALENTS)
def test_query_matches_partial_sql_equivalent(spark, data_dir, duck, query):
    reference_sql, predicate = PARTIAL_SQL_EQUIVALENTS[query]
    result_df = query(spark, data_dir)
    expected = duck.sql(reference_sql)
    assert_same_rows(
        result_df.selectExpr(*expected.columns, f"{predicate} AS holds"),
        expected.project("*, true AS holds"),
    )


def assert_approx_quantile(duck, name, value, probability, tolerance):
    count_exprs = (
        f"count({name}), count(*) FILTER ({name} < $1), count(*) FILTER ({name} <= $1)"
    )
    n, count_below, count_at_or_below = duck.execute(
        f"SELECT {count_exprs} FROM store_transactions", [value]
    ).fetchall()[0]
    assert count_below < count_at_or_below
    assert (
        count_below <= (probability + tolerance) * n + 1
        and count_at_or_below >= (probability - tolerance) * n - 1
    )


def test_approximate_profile_is_within_error_bounds(spark, data_dir, duck):
    exact_counts = {
        name: (null_count, unique_count)
        for name, _, null_count, _, unique_count, *_ in duck.sql(
            profiling_sql.SALES_PROFILE
        ).fetchall()
    }
    profile = collect_by_key(
        profiling.approx_column_profile(spark, data_dir), "column_name"
    )
    assert profile.keys() == exact_counts.keys()
    for name, row in profile.items():
        assert (row.null_count, row.approx_unique) == (
            exact_counts[name][0],
            pytest.approx(exact_counts[name][1], rel=0.05, abs=2),
        )
        if name in anomalies.AMOUNTS:
            assert_approx_quantile(duck, name, row.p50, 0.5, 0.005)
            assert_approx_quantile(duck, name, row.p99, 0.99, 0.005)
        else:
            assert row.p50 is None and row.p99 is None


def test_approximate_iqr_fences_report_exact_outlier_counts(spark, data_dir, duck):
    fences = collect_by_key(anomalies.approx_iqr_fences(spark, data_dir), "column_name")
    assert set(fences) == set(anomalies.AMOUNTS)
    for name, row in fences.items():
        assert_approx_quantile(duck, name, row.q1, 0.25, 0.001)
        assert_approx_quantile(duck, name, row.q3, 0.75, 0.001)
        outlier_counts_sql = f"SELECT count(*) FILTER ({name} < $1), count(*) FILTER ({name} > $2) FROM store_transactions"
        assert (row.below_count, row.above_count) == duck.execute(
            outlier_counts_sql, [row.lower_fence, row.upper_fence]
        ).fetchall()[0]


def test_incremental_profile_matches_full_recomputation(spark, data_dir, duck):
    expected_rows = sorted(duck.sql(profiling_sql.CUMULATIVE_SALES_PROFILE).fetchall())
    for row, expected in zip(
        sorted(profiling.incremental_profile(spark, data_dir).collect()),
        expected_rows,
        strict=True,
    ):
        assert row[:3] == expected[:3]
        assert row[3:7] == pytest.approx(expected[3:7], rel=1e-9)
        assert row[7:] == pytest.approx(expected[7:], rel=0.05, abs=2)


def test_flattened_invoice_line_items_round_trip_through_json(spark, data_dir, duck):
    line_items = dict(
        duck.sql("SELECT record_id, line_items FROM invoice_records").fetchall()
    )
    flattened = collect_by_key(invoices.invoice_flatten(spark, data_dir), "record_id")
    assert {
        key: json.loads(row.line_items_json or "null") for key, row in flattened.items()
    } == line_items
    assert all(
        row.line_items_count
        == (None if line_items[key] is None else len(line_items[key]))
        for key, row in flattened.items()
    )


@pytest.mark.parametrize(
    ("query", "labels", "least_accuracy"),
    [
        (reviews.learned_sentiment, reviews_sql.RATED_SENTIMENTS, 0.75),
        (reviews.learned_language, reviews_sql.DECLARED_LANGUAGES, 0.95),
        (reviews.learned_category, reviews_sql.ASSIGNED_CATEGORIES, 0.55),
    ],
    ids=["sentiment", "language", "category"],
)
def test_classifiers_meet_minimum_holdout_accuracy(
    spark, data_dir, duck, query, labels, least_accuracy
):
    result_df = query(spark, data_dir)
    predictions = result_df.collect()
    assert (
        len(predictions)
        == duck.sql("SELECT count(DISTINCT review_id) FROM product_reviews").fetchall()[
            0
        ][0]
    )
    assert {row.predicted for row in predictions} <= {
        row.label for row in predictions if row.label and not row.held_out
    }
    holdout_correct = [
        row.predicted == row.label for row in predictions if row.held_out and row.label
    ]
    assert sum(holdout_correct) / len(holdout_correct) >= least_accuracy
    assert_same_rows(result_df.drop("predicted", "filled_lang"), duck.sql(labels))
    if query is reviews.learned_language:
        assert all(
            row.filled_lang == (row.label or row.predicted) for row in predictions
        )


def test_review_summaries_match_source_text(spark, data_dir, duck):
    texts = dict(
        duck.sql(
            "SELECT review_id, coalesce(review_text, '') FROM product_reviews"
        ).fetchall()
    )
    summaries = dict(reviews.review_summaries(spark, data_dir).collect())
    assert summaries.keys() == texts.keys()
    for review_id, text in texts.items():
        assert " ".join(text.split()).startswith(summaries[review_id])
        assert bool(summaries[review_id]) == bool(text.strip())


def test_profile_descriptions_deduct_ten_points_per_issue(spark, data_dir, duck):
    descriptions_df = profiling.profile_descriptions(spark, data_dir)
    base_scores_df = descriptions_df.select(
        "column_name",
        (col("quality_score") + 10 * size("issues")).alias("quality_score"),
    )
    assert_same_rows(
        base_scores_df,
        duck.sql(profiling_sql.SALES_PROFILE).project("column_name, quality_score"),
    )
    assert (
        "negative values"
        in collect_by_key(descriptions_df, "column_name")["total"].issues
    )


def test_model_advice_covers_joined_columns(spark, data_dir):
    (advice,) = quality.model_dataset_advice(spark, data_dir).collect()
    assert {"total": "double", "category": "string"}.items() <= dict(
        advice.target_schema
    ).items()
    assert (
        advice.transforms and "total >= 0" in advice.validations and not advice.warnings
    )


def test_quality_narrative_reports_computed_overall_score(spark, data_dir, duck):
    (narrative,) = quality.quality_narrative(spark, data_dir).collect()
    assert (
        f"scores {dict(duck.sql(quality_sql.SALES_SCORECARD).fetchall())['Overall']} of 100"
        in narrative.summary
    )


def test_model_maps_inventory_columns_to_sales_columns(spark, data_dir):
    assert dict(
        integration.model_schema_match(spark, data_dir)
        .select("source_column", "target_column")
        .collect()
    ) == {
        "item_code": "product_id",
        "item_name": None,
        "stock_qty": "quantity",
        "unit_cost": "unit_price",
        "warehouse": "store_location",
        "last_updated": "txn_date",
    }
