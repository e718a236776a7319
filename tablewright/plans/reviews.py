"""Customer reviews job: redact PII, enrich each review and check its sentiment against its rating."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, isnull, when

from tablewright.models.enrichment import summarize_truncation, enrich_text
from tablewright.models.personal_data import redact_with_model, summarize_pii_findings
from tablewright.models.router import ModelRouter
from tablewright.operators.cleaning import nullify_tokens, fill_nulls, trim_strings
from tablewright.operators.pii import detect_pii_types, redact
from tablewright.operators.profiling import value_distribution
from tablewright.operators.validation import rating_conflict
from tablewright.plans.run import JobRun
from tablewright.sinks.output import OutputFolder
from tablewright.tables import REVIEW_SCHEMA

TABLE = "customer_reviews"
PERSONAL_COLUMNS = ("review_text", "customer_name", "email")
LABEL_COLUMNS = ("sentiment_label", "category", "detected_language")


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """Deduplicate reviews, nullify null tokens and trim all columns except the ID, then fill in defaults."""
    non_id_columns = [name for name in reviews.columns if name != "review_id"]
    trimmed_df = trim_strings(
        nullify_tokens(reviews.distinct(), non_id_columns), non_id_columns
    )
    return fill_nulls(trimmed_df, {"review_text": "", "lang": "unknown"})


def run_reviews_job(
    spark: SparkSession,
    source: str,
    output: str,
    models: ModelRouter,
    privacy_models: ModelRouter | None = None,
    max_chars: int | None = None,
) -> DataFrame:
    """Read reviews from CSV, redact and enrich them, and overwrite the ``customer_reviews`` table.

    Emails and numbers are redacted by regex first. ``privacy_models``, which may be hosted more privately than
    ``models``, then redacts names and addresses. If it cannot check a review, that review's text fields are
    withheld, so only redacted text is enriched or written to the output. ``max_chars`` optionally limits the
    length of each review in enrichment requests; the review_cut_texts report then counts the truncated reviews.
    Also writes a CSV export and the review_personal_data, review_conflicts, review_labels and
    review_model_calls reports. Returns the loaded table.
    """
    folder = OutputFolder(spark, output)
    privacy_models = privacy_models or models

    def redact_pii(df: DataFrame) -> DataFrame:
        regex_redacted_df = redact(
            df.withColumn("_matched", detect_pii_types(df, PERSONAL_COLUMNS)),
            PERSONAL_COLUMNS,
        )
        redacted_df = redact_with_model(
            regex_redacted_df, privacy_models, PERSONAL_COLUMNS, withhold_unchecked=True
        )
        folder.save_report(
            summarize_pii_findings(redacted_df, concat("_matched", "pii_found")),
            "review_personal_data",
        )
        return redacted_df.drop("_matched", "pii_found")

    conflict = rating_conflict(col("rating"), col("sentiment_label"))
    consistency = when(isnull(conflict), "consistent").otherwise("inconsistent")

    def report_conflicts(df: DataFrame) -> None:
        inconsistent_df = df.filter(col("consistency_flag") == "inconsistent")
        report_df = inconsistent_df.select(
            "review_id",
            "product_id",
            "rating",
            "sentiment_label",
            conflict.alias("conflict"),
        )
        folder.save_report(report_df, "review_conflicts")

    with JobRun(folder, "customer_reviews", models=[privacy_models, models]) as run:
        reviews = run.read_files("read", source, REVIEW_SCHEMA, "csv", null_tokens=())
        reviews = run.step("clean", "transform", clean_reviews, reviews)
        reviews = run.step("redact", "ai_transform", redact_pii, reviews)
        enrich = partial(
            enrich_text, name="review_text", models=models, max_chars=max_chars
        )
        reviews = run.step("enrich", "ai_transform", enrich, reviews)
        reviews = run.step(
            "check_ratings",
            "transform",
            lambda df: df.withColumn("consistency_flag", consistency),
            reviews,
        )
        loaded_df = run.load_table("load", reviews, TABLE)
        if max_chars is not None:
            folder.save_report(
                summarize_truncation(loaded_df, "review_text", max_chars),
                "review_cut_texts",
            )
        run.side_steps(
            "load",
            loaded_df,
            export=lambda df: folder.export(df, f"{TABLE}.csv"),
            report_conflicts=report_conflicts,
            report_labels=lambda df: folder.save_report(
                value_distribution(df, LABEL_COLUMNS), "review_labels"
            ),
            report_model_calls=lambda _: folder.save_report(
                run.model_calls(), "review_model_calls"
            ),
        )
    return folder.warehouse.table(TABLE)
