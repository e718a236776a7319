"""Queries that call models and report results, usage and cost from the call log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit

from tablewright.models.call_log import find_malformed_replies, parse_enrichment_results
from tablewright.models.costs import price_calls, usage_by_provider
from tablewright.models.offline import digest_provider
from tablewright.models.router import ModelRouter
from tablewright.queries.inputs import read_distinct_reviews, create_scratch_output
from tablewright.tables import open_table


def model_fallback_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each review through three fallback providers with different limits and report which, if any, succeeded."""
    router = ModelRouter(
        digest_provider("alpha", refuses=lambda prompt: not prompt.isascii()),
        digest_provider("beta", refuses=lambda prompt: len(prompt) > 200),
        digest_provider("gamma", refuses=lambda prompt: len(prompt) > 600),
        preferred="beta",
    )
    reviews = read_distinct_reviews(spark, data_dir, "review_text")
    completions = router.complete(
        reviews, "completion", coalesce("review_text", lit("")), ["review_id"]
    )
    create_scratch_output(spark, "completion").save_report(
        router.take_calls(spark), "model_calls"
    )
    return completions.select(
        "review_id",
        "_call.provider",
        "_call.attempts",
        col("_content").alias("content"),
        "_call.input_tokens",
        isnotnull("_call.error_text").alias("failed"),
        "_call.error_text",
    )


def parse_enrichment_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each logged enrichment call into one typed row per review, and save a report of malformed replies."""
    calls = open_table(spark, data_dir, "model_calls")
    create_scratch_output(spark, "replies").save_report(
        find_malformed_replies(calls), "damaged_replies"
    )
    return parse_enrichment_results(calls).drop("called_at")


def model_call_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cost and matching pricing rule for each successful call."""
    return _read_priced_calls(spark, data_dir).select(
        "call_id", "provider", "model_name", "model_prefix", "cost_usd"
    )


def model_usage_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, token usage, cost and mean latency of successful calls, by provider and overall."""
    return usage_by_provider(_read_priced_calls(spark, data_dir))


def _read_priced_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    successful_calls = open_table(spark, data_dir, "model_calls").filter(
        isnull("error_text")
    )
    usage = successful_calls.select(
        "call_id",
        "provider",
        "model_name",
        "input_tokens",
        "output_tokens",
        "latency_ms",
    )
    return price_calls(usage.distinct(), open_table(spark, data_dir, "model_prices"))
