"""Cost calculation and usage aggregation for model calls."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    get,
    isnull,
    lit,
    startswith,
    try_divide,
    when,
)

from tablewright.frames import collect_bounded, create_small_df, with_total_row

# Price lists are maintained manually and have only a few rules per provider.
MAX_PRICE_RULES = 100_000

_PRICE_RULES_SCHEMA = "provider string, _rules array<struct<model_prefix: string, input_usd: double, output_usd: double>>"


def price_calls(calls: DataFrame, prices: DataFrame) -> DataFrame:
    """Add ``model_prefix`` and ``cost_usd`` to a batch or streaming DataFrame of calls.

    ``prices`` has provider, model_prefix, input_usd and output_usd, per million tokens. Model names use
    longest-prefix matching within each provider, so a small variant is not billed at the base model's rate;
    '' is the provider's default. Calls with no matching rule, such as those to a local model, cost 0.
    """
    rules_by_provider: dict[str, list] = {}
    rates_df = prices.select("provider", "model_prefix", "input_usd", "output_usd")
    price_rules = collect_bounded(rates_df, MAX_PRICE_RULES, "price rules")
    for rule in sorted(price_rules, key=lambda rule: -len(rule.model_prefix)):
        rules_by_provider.setdefault(rule.provider, []).append(tuple(rule[1:]))
    rules_df = create_small_df(
        calls.sparkSession, rules_by_provider.items(), _PRICE_RULES_SCHEMA
    )

    model_name = coalesce("model_name", lit(""))
    matching_rules = F.filter(
        "_rules", lambda rule: startswith(model_name, rule["model_prefix"])
    )
    cost_micro_usd = sum(
        tokens(f"{direction}_tokens") * col(f"_rule.{direction}_usd")
        for direction in ("input", "output")
    )
    return (
        calls.join(broadcast(rules_df), "provider", "left")
        .withColumn("_rule", get(matching_rules, 0))
        .select(
            *calls.columns,
            "_rule.model_prefix",
            coalesce(cost_micro_usd / 1_000_000, lit(0.0)).alias("cost_usd"),
        )
    )


def usage_by_provider(priced_calls: DataFrame) -> DataFrame:
    """Aggregate call count, tokens, cost and mean latency by provider, and add a 'TOTAL' row."""
    usage_columns = ("input_tokens", "output_tokens", "cost_usd")
    provider_usage_df = priced_calls.groupBy("provider").agg(
        count("*").alias("call_count"),
        count("latency_ms").alias("timed_calls"),
        *[F.sum(name).alias(name) for name in (*usage_columns, "latency_ms")],
    )
    totals = [
        coalesce(F.sum(name), lit(0)).alias(name)
        for name in ("call_count", *usage_columns)
    ]
    avg_latency = coalesce(
        try_divide(F.sum("latency_ms"), F.sum("timed_calls")), lit(0.0)
    )
    return with_total_row(
        provider_usage_df,
        "provider",
        "TOTAL",
        *totals,
        avg_latency.alias("avg_latency_ms"),
    )


def usage_by_run(priced_calls: DataFrame) -> DataFrame:
    """Count failed calls and sum the tokens and cost of successful calls for each run_id."""
    succeeded = isnull("error_text")
    totals = [
        coalesce(F.sum(when(succeeded, col(name))), lit(0)).alias(name)
        for name in ("input_tokens", "output_tokens", "cost_usd")
    ]
    return priced_calls.groupBy("run_id").agg(
        count_if(~succeeded).alias("failed_calls"), *totals
    )


def tokens(name: str) -> Column:
    """Return a token count column, defaulting to 0 when the provider did not report one."""
    return coalesce(name, lit(0))
