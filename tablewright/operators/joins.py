"""Skew-aware joins between a large fact table and a dimension table."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    xxhash64,
)

from tablewright.frames import create_small_df
from tablewright.functions.columns import column
from tablewright.scratch import Staged, stage
from tablewright.session import get_shuffle_partitions

BROADCAST_SETTING = "spark.tablewright.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20

# Keys are counted by hash bucket, which bounds the aggregation size regardless of key cardinality.
_KEY_BUCKETS = 2**16

# Memory per row of a Bloom filter, which is stored as a DataFrame with one 64-bit word per row.
_FILTER_ROW_BYTES = 32


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, that may be broadcast."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame | Staged,
    keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
    costly_facts: bool = False,
) -> DataFrame:
    """Join facts to a dimension that has one or a few rows per key.

    The dimension is staged and measured first. A small dimension is broadcast to avoid shuffling the
    facts. Otherwise, skewed keys are salted in proportion to their row counts, and only their dimension
    rows are replicated. Detecting skew requires a scan of the facts' join keys; set ``costly_facts``
    to stage the facts instead of computing them twice.

    ``how`` is left, inner, left_semi or left_anti. The result has the fact columns followed by the
    dimension's non-key columns.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"A lookup cannot be a {how} join")
    staged = dimension if isinstance(dimension, Staged) else stage(dimension, "lookup")
    aliases = {key: f"_key_{index}" for index, key in enumerate(keys)}
    right = staged.frame.withColumnsRenamed(aliases)
    join_conditions = [
        column(key).eqNullSafe(col(alias)) if nulls_match else column(key) == col(alias)
        for key, alias in aliases.items()
    ]
    if staged.size_bytes <= get_broadcast_threshold(facts.sparkSession):
        return facts.join(broadcast(right), join_conditions, how).drop(
            *aliases.values()
        )

    if costly_facts:
        facts = stage(facts, "facts").frame
    fact_keys = [column(key) for key in keys]
    dimension_keys = [
        col(alias).try_cast(facts.schema[key].dataType)
        for key, alias in aliases.items()
    ]
    skewed_buckets = _find_skewed_buckets(facts, fact_keys)
    # Salting by partition ID distributes even identical rows and is stable across task retries.
    left = _add_salt_counts(facts, fact_keys, skewed_buckets).withColumn(
        "_salt", spark_partition_id() % col("_splits")
    )
    right = _add_salt_counts(right, dimension_keys, skewed_buckets).withColumn(
        "_copy", explode(sequence(lit(0), col("_splits") - 1))
    )
    joined = left.drop("_splits").join(
        right.drop("_splits").hint("merge"),
        [*join_conditions, col("_salt") == col("_copy")],
        how,
    )
    return joined.drop("_salt", "_copy", *aliases.values())


def prefilter_by_keys(
    facts: DataFrame, key_set: Staged, keys: Sequence[str]
) -> DataFrame:
    """Filter facts to the keys in ``key_set`` without shuffling them. The result may include false positives.

    Key types must be the same on both sides, and nulls match. The keys are broadcast as a Bloom filter capped
    at the broadcast threshold, so a very large key set only increases the false positive rate.
    """
    max_words = min(
        key_set.rows, get_broadcast_threshold(facts.sparkSession) // _FILTER_ROW_BYTES
    )
    num_words = 2 ** max(max_words.bit_length() - 1, 0)
    key_hash = xxhash64(*map(column, keys)).alias("_probe")
    word_index = shiftright("_probe", 16).bitwiseAND(num_words - 1)
    bitmask = expr(
        "shiftleft(1L, int(shiftright(_probe, 4) & 63)) | shiftleft(1L, int(shiftright(_probe, 10) & 63))"
    )
    bloom_filter = (
        key_set.frame.select(key_hash)
        .groupBy(word_index.alias("_word"))
        .agg(bit_or(bitmask).alias("_bits"))
    )
    might_contain = (word_index == col("_word")) & (
        bitmask.bitwiseAND(col("_bits")) == bitmask
    )
    return (
        facts.select("*", key_hash)
        .join(broadcast(bloom_filter), might_contain, "left_semi")
        .drop("_probe")
    )


def _hash_bucket(keys: Sequence[Column]) -> Column:
    return pmod(xxhash64(*keys), lit(_KEY_BUCKETS))


def _find_skewed_buckets(facts: DataFrame, keys: Sequence[Column]) -> DataFrame:
    """Return salt counts for buckets larger than the average shuffle partition (at most one per partition)."""
    counts = facts.groupBy(_hash_bucket(keys)).count().collect()
    rows_per_task = sum(rows for _, rows in counts) / get_shuffle_partitions(
        facts.sparkSession
    )
    # Size each split at half an average partition, since several splits may hash to the same task.
    skewed_buckets = [
        (bucket, math.ceil(2 * rows / rows_per_task))
        for bucket, rows in counts
        if rows > rows_per_task
    ]
    return create_small_df(
        facts.sparkSession, skewed_buckets, "_bucket bigint, _splits int"
    )


def _add_salt_counts(
    df: DataFrame, keys: Sequence[Column], skewed_buckets: DataFrame
) -> DataFrame:
    joined = df.join(
        broadcast(skewed_buckets), _hash_bucket(keys) == col("_bucket"), "left"
    )
    return joined.drop("_bucket").withColumn("_splits", coalesce("_splits", lit(1)))
