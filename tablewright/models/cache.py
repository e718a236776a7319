"""A persistent cache of model responses, so that each distinct request is billed only once across runs."""

import logging
import threading
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    current_timestamp,
    isnotnull,
    isnull,
    lit,
    sha2,
    struct,
)

from tablewright.frames import as_schema
from tablewright.functions.columns import column, row_digest, typed_null
from tablewright.functions.json_values import parse_json, serialize_json
from tablewright.models.providers import Provider
from tablewright.models.router import CALL_SCHEMA, ModelRouter, ReplyCheck
from tablewright.operators.joins import join_dimension
from tablewright.scratch import stage
from tablewright.sinks.keyed_table import KeyedTable, MergeCounts

logger = logging.getLogger(__name__)

ENTRY_SCHEMA = (
    "call_id bigint, cache_key string, reply string, input_tokens bigint, output_tokens bigint, created_at timestamp, "
    "provider string"
)

# The cache key columns. The provider is excluded so that responses from a fallback provider also produce cache hits.
KEY_COLUMNS = ("model_name", "prompt", "system_prompt", "temperature")

_PER_KEY_COLUMNS = ("cache_key", "same_key_requests")


@dataclass(frozen=True)
class CachedRun:
    """The request rows with their responses, the number of distinct requests sent, and the updated cache size."""

    answers: DataFrame
    requests_sent: int
    cache_size: int


class ResponseCache:
    """Stores the latest response for each cache key."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = KeyedTable(
            spark, path, ENTRY_SCHEMA, ["cache_key"], ["created_at", "call_id"]
        )
        self._writing = threading.Lock()

    def entries(self) -> DataFrame:
        """Return the cached responses."""
        return self._table.read()

    def size(self) -> int:
        """Return the number of cached responses."""
        return self.entries().count()

    def clear(self) -> None:
        """Delete all cached responses."""
        self._table.clear()

    def load_calls(self, calls: DataFrame) -> MergeCounts:
        """Upsert the successful calls from a call log, keeping the latest response per key."""
        successful_df = _with_defaults(
            calls.filter(isnull("error_text") & isnotnull("reply"))
        )
        entries = successful_df.withColumns(
            {
                "cache_key": row_digest(successful_df, KEY_COLUMNS),
                "created_at": col("called_at"),
            }
        )
        counts = self._table.merge(entries.fillna(0, ["input_tokens", "output_tokens"]))
        logger.info(
            "Added %d and replaced %d of %d cached answers",
            counts.inserted,
            counts.updated,
            self.size(),
        )
        return counts

    def complete(
        self, requests: DataFrame, models: ModelRouter, task: str = "completion"
    ) -> CachedRun:
        """Complete requests that have the ``KEY_COLUMNS``, adding content, from_cache, same_key_requests and error_text."""

        def fetch(misses: DataFrame) -> DataFrame:
            settings = {name: col(name) for name in ("temperature", "model_name")}
            return models.complete(
                misses,
                task,
                col("prompt"),
                _PER_KEY_COLUMNS,
                system=col("system_prompt"),
                **settings,
            )

        run = self.answer(_with_defaults(requests), KEY_COLUMNS, fetch)
        result_df = run.answers.withColumns(
            {"content": col("_content"), "error_text": col("_call.error_text")}
        )
        return replace(run, answers=result_df.drop("_content", "_call"))

    def answer(
        self,
        df: DataFrame,
        key_columns: Sequence[str],
        fetch: Callable[[DataFrame], DataFrame],
    ) -> CachedRun:
        """Look up ``_content`` for every row by key, calling ``fetch`` with one row per uncached key.

        ``fetch`` must add ``_content`` and ``_call``, as a router does. Null content means there was no usable
        response; it is not cached, so the next run retries it. For a cache hit, ``_call`` contains only
        the original provider and an attempt count of 0.
        """
        keyed_df = df.withColumn("cache_key", row_digest(df, key_columns))
        distinct_df = keyed_df.groupBy("cache_key", *key_columns).agg(
            count("*").alias("same_key_requests")
        )
        cached_df = self._table.read(only_keys=keyed_df).select(
            "cache_key", "reply", "provider"
        )
        lookup = stage(
            distinct_df.join(cached_df, "cache_key", "left"),
            "requests",
            misses=count_if(isnull("reply")),
        )

        fetched_df = fetch(lookup.frame.filter(isnull("reply"))).select(
            *_PER_KEY_COLUMNS, "_content", "_call"
        )
        if lookup.metrics["misses"]:
            self._store(fetched_df.filter(isnotnull("_content")))
        hit_fields = {"provider": col("provider"), "attempts": lit(0)}
        call = struct(
            *[
                hit_fields.get(f.name, typed_null(f.dataType)).alias(f.name)
                for f in as_schema(CALL_SCHEMA)
            ]
        )
        hits = lookup.frame.filter(isnotnull("reply")).select(
            *_PER_KEY_COLUMNS, "reply", call, lit(True)
        )
        responses = fetched_df.withColumn("from_cache", lit(False)).union(hits)

        result_df = join_dimension(keyed_df, responses, ["cache_key"], "inner").drop(
            "cache_key"
        )
        run = CachedRun(result_df, lookup.metrics["misses"], self.size())
        logger.info(
            "Sent %d requests; the cache now holds %d answers",
            run.requests_sent,
            run.cache_size,
        )
        return run

    def _store(self, responses: DataFrame) -> None:
        entries = responses.select(
            "cache_key", col("_content").alias("reply"), "_call.*"
        )
        with self._writing:
            self._table.merge(entries.withColumn("created_at", current_timestamp()))


class CachedRouter(ModelRouter):
    """A caching router, usable with any model operator, that sends each distinct request only once across runs.

    Batched results are cached per item, so cache hits do not depend on how rows are batched. Responses are
    shared across providers, so start a new cache when changing models. Streaming DataFrames bypass the cache.
    """

    def __init__(self, cache: ResponseCache, *providers: Provider, **options):
        super().__init__(*providers, **options)
        self._cache = cache

    def complete(
        self,
        df: DataFrame,
        task: str,
        prompt: Column | str,
        keep: Sequence[str] | None = None,
        check: ReplyCheck | None = None,
        **request: Column | str | float,
    ) -> DataFrame:
        """Run :meth:`ModelRouter.complete` with caching. Cache hits report 0 attempts."""
        complete_fn = super().complete
        if df.isStreaming:
            return complete_fn(df, task, prompt, keep, check, **request)
        fields = {"prompt": prompt, **request}

        def fetch(misses: DataFrame) -> DataFrame:
            return complete_fn(
                misses,
                task,
                keep=_PER_KEY_COLUMNS,
                check=check,
                **{name: col(f"_{name}") for name in fields},
            )

        key_columns = {f"_{name}": lit(value) for name, value in fields.items()}
        responses = self._cache.answer(
            df.withColumns(key_columns), sorted(key_columns), fetch
        ).answers
        return responses.select(
            *map(column, df.columns if keep is None else keep), "_content", "_call"
        )

    def complete_in_batches(
        self, df: DataFrame, task: str, instructions: str, item: Column, batch_size: int
    ) -> DataFrame:
        """Run :meth:`ModelRouter.complete_in_batches` with caching. Items without a result are marked as failed."""
        complete_fn = super().complete_in_batches
        if df.isStreaming:
            return complete_fn(df, task, instructions, item, batch_size)

        def fetch(misses: DataFrame) -> DataFrame:
            responses = complete_fn(
                misses, task, instructions, col("_item"), batch_size
            )
            return responses.withColumn("_content", serialize_json(col("_answer")))

        key_columns = {"_instructions": sha2(lit(instructions), 256), "_item": item}
        return self._cache.answer(
            df.withColumns(key_columns), list(key_columns), fetch
        ).answers.select(
            *map(column, df.columns),
            parse_json(col("_content")).alias("_answer"),
            (isnull("_content") & isnotnull("_item")).alias("_request_failed"),
            "_call",
        )


def _with_defaults(requests: DataFrame) -> DataFrame:
    return requests.withColumns(
        {
            "system_prompt": coalesce("system_prompt", lit("")),
            "temperature": coalesce("temperature", lit(0.0)),
        }
    )
