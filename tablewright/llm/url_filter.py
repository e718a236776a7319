"""Allow or block URLs using explicit rules, falling back to boosted trees trained on labelled URLs."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    arrow_udf,
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    log,
    log1p,
    pmod,
    when,
    xxhash64,
)

from tablewright.llm.boosted_trees import BoostedTrees, BoostingParams, fit_trees
from tablewright.llm.corpus import isolate_inputs, restore_columns
from tablewright.llm.urls import extract_host, lexical_features, extract_path, suffixes
from tablewright.operators.joins import join_dimension
from tablewright.scratch import Staged, stage

# Suffixes use out-of-fold target encoding, with folds assigned by host. Otherwise a URL's own label would leak into
# its features, and the trees would rely too heavily on the statistics and generalise poorly to unseen hosts.
_NUM_FOLDS = 5


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for a host and all its subdomains, limited to paths that start with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in ("allow", "block"):
            raise ValueError(f"A rule must allow or block, not {self.verdict!r}")

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        return concat(lit("."), host).endswith(f".{self.host}") & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlModel:
    """Boosted trees, plus the log-odds of being blocked and the log label count per (kind, suffix, fold)."""

    trees: BoostedTrees
    suffix_statistics: Staged


def train_url_model(
    labelled_df: DataFrame,
    max_rows: int = 100_000,
    params: BoostingParams = BoostingParams(),
) -> UrlModel:
    """Train a model on ``url`` and the boolean label ``blocked``, dropping unlabelled rows.

    Suffix statistics are computed over all rows. The trees are fitted to a deterministic sample of at most
    ``max_rows`` distinct rows. Without labels, the model blocks nothing.
    """
    examples = labelled_df.select(
        col("url").cast("string"), col("blocked").cast("boolean")
    ).dropna(subset="blocked")
    statistics = stage(_suffix_statistics(_with_url_parts(examples)), "url-suffixes")
    sample_df = (
        examples.distinct()
        .withColumn("turn", xxhash64("url", "blocked"))
        .orderBy("turn")
        .limit(max_rows)
    )
    features_df = _with_features(
        _with_url_parts(sample_df.repartition("turn")), statistics
    )
    table = features_df.select("turn", "features", "blocked").toArrow().sort_by("turn")
    trees = fit_trees(
        _to_feature_matrix(table["features"].combine_chunks()),
        table["blocked"].to_numpy().astype(float),
        params,
    )
    return UrlModel(trees, statistics)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add host, path, rule, verdict and block_probability columns based on each row's ``url``.

    The matching rule with the longest name takes precedence, with ties broken by list order. If none matches, ``rule``
    is null and the URL is blocked when its probability exceeds the threshold. A null URL, or one without ``://``, has an
    empty host and path and falls back to the model. Rows are classified independently; empty input gives empty output.
    """
    trees = model.trees

    @arrow_udf("double")
    def block_probability(features: pa.Array) -> pa.Array:
        return pa.array(trees.probabilities(_to_feature_matrix(features)))

    features_df = _with_features(
        _with_url_parts(isolate_inputs(pages, url="string")), model.suffix_statistics
    )
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
    rule_matches = [
        (rule, rule.fits(col("host"), col("path"))) for rule in sorted_rules
    ]
    model_verdict = when(col("block_probability") > threshold, "block").otherwise(
        "allow"
    )
    classified_df = features_df.withColumn(
        "block_probability", block_probability("features")
    ).withColumns(
        {
            "rule": coalesce(
                *[when(matches, rule.name) for rule, matches in rule_matches],
                lit(None).cast("string"),
            ),
            "verdict": coalesce(
                *[when(matches, rule.verdict) for rule, matches in rule_matches],
                model_verdict,
            ),
        }
    )
    return restore_columns(
        classified_df, pages, "host", "path", "rule", "verdict", "block_probability"
    )


def _with_url_parts(urls: DataFrame) -> DataFrame:
    parsed_df = urls.withColumns(
        {"host": extract_host(col("url")), "path": extract_path(col("url"))}
    )
    return parsed_df.withColumn("fold", pmod(F.hash("host"), lit(_NUM_FOLDS)))


def _suffix_statistics(examples: DataFrame) -> DataFrame:
    suffix_columns = suffixes(col("host"), col("path"))
    long_df = examples.withColumns(suffix_columns).unpivot(
        ["fold", "blocked"], list(suffix_columns), "kind", "suffix"
    )
    counts_df = long_df.groupBy("kind", "suffix", "fold").agg(
        count("*").alias("urls"), count_if("blocked").alias("bad")
    )
    out_of_fold_df = counts_df.withColumn(
        "fold", explode(array_remove(lit(list(range(_NUM_FOLDS))), col("fold")))
    )
    url_count = F.sum("urls")
    blocked_count = F.sum("bad")
    return out_of_fold_df.groupBy("kind", "suffix", "fold").agg(
        array(
            log((blocked_count + 1) / (url_count - blocked_count + 1)), log1p(url_count)
        ).alias("statistics")
    )


def _with_features(urls: DataFrame, statistics: Staged) -> DataFrame:
    host, path = col("host"), col("path")
    suffix_columns = suffixes(host, path)
    for kind, suffix in suffix_columns.items():
        keyed_df = urls.withColumns({"kind": lit(kind), "suffix": suffix})
        joined_df = join_dimension(keyed_df, statistics, ["kind", "suffix", "fold"])
        urls = joined_df.withColumn(kind, coalesce("statistics", lit([0.0, 0.0]))).drop(
            "statistics"
        )
    lexical = array(*lexical_features(col("url"), host, path).values()).cast(
        "array<double>"
    )
    return urls.withColumn("features", concat(lexical, *suffix_columns))


def _to_feature_matrix(features: pa.Array) -> np.ndarray:
    values = features.flatten().to_numpy()
    return values.reshape(len(features), len(values) // max(len(features), 1))
