"""Schema matching: suggest and apply source-to-target column mappings."""

from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, greatest, length, levenshtein, lit

from tablewright.frames import create_small_df
from tablewright.operators.cleaning import select_existing_columns
from tablewright.operators.overlap import value_overlap

MIN_SUGGESTED_CONFIDENCE = 0.2
MIN_ACCEPTED_CONFIDENCE = 0.5

_MATCH_SCHEMA = (
    "source_column string, target_column string, name_score double, value_score double, confidence double, "
    "accepted boolean"
)


class ColumnMapping(NamedTuple):
    """A suggested rename of column ``source`` to ``target``."""

    source: str
    target: str
    confidence: float


@dataclass(frozen=True)
class SchemaMatch:
    """A schema matching result. ``matches`` has one row per source column, with null scores if unmatched."""

    matches: DataFrame
    mapping: list[ColumnMapping]
    unmapped_targets: list[str]


def match_schemas(source_df: DataFrame, target_df: DataFrame) -> SchemaMatch:
    """Greedily match columns of the same data type one-to-one, highest confidence first.

    Confidence is the mean of name similarity (one minus the normalized edit distance) and containment (the
    fraction of distinct source values found in the target), computed over all rows of both DataFrames.
    """
    spark = source_df.sparkSession
    column_pairs = [
        (source_name, target_name)
        for source_name, source_type in source_df.dtypes
        for target_name, target_type in target_df.dtypes
        if source_type == target_type
    ]
    best_matches = {}
    for candidate in (
        _rank_candidates(source_df, target_df, column_pairs) if column_pairs else []
    ):
        matched_targets = {match.target_column for match in best_matches.values()}
        if (
            candidate.source_column not in best_matches
            and candidate.target_column not in matched_targets
        ):
            best_matches[candidate.source_column] = candidate

    rows = [
        (
            (
                *best_matches[name],
                best_matches[name].confidence >= MIN_ACCEPTED_CONFIDENCE,
            )
            if name in best_matches
            else (name, None, None, None, None, False)
        )
        for name in source_df.columns
    ]
    mapping = [
        ColumnMapping(name, match.target_column, match.confidence)
        for name, match in best_matches.items()
    ]
    unmapped_targets = [
        name
        for name in target_df.columns
        if name not in {entry.target for entry in mapping}
    ]
    return SchemaMatch(
        create_small_df(spark, rows, _MATCH_SCHEMA), mapping, unmapped_targets
    )


def apply_mapping(
    df: DataFrame,
    mapping: Iterable[tuple[str, str, float]],
    min_confidence: float = MIN_ACCEPTED_CONFIDENCE,
) -> DataFrame:
    """Rename columns whose mapping meets ``min_confidence``. Raise ValueError on duplicate output names."""
    renames = {
        source: target
        for source, target, confidence in mapping
        if confidence >= min_confidence
    }
    new_names = [renames.get(name, name) for name in df.columns]
    duplicate_names = [
        name for name, count in Counter(map(str.lower, new_names)).items() if count > 1
    ]
    if duplicate_names:
        raise ValueError(
            f"The mapping gives several columns the name {', '.join(duplicate_names)}"
        )
    return df.toDF(*new_names)


def _rank_candidates(
    source_df: DataFrame, target_df: DataFrame, column_pairs: list[tuple[str, str]]
) -> list:
    """Rank candidate pairs by descending confidence. Collects at most (source columns) x (target columns) rows."""
    source_names, target_names = (dict.fromkeys(names) for names in zip(*column_pairs))
    tables = {
        "source": select_existing_columns(source_df, source_names),
        "target": select_existing_columns(target_df, target_names),
    }
    overlap_df = value_overlap(tables, source_table="source")
    max_name_length = greatest(length("source_column"), length("target_column"))
    name_score = 1 - levenshtein("source_column", "target_column") / max_name_length
    value_score = coalesce("containment", lit(0.0))
    scores_df = (
        create_small_df(
            source_df.sparkSession,
            column_pairs,
            "source_column string, target_column string",
        )
        .join(overlap_df, ["source_column", "target_column"], "left")
        .select(
            "source_column",
            "target_column",
            name_score.alias("name_score"),
            value_score.alias("value_score"),
            ((name_score + value_score) / 2).alias("confidence"),
        )
        .filter(col("confidence") >= MIN_SUGGESTED_CONFIDENCE)
    )
    return sorted(
        scores_df.collect(),
        key=lambda row: (-row.confidence, row.source_column, row.target_column),
    )
