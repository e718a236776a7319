"""Lexicon-based sentiment, topic, language and entity labeling, for enrichment without a model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    array_remove,
    coalesce,
    col,
    collect_list,
    isnotnull,
    lit,
    lower,
    posexplode_outer,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
)

from tablewright.functions.columns import column
from tablewright.operators.joins import join_dimension

KINDS = ("sentiment", "topic", "language", "entity")


def words(text: Column) -> Column:
    """Tokenize text into lowercase sequences of Unicode letters. Null yields an empty array."""
    normalized = lower(regexp_replace(coalesce(text, lit("")), r"\P{L}+", " "))
    return array_remove(split(normalized, " "), "")


def label_with_lexicon(
    df: DataFrame, key: str, text_column: str, lexicon: DataFrame
) -> DataFrame:
    """Return sentiment_label, sentiment_score, entities, category and detected_language for each key.

    The lexicon has ``term``, ``kind`` (sentiment, topic, language or entity) and ``tag`` columns. Every
    occurrence of a term counts. The score is (positive - negative) / (positive + negative). Topic and
    language are the most frequent tag, or '' if nothing matches. Ties go to the tag that sorts first.
    """
    terms = df.select(
        column(key),
        posexplode_outer(words(column(text_column))).alias("_position", "term"),
    )
    # Keep each text's first token as well as its matches, so texts without a match still produce a row.
    is_match_or_first = isnotnull("kind") | (coalesce("_position", lit(0)) == 0)
    matches = join_dimension(
        terms, lexicon.select("term", "kind", "tag"), ["term"]
    ).filter(is_match_or_first)
    name = (
        when(col("kind") == "entity", col("term")).otherwise(col("tag")).alias("name")
    )
    matches_by_key = matches.groupBy(column(key)).agg(
        collect_list(struct("kind", name)).alias("hits")
    )
    matches_by_kind = matches_by_key.select(
        column(key), *[_matched_names(kind).alias(kind) for kind in KINDS]
    )

    positive, negative = (
        _count_occurrences(col("sentiment"), lit(tag))
        for tag in ("positive", "negative")
    )
    label = (
        when(positive > negative, "positive")
        .when(positive < negative, "negative")
        .when(positive == 0, "neutral")
        .otherwise("mixed")
    )
    return matches_by_kind.select(
        column(key),
        label.alias("sentiment_label"),
        coalesce(try_divide(positive - negative, positive + negative), lit(0.0)).alias(
            "sentiment_score"
        ),
        sort_array(array_distinct("entity")).alias("entities"),
        _most_frequent(col("topic")).alias("category"),
        _most_frequent(col("language")).alias("detected_language"),
    )


def _matched_names(kind: str) -> Column:
    return F.filter("hits", lambda match: match["kind"] == kind)["name"]


def _count_occurrences(names: Column, name: Column) -> Column:
    return size(names) - size(array_remove(names, name))


def _most_frequent(names: Column) -> Column:
    sort_keys = transform(
        array_distinct(names),
        lambda name: struct(-_count_occurrences(names, name), name.alias("name")),
    )
    return coalesce(array_min(sort_keys)["name"], lit(""))
