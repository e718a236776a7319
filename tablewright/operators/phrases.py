"""Dictionary-based masking of phrases, such as names detected by a model, in a text column.

The dictionary grows with the data, so its size is measured before broadcasting. If it fits within the
broadcast threshold, it is compiled into an Aho-Corasick automaton and the texts are masked in a single
scan. Otherwise, only phrase prefixes are broadcast to generate candidate matches, which are then verified
by a join against the full dictionary. Both strategies produce the same result.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    collect_list,
    inline,
    lit,
    sha2,
    substring,
    unhex,
)

from tablewright.functions.columns import column
from tablewright.operators.joins import get_broadcast_threshold, join_dimension
from tablewright.operators.pii import MASK
from tablewright.scratch import Staged, stage

# Prefixes are truncated until they can be broadcast. At one character, the alphabet size bounds their count.
_PREFIX_LENGTHS = (16, 8, 4, 2, 1)

# An automaton uses several times the memory of its phrases, and every Python worker holds a copy.
_AUTOMATON_OVERHEAD = 8

_MASKED_SCHEMA = "text string, replacements int"
_MASKED_ARROW_TYPE = pa.struct([("text", pa.string()), ("replacements", pa.int32())])
_CANDIDATES_SCHEMA = "array<struct<start: int, phrase: string>>"
_CANDIDATES_ARROW_TYPE = pa.list_(
    pa.struct([("start", pa.int32()), ("phrase", pa.string())])
)


def mask_phrases(
    df: DataFrame,
    name: str,
    phrases: DataFrame,
    mask: str = MASK,
    count_column: str = "redactions",
) -> DataFrame:
    """Mask all occurrences of ``phrases``, a DataFrame with one string column, in column ``name``.

    Matches are leftmost-longest and non-overlapping. Matching is literal and case-sensitive, and
    ignores word boundaries. Nulls are preserved.
    """
    dictionary = stage(
        phrases.toDF("phrase").filter(col("phrase") != "").distinct(), "phrases"
    )
    max_bytes = get_broadcast_threshold(df.sparkSession) // _AUTOMATON_OVERHEAD
    if not dictionary.rows:
        return df.withColumn(count_column, lit(0))
    if dictionary.size_bytes <= max_bytes:
        masked = _mask_by_broadcast(df, name, dictionary.frame, mask)
    else:
        masked = _mask_by_join(df, name, dictionary, max_bytes, mask)
    output_columns = {
        name: col("_masked.text"),
        count_column: col("_masked.replacements"),
    }
    return masked.withColumns(output_columns).drop("_masked")


def _mask_by_broadcast(
    df: DataFrame, name: str, dictionary: DataFrame, mask: str
) -> DataFrame:
    automaton = _broadcast_automaton(dictionary.select("phrase", F.length("phrase")))

    @arrow_udf(_MASKED_SCHEMA)
    def mask_texts(texts: pa.Array) -> pa.Array:
        results = [
            _mask_spans(text, _find_candidate_spans(automaton.value, text), mask)
            for text in texts.to_pylist()
        ]
        return pa.array(results, _MASKED_ARROW_TYPE)

    return df.withColumn("_masked", mask_texts(column(name)))


def _mask_by_join(
    df: DataFrame, name: str, dictionary: Staged, max_bytes: int, mask: str
) -> DataFrame:
    prefixes = dictionary.frame.select(
        col("phrase").alias("opening"), F.length("phrase").alias("length")
    )
    for length in _PREFIX_LENGTHS:
        truncated = stage(
            prefixes.withColumn("opening", substring("opening", 1, length)).distinct(),
            "openings",
        )
        prefixes = truncated.frame
        if truncated.size_bytes <= max_bytes:
            break
    automaton = _broadcast_automaton(prefixes)

    @arrow_udf(_CANDIDATES_SCHEMA)
    def find_candidates(texts: pa.Array) -> pa.Array:
        results = [
            [
                (start, text[start:stop])
                for start, stop in _find_candidate_spans(automaton.value, text)
            ]
            for text in texts.to_pylist()
        ]
        return pa.array(results, _CANDIDATES_ARROW_TYPE)

    @arrow_udf(_MASKED_SCHEMA)
    def mask_texts(texts: pa.Array, spans: pa.Array) -> pa.Array:
        results = [
            _mask_spans(text, text_spans or [], mask)
            for text, text_spans in zip(texts.to_pylist(), spans.to_pylist())
        ]
        return pa.array(results, _MASKED_ARROW_TYPE)

    text_id = unhex(sha2(column(name), 256)).alias("_text_id")
    candidates = (
        df.select(column(name))
        .distinct()
        .select(text_id, inline(find_candidates(column(name))))
    )
    matches = join_dimension(
        candidates, dictionary, ["phrase"], "left_semi", costly_facts=True
    )
    span = array("start", col("start") + F.length("phrase"))
    spans_per_text = matches.groupBy("_text_id").agg(collect_list(span).alias("_spans"))
    with_spans = join_dimension(df.select("*", text_id), spans_per_text, ["_text_id"])
    return with_spans.withColumn("_masked", mask_texts(column(name), "_spans")).drop(
        "_text_id", "_spans"
    )


def _broadcast_automaton(prefixes: DataFrame) -> Broadcast:
    """Build and broadcast an automaton that maps each prefix to the lengths of the phrases starting with it."""
    lengths_by_prefix = defaultdict(list)
    for prefix, length in prefixes.collect():
        lengths_by_prefix[prefix].append(length)
    automaton = ahocorasick.Automaton()
    for prefix, phrase_lengths in lengths_by_prefix.items():
        automaton.add_word(prefix, (len(prefix), phrase_lengths))
    automaton.make_automaton()
    return prefixes.sparkSession.sparkContext.broadcast(automaton)


def _find_candidate_spans(
    automaton: ahocorasick.Automaton, text: str | None
) -> Iterator[tuple[int, int]]:
    for end_index, (prefix_length, phrase_lengths) in automaton.iter(text or ""):
        start = end_index + 1 - prefix_length
        yield from (
            (start, start + length)
            for length in phrase_lengths
            if start + length <= len(text)
        )


def _mask_spans(
    text: str | None, spans: Iterable[tuple[int, int]], mask: str
) -> tuple[str | None, int]:
    if text is None:
        return None, 0
    unmasked_parts, position = [], 0
    for start, stop in sorted(spans, key=lambda span: (span[0], -span[1])):
        if start >= position:
            unmasked_parts.append(text[position:start])
            position = stop
    return mask.join([*unmasked_parts, text[position:]]), len(unmasked_parts)
