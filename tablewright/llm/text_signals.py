"""Counts that tell prose from junk, and the rules that vote on them. Everything here is a built-in expression."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from tablewright.functions.columns import evaluate_once
from tablewright.llm.corpus import isolate_inputs, restore_columns
from tablewright.llm.label_model import vote

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = "[#*$%&|<>]"
REPEAT_WINDOW = 8

# The most frequent function words of each language.
STOP_WORDS = {
    "en": "the of and to a in is that it for was on with as be by are this at from",
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
    "es": "de la que el en y los del se las por un para con no una su al es lo",
    "fr": "de la le et les des en un du une que est pour qui dans par sur pas au avec",
}


def compute_text_signals(docs: DataFrame) -> DataFrame:
    """Add counts over each whole ``text``; a null or empty one has 0 of everything.

    Words are runs without ASCII white space, and lines are the parts between line feeds that hold a word.

    - n_words, n_distinct_words, n_function_words, n_letterless_words; word_chars: the code points in words
    - n_echoed_words: words equal to the word before them
    - n_repeat_words: words in eight-word windows that the text holds twice or more, the first included
    - n_symbols, n_capitals, n_non_letters: characters of each kind within words
    - n_lines; n_dup_lines: those equal to an earlier one; n_sentence_lines: those that end like a sentence
    """
    text = coalesce("text", lit(""))
    words = col("words")
    lines = col("lines")
    parts = {
        "words": regexp_extract_all(text, lit(WORD_PATTERN), 0),
        "lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)),
    }
    function_words = sorted(
        {word for listed in STOP_WORDS.values() for word in listed.split()}
    )
    signals = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": _count_words_in_repeated_windows(words, REPEAT_WINDOW),
        "n_distinct_words": size(array_distinct(words)),
        "n_function_words": size(
            F.filter(words, lambda word: word.isin(function_words))
        ),
        "n_letterless_words": regexp_count(
            concat(lit(" "), text), lit(r"\s[^\p{L}\s]++(?!\S)")
        ),
        "n_echoed_words": size(
            F.filter(words, lambda word, place: word == get(words, place - 1))
        ),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_non_letters": regexp_count(text, lit(r"[^\p{L}\s\p{M}]")),
        "n_lines": size(lines),
        "n_sentence_lines": size(
            F.filter(lines, lambda line: line.rlike(r"""[.!?…。]["'”»)]?\s*+$"""))
        ),
    }
    split = isolate_inputs(docs, text="string").withColumns(parts)
    return restore_columns(
        split.withColumns(
            {name: count.cast("bigint") for name, count in signals.items()}
        ),
        docs,
        *signals
    )


def standard_votes() -> dict[str, Column]:
    """Overlapping rules over the counts of ``measure_texts``, by name.

    Each approves of a share that is usual in prose and objects to one far from it. It abstains in between, and
    where the text is too short for the share to mean anything.
    """

    def share(part: str, whole: str, least: int) -> Column:
        return when(col(whole) >= least, try_divide(col(part), col(whole)))

    def low(value: Column, usual: float, excessive: float) -> Column:
        return vote(value <= usual, value > excessive)

    def high(value: Column, usual: float, lacking: float) -> Column:
        return vote(value >= usual, value < lacking)

    word_length = share("word_chars", "n_words", 10)
    # The vocabulary of prose grows at least with the square root of its length.
    richness = share("n_distinct_words", "n_words", 20) * sqrt("n_words")
    return {
        "few_symbols": low(share("n_symbols", "n_words", 3), 0.02, 0.1),
        "mostly_letters": low(share("n_non_letters", "word_chars", 40), 0.1, 0.25),
        "real_words": low(share("n_letterless_words", "n_words", 3), 0.05, 0.2),
        "few_capitals": low(share("n_capitals", "word_chars", 40), 0.1, 0.4),
        "function_words": high(share("n_function_words", "n_words", 30), 0.15, 0.05),
        "word_length": vote(word_length.between(3.5, 8), ~word_length.between(3, 12)),
        "rich_vocabulary": high(richness, 3.5, 2.5),
        "few_echoes": low(share("n_echoed_words", "n_words", 10), 0.05, 0.2),
        "few_repeats": low(share("n_repeat_words", "n_words", 100), 0.1, 0.3),
        "distinct_lines": low(share("n_dup_lines", "n_lines", 4), 0.1, 0.4),
        "whole_sentences": high(share("n_sentence_lines", "n_lines", 2), 0.95, 0.5),
    }


def _count_words_in_repeated_windows(words: Column, width: int) -> Column:
    """Hashes clear the many texts without a repeat. In the others, the windows themselves are sorted and compared."""

    def window_at(start: Column) -> Column:
        # Inside a lambda, ``slice`` copies the whole array on every call, so the words are fetched one by one.
        text = concat_ws(" ", *[words[start + step] for step in range(width)])
        return struct(text.alias("text"), start.alias("at"))

    def widened(step: int, hashes: Column) -> Column:
        ahead = F.slice(hashes, step + 1, size(hashes))
        return zip_with(
            hashes, ahead, lambda own, later: own.bitwiseXOR(shiftleft(later, step))
        )

    def repeated_starts(ordered: Column) -> Column:
        def has_twin(window: Column, place: Column) -> Column:
            return window["text"].isin(
                get(ordered, place - 1)["text"], get(ordered, place + 1)["text"]
            )

        return sort_array(F.filter(ordered, has_twin)["at"])

    def covered(ordered: Column) -> Column:
        gains = transform(
            ordered,
            lambda start, place: F.least(start - get(ordered, place - 1), lit(width)),
        )
        return aggregate(gains, lit(0), lambda total, gain: total + gain)

    hashes, span = transform(words, lambda word: xxhash64(word)), 1
    while span < width:
        step = min(span, width - span)
        hashes, span = evaluate_once(hashes, partial(widened, step)), span + step
    last_start = size(words) - width
    # The words after the last start all have the hash null, which is one more distinct value.
    all_distinct = size(array_distinct(hashes)) == last_start + 2
    windows = sort_array(transform(sequence(lit(0), last_start), window_at))
    exact = evaluate_once(evaluate_once(windows, repeated_starts), covered)
    return when(last_start <= 0, 0).when(all_distinct, 0).otherwise(exact)
