"""Filtering by the weighed votes of quality rules, where no single rule has the last word.

The texts are read once, by built-in expressions only, and nothing is shuffled but counts of votes.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, when

from tablewright.llm.corpus import isolate_inputs, restore_columns
from tablewright.llm.label_model import BAD, fit_label_model
from tablewright.llm.text_signals import compute_text_signals, standard_votes
from tablewright.scratch import stage


def apply_quality_rules(
    measured: DataFrame,
    votes: Mapping[str, Column] | None = None,
    min_probability: float = 0.5,
    min_words: int = 20,
    max_repeat_percent: int = 30,
) -> DataFrame:
    """Add quality columns to the output of ``compute_text_signals``, estimating rule accuracies from all rows.

    - base_failed: the text has fewer than ``min_words`` words, or more than ``max_repeat_percent`` are in repeated spans
    - kept: not base_failed, and quality_probability is at least ``min_probability``
    - quality_probability: the posterior probability of good quality, given all votes
    - objections: the names of the rules that voted against the row

    Null and empty texts fail the base checks. Rows are evaluated only on their signals, so null ids and duplicate rows
    are allowed. Empty input returns an empty DataFrame. The input is materialized once, so drop the text column first
    if it is not needed in the result.
    """
    votes = votes or standard_votes()
    signals = stage(measured, "signals").frame
    probability = fit_label_model(signals, votes).posterior(votes)
    word_count = col("n_words")
    base_failed = (word_count < min_words) | (
        100 * col("n_repeat_words") > max_repeat_percent * word_count
    )
    return signals.withColumns(
        {
            "base_failed": base_failed,
            "kept": ~base_failed & (probability >= min_probability),
            "quality_probability": probability,
            "objections": array_compact(
                array(*[when(vote == BAD, name) for name, vote in votes.items()])
            ),
        }
    )


def drop_low_quality(docs: DataFrame, **options) -> DataFrame:
    """Return the rows that pass ``apply_quality_rules`` with the given options, leaving all columns unchanged."""
    scored = apply_quality_rules(
        compute_text_signals(isolate_inputs(docs, text="string")), **options
    )
    return restore_columns(scored.filter("kept"), docs)
