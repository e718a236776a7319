import re

import numpy as np
import pytest
from pyspark.sql.functions import col

from tablewright.llm.label_model import fit_label_model
from tablewright.llm.quality_classifier import (
    classify_quality,
    train_quality_scorer,
    train_toxicity_scorer,
)
from tablewright.llm.quality_rules import drop_low_quality, apply_quality_rules
from tablewright.llm.queries import classified_documents, quality_rule_verdicts
from tablewright.llm.queries_sql import BASE_QUALITY_COUNTS
from tablewright.llm.text_signals import compute_text_signals
from tablewright.tables import open_table
from tests.comparison import assert_same_rows, get_physical_plan, rows
from tests.llm.samples import DOCUMENT_SCHEMA, random_junk, random_prose, split_words


def test_label_model_recovers_accuracies_without_ground_truth(frame):
    rng = np.random.default_rng(3)
    accuracy_on_good = np.array([0.95, 0.9, 0.8, 0.99, 0.6])
    accuracy_on_bad = np.array([0.9, 0.6, 0.8, 0.4, 0.5])
    is_good = rng.random((20_000, 1)) < 0.7
    is_correct = rng.random((20_000, 5)) < np.where(
        is_good, accuracy_on_good, accuracy_on_bad
    )
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((20_000, 5)) < 0.8)
    df = frame(
        ", ".join(f"{name} int" for name in "abcde"), list(map(tuple, votes.tolist()))
    )
    model = fit_label_model(
        df, {name: col(name) for name in df.columns}, min_accuracy_on_good=0.5
    )
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert list(model.accuracy_on_good.values()) == pytest.approx(
        accuracy_on_good, abs=0.03
    )
    assert list(model.accuracy_on_bad.values()) == pytest.approx(
        accuracy_on_bad, abs=0.03
    )


def test_base_counts_match_python_reference(frame, draw):
    parts = ["a ", "a ", "a ", "a\n", "b\t", "😀# ", "\n", "\x0b", "\xa0", "\r\n"]
    texts = [
        "".join(draw.choices(parts, k=draw.randint(0, 80))) for _ in range(200)
    ] + [None, "a " * 8, "a " * 9]
    expected = []
    for text in texts:
        words, lines = split_words(text), [
            line for line in (text or "").split("\n") if split_words(line)
        ]
        windows = [words[start : start + 8] for start in range(len(words) - 7)]
        repeated_starts = [
            start for start, window in enumerate(windows) if windows.count(window) > 1
        ]
        chars = "".join(words)
        repeated_positions = {
            start + offset for start in repeated_starts for offset in range(8)
        }
        expected.append(
            (
                len(words),
                len(chars),
                chars.count("#"),
                len(lines) - len(set(lines)),
                len(repeated_positions),
            )
        )
    signals_df = compute_text_signals(frame("text string", texts))
    assert_same_rows(
        signals_df.select(
            "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
        ),
        expected,
    )


def test_drops_junk_but_keeps_good_text_that_fails_one_rule(frame, draw):
    unpunctuated = random_prose(draw).replace(".", "")
    good_texts = [unpunctuated, *(random_prose(draw) for _ in range(150))]
    docs_df = frame(
        DOCUMENT_SCHEMA,
        list(
            enumerate(
                [
                    *good_texts,
                    *(random_junk(draw) for _ in range(40)),
                    "Too short.",
                    None,
                ]
            )
        ),
    )
    assert rows(drop_low_quality(docs_df)) == list(enumerate(good_texts))
    assert rows(
        apply_quality_rules(compute_text_signals(docs_df)).where("doc_id = 0"),
        "objections",
    ) == [(["whole_sentences"],)]


@pytest.mark.parametrize(("kind", "kept"), [(random_prose, 60), (random_junk, 0)])
def test_homogeneous_corpus_is_entirely_kept_or_dropped(frame, draw, kind, kept):
    assert (
        drop_low_quality(frame("text string", [kind(draw) for _ in range(60)])).count()
        == kept
    )


def test_text_signals_use_single_scan_without_python_udfs_or_shuffle(spark, data_dir):
    plan = get_physical_plan(
        compute_text_signals(open_table(spark, data_dir, "documents"))
    )
    assert (
        not re.search("Python|Pandas|Arrow|Exchange", plan)
        and plan.count("Scan parquet") == 2
    )


def test_rules_query_matches_reference_counts_and_labels(spark, data_dir, duck):
    verdicts_df = quality_rule_verdicts(spark, data_dir)
    expected = duck.sql(BASE_QUALITY_COUNTS)
    assert_same_rows(verdicts_df.select(expected.columns), expected)
    labelled_df = verdicts_df.join(open_table(spark, data_dir, "labels"), "doc_id")
    assert (
        labelled_df.selectExpr(
            "avg(int(kept = (quality = 1 AND NOT base_failed)))"
        ).first()[0]
        > 0.99
    )


def test_scorers_generalize_to_unseen_texts(frame, draw):
    def make_toxic_text():
        return random_prose(draw).replace(
            ".", f" {draw.choice(['Numbskull', 'nitwit'])}.", 1
        )

    docs_df = frame(
        "text string",
        [random_prose(draw) for _ in range(300)]
        + [random_junk(draw) for _ in range(100)],
    )
    labelled = (
        [(random_prose(draw), 0) for _ in range(150)]
        + [(make_toxic_text(), 1) for _ in range(40)]
        + [("x", None), (None, 1)]
    )
    labelled = frame(
        f"{DOCUMENT_SCHEMA}, toxic int",
        [(doc_id, *row) for doc_id, row in enumerate(labelled)],
    )
    scorers = train_quality_scorer(docs_df, max_rows=300), train_toxicity_scorer(
        labelled, labelled
    )
    holdout_rows = [
        row
        for _ in range(30)
        for row in [
            (random_prose(draw), True),
            (random_junk(draw), False),
            (make_toxic_text(), False),
        ]
    ]
    classified_df = classify_quality(
        frame(
            "text string, clean boolean", [*holdout_rows, (None, False), (" ", False)]
        ),
        *scorers,
    )
    assert rows(classified_df.where("kept != clean")) == []


def test_classifier_query_matches_held_out_quality_labels(spark, data_dir):
    labelled_df = classified_documents(spark, data_dir).join(
        open_table(spark, data_dir, "labels"), "doc_id"
    )
    assert (
        labelled_df.selectExpr("avg(int(round(quality_score) = quality))").first()[0]
        > 0.98
    )
