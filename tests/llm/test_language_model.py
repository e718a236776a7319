import math
from collections import Counter

import pytest

from tablewright.llm.language_model import score_documents, train_language_model
from tablewright.llm.queries import language_model_scores
from tablewright.llm.queries_sql import SINGLE_TOKEN_SCORES
from tests.comparison import assert_same_rows, rows
from tests.llm.samples import DOCUMENT_SCHEMA, ascii_lower, split_words


def tokenize(text):
    return [None, *split_words(ascii_lower(text)), None]


def reference_scores(training, docs, order):
    """Yield reference scores, using a dictionary of quantised n-gram counts instead of the Bloom filter."""
    counts = Counter(
        tuple(tokens[end + 1 - length : end + 1])
        for tokens in map(tokenize, training)
        for end in range(1, len(tokens))
        for length in range(1, min(order, end + 1) + 1)
    )
    unigram_counts = [count for ngram, count in counts.items() if len(ngram) == 1]
    quantised = Counter(
        {
            ngram: (3 * 2 ** (count.bit_length() - 1) - 1) / 2
            for ngram, count in counts.items()
        }
    )

    def probability(ngram):
        if len(ngram) == 1:
            return (quantised[ngram] + 0.1) / (
                sum(unigram_counts) + 0.1 * (len(unigram_counts) + 1)
            )
        context_count = quantised[ngram[:-1]]
        return 0.5 * quantised[ngram] / (context_count + 20) + (
            1 - 0.5 * context_count / (context_count + 20)
        ) * probability(ngram[1:])

    for doc_id, text in docs:
        tokens = tokenize(text)
        ngrams = [
            tuple(tokens[max(end + 1 - order, 0) : end + 1])
            for end in range(1, len(tokens))
        ]
        yield doc_id, len(ngrams), sum(
            math.log10(probability(ngram)) for ngram in ngrams
        )


@pytest.fixture
def corpus(draw):
    training = [
        " ".join(draw.choices("aBcdéf", [9, 5, 3, 2, 1, 1], k=draw.randint(0, 30)))
        for _ in range(60)
    ]
    return [*training, None], [
        *enumerate(training[:20]),
        (None, "a b unseen c"),
        (1, "f f"),
        (1, "f f"),
        (30, None),
    ]


@pytest.mark.parametrize("order", [1, 2, 4])
def test_large_bloom_filter_matches_reference_scores(
    frame, corpus, small_batches, order
):
    training, docs = corpus
    model = train_language_model(
        frame("text string", training), order, bits_per_entry=4_096, shard_bytes=400
    )
    scored = score_documents(frame(DOCUMENT_SCHEMA, docs), model)
    assert_same_rows(
        scored.select("doc_id", "n_tokens", "score"),
        reference_scores(training, docs, order),
    )


def test_scores_match_with_and_without_broadcast(
    frame, corpus, small_batches, monkeypatch
):
    monkeypatch.setattr("tablewright.llm.language_model.CHUNK_BYTES", 300)
    training, docs = corpus
    model = train_language_model(frame("text string", training), 3, shard_bytes=30)
    without_broadcast = score_documents(
        frame(DOCUMENT_SCHEMA, docs), model, max_broadcast_bytes=0
    )
    assert rows(without_broadcast) == rows(
        score_documents(frame(DOCUMENT_SCHEMA, docs), model)
    )


def test_empty_model_assigns_probability_one_to_unseen_tokens(frame):
    scored = score_documents(
        frame(DOCUMENT_SCHEMA, [(1, "a b")]),
        train_language_model(frame(DOCUMENT_SCHEMA, [])),
    )
    assert rows(scored) == [(1, "a b", 3, 0, 0.0, 0.0)]


def test_query_matches_unigram_baseline_sql_and_beats_baseline_on_held_out_text(
    spark, data_dir, duck
):
    scored = language_model_scores(spark, data_dir)
    assert_same_rows(scored.drop("score"), duck.sql(SINGLE_TOKEN_SCORES))
    score, base_score = (
        scored.filter("held_out").groupBy().sum("score", "base_score").first()
    )
    assert base_score < score < 0
