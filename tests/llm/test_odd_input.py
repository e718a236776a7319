"""Test every operator and pipeline stage on nulls, very long texts, duplicates, column name collisions and empty input."""

import random

import pytest
from pyspark.sql.functions import col, concat, lit

import corpus_pipeline
from tablewright.llm.decontamination import find_contamination
from tablewright.llm.language_model import score_documents, train_language_model
from tablewright.llm.line_dedup import remove_shared_lines
from tablewright.llm.page_templates import extract_main_text
from tablewright.llm.passage_dedup import remove_repeated_passages
from tablewright.llm.quality_classifier import classify_quality, train_quality_scorer
from tablewright.llm.quality_rules import apply_quality_rules
from tablewright.llm.text_signals import compute_text_signals
from tablewright.llm.url_filter import classify_urls, train_url_model
from tests.comparison import rows
from tests.llm.samples import DOCUMENT_SCHEMA, random_prose

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    "variant",
    "words",
    "lines",
    "count",
    "cuts",
    "seed",
    "fold",
    "slots",
    "answers",
    "_other_0",
    "a.b c",
]


def as_pages(docs):
    return docs.withColumns(
        {"url": concat(lit("https://"), "text"), "html": col("text")}
    )


def train_and_classify_urls(docs):
    pages = as_pages(docs)
    return classify_urls(
        pages, train_url_model(pages.withColumn("blocked", col("doc_id") > 4))
    )


ROW_PRESERVING_STEPS = {
    "quality rules": (
        lambda docs: apply_quality_rules(compute_text_signals(docs)),
        "kept",
        False,
    ),
    "quality classifier": (
        lambda docs: classify_quality(docs, train_quality_scorer(docs)),
        "kept",
        False,
    ),
    "language model": (
        lambda docs: score_documents(docs, train_language_model(docs)),
        "n_tokens",
        1,
    ),
    "passages": (remove_repeated_passages, "removed", []),
    "lines": (remove_shared_lines, "removed", []),
    "pages": (lambda docs: extract_main_text(as_pages(docs)), "text", ""),
    "urls": (train_and_classify_urls, "host", ""),
    "benchmark": (
        lambda docs: find_contamination(
            docs, docs.filter("doc_id < 5").selectExpr("doc_id AS item_id", "text")
        ),
        "contaminated",
        False,
    ),
}


@pytest.fixture(scope="module")
def odd_rows():
    rng = random.Random(5)
    text = random_prose(rng)
    other_text = random_prose(rng)
    long_texts = [random_prose(rng, 3_000), "again " * 100_000, "x" * 300_000]
    return [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, text),
        (4, text),
        (4, other_text),
        (None, text),
        *enumerate(long_texts, 5),
    ]


@pytest.fixture
def docs(frame, odd_rows):
    return frame(DOCUMENT_SCHEMA, odd_rows).withColumns(
        {name: lit("mine") for name in CONFLICTING_COLUMN_NAMES}
    )


@pytest.mark.parametrize("name", ROW_PRESERVING_STEPS)
def test_operator_preserves_row_count_and_passthrough_columns(docs, name):
    operator, result_column, expected_for_empty_text = ROW_PRESERVING_STEPS[name]
    result = operator(
        docs
        if result_column == "text"
        else docs.withColumn(result_column, lit("replace me"))
    )
    result_rows = result.collect()
    assert len(result_rows) == docs.count() and len(set(result.columns)) == len(
        result.columns
    )
    assert {row[name] for row in result_rows for name in CONFLICTING_COLUMN_NAMES} == {
        "mine"
    }
    assert [row[result_column] for row in result_rows if row.doc_id in (1, 2)] == [
        expected_for_empty_text
    ] * 2
    empty_result = operator(docs.filter("doc_id < 0"))
    assert empty_result.collect() == [] and set(empty_result.dtypes) == set(
        result.dtypes
    )


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_rules", [None, 4, 4, 4, 5]),
        ("line_dedup", [None, 1, 2, 3, 4, 4, 4, 5, 6, 7]),
        ("near_duplicates", [None, 1, 2, 3, 4, 5, 6, 7]),
        ("decontamination", [None, 1, 2, 3, 4, 4, 4, 5, 6, 7]),
        ("packing", [None, 1, 2, 3, 4, 4, 4, 5, 6, 7]),
    ],
)
def test_stage_handles_edge_cases_and_empty_input(spark, data_dir, docs, name, kept):
    stage = dict(corpus_pipeline.STAGES)[name]
    result = stage(spark, docs, data_dir)
    if name == "packing":
        result = result.filter("piece = 0")
    else:
        assert result.dtypes == docs.dtypes
    assert rows(result, "doc_id") == [(doc_id,) for doc_id in kept]
    assert stage(spark, docs.filter("doc_id < 0"), data_dir).collect() == []
