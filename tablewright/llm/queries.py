"""Queries that run each operator with production settings on a directory of tables. Each takes ``(spark, data_dir)``.

The tables are ``documents`` (doc_id, text), ``pages`` (page_id, url, html), ``benchmark`` (item_id, text) and
``labels`` (doc_id, toxic).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
)

from tablewright.llm.decontamination import find_contamination
from tablewright.llm.jaccard_join import JaccardJoin
from tablewright.llm.language_model import score_documents, train_language_model
from tablewright.llm.line_dedup import remove_shared_lines
from tablewright.llm.packing import Capacity, pack_pieces
from tablewright.llm.page_templates import extract_main_text
from tablewright.llm.passage_dedup import remove_repeated_passages
from tablewright.llm.quality_classifier import (
    classify_quality,
    train_quality_scorer,
    train_toxicity_scorer,
)
from tablewright.llm.quality_rules import apply_quality_rules
from tablewright.llm.text_signals import compute_text_signals
from tablewright.llm.tokenizing import tokenize_documents, resolve_tokenizer_path
from tablewright.tables import open_table

TOKENIZER_FILE_NAME = "byte_bpe_50k.json"


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (5-word shingles, Jaccard threshold 0.8)."""
    return JaccardJoin(_load_documents(spark, data_dir)).classes()


def classified_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for quality (trained on heuristics only) and toxicity (trained on the labels table)."""
    docs = _load_documents(spark, data_dir)
    toxicity_scorer = train_toxicity_scorer(docs, open_table(spark, data_dir, "labels"))
    return classify_quality(docs, train_quality_scorer(docs), toxicity_scorer).drop(
        "text"
    )


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset of each document piece."""
    return packing_manifest(_load_documents(spark, data_dir))


def packing_manifest(docs: DataFrame) -> DataFrame:
    """Pack a corpus into 2048-token sequences and return each piece's position and a checksum of its token ids."""
    capacity = Capacity(tokens=2048)
    pieces = tokenize_documents(
        docs, resolve_tokenizer_path(TOKENIZER_FILE_NAME), capacity.longest_piece
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("token_ids")).drop("token_ids"), capacity
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with the benchmark, with a digest of the matching item ids."""
    contamination = find_contamination(
        _load_documents(spark, data_dir), open_table(spark, data_dir, "benchmark")
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    item_columns = {
        "n_items": size("item_ids").cast("bigint"),
        "items_sha256": sha2(item_ids_csv, 256),
    }
    return contamination.withColumns(item_columns).select(
        "doc_id", "n_words", "n_hit", *item_columns, "contaminated", "longest_match"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a language model trained with 10% of documents held out."""
    docs = _load_documents(spark, data_dir).withColumn(
        "held_out", crc32(col("doc_id").cast("string")) % 10 == 0
    )
    model = train_language_model(docs.filter(~col("held_out")))
    scored = score_documents(docs, model).withColumn(
        "train_tokens", lit(model.tokens).cast("bigint")
    )
    return scored.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from each page."""
    articles = extract_main_text(
        open_table(spark, data_dir, "pages", spread=True).select(
            "page_id", "url", "html"
        )
    )
    return articles.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base counts and whether it passes the weighted vote of the quality rules."""
    scored = apply_quality_rules(
        compute_text_signals(_load_documents(spark, data_dir)).drop("text")
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return scored.select(
        "doc_id",
        *count_columns,
        "base_failed",
        "kept",
        "quality_probability",
        "objections"
    )


def documents_without_repeated_passages(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Remove from each document any passages of 50 or more words that occur earlier in the corpus."""
    return remove_repeated_passages(_load_documents(spark, data_dir))


def documents_without_shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document any blocks of lines shared with earlier documents."""
    return remove_shared_lines(_load_documents(spark, data_dir))


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_table(spark, data_dir, "documents", spread=True).select(
        "doc_id", "text"
    )
