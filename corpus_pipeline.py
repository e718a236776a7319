"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of input tables. A stage reads
the full output of the previous one, and all but the last preserve their input columns, including any extra ones. Null
and empty texts are dropped in the first stage. Rows with a null id are filtered as usual but never treated as
duplicates, repeated rows are deduplicated in the third stage, and an empty input produces an empty output.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from tablewright.llm.decontamination import drop_contaminated
from tablewright.llm.jaccard_join import JaccardJoin
from tablewright.llm.line_dedup import drop_shared_lines
from tablewright.llm.quality_rules import drop_low_quality
from tablewright.llm.queries import packing_manifest
from tablewright.scratch import stage_and_release
from tablewright.tables import open_table


def filter_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the weighed quality rules reject."""
    return drop_low_quality(docs)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove blocks of lines that appear in an earlier document, and drop documents left empty."""
    deduped_df = drop_shared_lines(docs)
    return (
        deduped_df.withColumn("n_chars", length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates."""
    return JaccardJoin(docs).deduplicated()


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the text overlaps the benchmark."""
    return drop_contaminated(docs, open_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every document chunk to a 2048-token sequence."""
    return packing_manifest(docs)


STAGES = [
    ("quality_rules", filter_low_quality),
    ("line_dedup", deduplicate_lines),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", decontaminate),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the ``documents`` table.

    Each stage's output is materialized as Parquet and deleted as soon as the next stage has written its own.
    """

    def run_stages(stages: Sequence) -> DataFrame:
        if not stages:
            return open_table(spark, sf_dir, "documents", spread=True)
        *upstream, (name, transform) = stages
        return stage_and_release(
            lambda: transform(spark, run_stages(upstream), sf_dir), name
        ).frame

    return run_stages(STAGES)
