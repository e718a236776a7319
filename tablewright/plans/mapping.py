"""Mapping job: use a model to map each file's columns to target columns, then load all records under those names."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_position,
    array_sort,
    col,
    get,
    transform,
)

from tablewright.models.mapping import (
    columns_from_names,
    select_one_to_one_mappings,
    propose_mappings,
)
from tablewright.models.router import ModelRouter
from tablewright.operators.schema_matching import MIN_ACCEPTED_CONFIDENCE
from tablewright.plans.run import JobRun
from tablewright.sinks.output import OutputFolder
from tablewright.sources import delimited
from tablewright.sources.folders import read_text_files

TABLE = "mapped_records"


def run_mapping_job(
    spark: SparkSession,
    source: str | DataFrame,
    targets: Sequence[str],
    output: str,
    models: ModelRouter,
    min_confidence: float = MIN_ACCEPTED_CONFIDENCE,
) -> DataFrame:
    """Overwrite the table ``mapped_records`` with the records of all CSV and TSV files, and return it.

    Sends one request per file, with each column's normalized name and first five values. Each target takes the leftmost
    proposed column that meets ``min_confidence``, or null if there is none. The file_mappings report has each file's
    proposals, applied mapping, unmapped columns and targets, and the error if the model gave no usable response.
    """
    files = read_text_files(spark, source)
    folder = OutputFolder(spark, output)
    source_names = col("source.column_name")

    def get_position(pair: Column) -> Column:
        return array_position(source_names, pair["source_column"]).cast("int") - 1

    def get_position_for_target(target: Column) -> Column:
        return get_position(
            get(F.filter("mapping", lambda pair: pair["target_column"] == target), 0)
        )

    def map_files(samples: DataFrame) -> DataFrame:
        accepted = F.filter(
            "proposals", lambda pair: pair["confidence"] >= min_confidence
        )
        mapping = select_one_to_one_mappings(
            array_sort(accepted, lambda a, b: get_position(a) - get_position(b))
        )
        proposed = propose_mappings(
            samples.withColumn("target", columns_from_names(targets)), models
        )
        mapped = proposed.withColumn("mapping", mapping).withColumns(
            {
                "unmapped_columns": array_except(source_names, "mapping.source_column"),
                "unmapped_targets": array_except(
                    "target.column_name", "mapping.target_column"
                ),
                "positions": transform("target.column_name", get_position_for_target),
            }
        )
        return folder.save_report(mapped.drop("source", "target"), "file_mappings")

    with JobRun(folder, "target_mapping", models=[models]) as run:
        rows = run.step(
            "describe",
            "extract",
            lambda: delimited.sample_column_values(files).toDF("file_id", "source"),
        )
        rows = run.step("map", "ai_transform", map_files, rows)
        rows = run.step(
            "read",
            "transform",
            lambda df: delimited.read_records_by_position(files, df, targets),
            rows,
        )
        run.load_table("load", rows, TABLE)
    return folder.warehouse.table(TABLE)
