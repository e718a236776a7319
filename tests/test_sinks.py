import datetime as dt
import math
import os
import random
import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, length, lit

from tablewright import paths
from tablewright.queries.operations import export_file_formats
from tablewright.scratch import scratch_path, stage, stage_and_release
from tablewright.sinks.files import SPARK_FORMATS, export, read_export
from tablewright.sinks.keyed_table import KeyedTable, MergeCounts
from tablewright.sinks.warehouse import (
    LoadResult,
    LoadRejectedError,
    Warehouse,
    load_jdbc,
)
from tests.comparison import get_physical_plan, rows

VERSIONED_SCHEMA = "key string, version int, note string"


@pytest.mark.parametrize("file_format", SPARK_FORMATS)
def test_export_round_trips_and_overwrites_previous_export(
    spark, frame, tmp_path, file_format
):
    texts = [
        None,
        "",
        " ",
        "\t a\xa0",
        "N/A",
        "\\N",
        '"',
        '\\"',
        "a,b\\",
        "#",
        "one\r\ntwo\nthree\r",
        "😀",
        "😀",
    ]
    timestamp = dt.datetime(2025, 11, 2, 8, 30, 0, 123456, tzinfo=dt.UTC)
    numeric_rows = [
        (None, value, None) for value in (None, math.nan, -math.inf, 0.1 + 0.2)
    ]
    df = frame(
        "text string, number double, seen timestamp",
        [(text, 1.0, timestamp) for text in texts] + numeric_rows,
    )
    path = tmp_path / "new folder" / f"rows.{file_format}"
    export(df, path)
    result = export(df, path)
    exported_df = read_export(spark, path, df.schema)
    assert (result.file_format, result.rows, exported_df.count()) == (
        file_format,
        17,
        17,
    ) and result.size_kb > 0
    assert df.exceptAll(exported_df).collect() == []


def test_csv_export_serializes_nested_columns_as_json(spark, frame, tmp_path):
    export(
        frame("id int, tags array<string>", [(1, ["a", None])]), tmp_path / "out", "csv"
    )
    assert rows(read_export(spark, tmp_path / "out", "id int, tags string", "csv")) == [
        (1, '["a",null]')
    ]


def test_export_rejects_unknown_formats_and_paths_with_unrelated_files(frame, tmp_path):
    (tmp_path / "thesis.txt").write_text("keep me")
    with pytest.raises(ValueError, match="xlsx"):
        export(frame("n int", [1]), tmp_path / "out.xlsx")
    for path in (tmp_path, tmp_path / "thesis.txt"):
        with pytest.raises(FileExistsError):
            export(frame("n int", [1]), path, "csv")
    assert (tmp_path / "thesis.txt").read_text() == "keep me"


def test_load_modes(spark, frame, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "it's here")
    two_row_df = frame("n int", [1, 1])
    three_row_df = frame("n int", [2, 3, None])
    assert warehouse.load(two_row_df, "t", "append") == LoadResult("t", 2, 2)
    assert warehouse.load(three_row_df, "t", "append") == LoadResult("t", 3, 5)
    for name, mode in [("t", "create"), ("t", "merge"), ("../t", "replace")]:
        with pytest.raises(LoadRejectedError):
            warehouse.load(two_row_df, name, mode)
    assert warehouse.table("t").count() == 5
    assert warehouse.load(
        three_row_df.withColumn("m", lit(1)), "t", "replace"
    ) == LoadResult("t", 3, 3)
    assert rows(
        warehouse.sql("SELECT sum(n + m) FROM t WHERE n > :least", least=2)
    ) == [(4,)]
    assert spark.catalog.currentDatabase() == "default"
    with pytest.raises(LoadRejectedError):
        load_jdbc(two_row_df, "jdbc:unused", "t", "merge")


def test_tables_are_discovered_without_persistent_catalog(spark, frame, tmp_path):
    Warehouse(spark, os.path.relpath(tmp_path)).load(frame("n int", [1]), "t", "create")
    assert (
        Warehouse(spark, tmp_path, "later_session")
        .load(frame("n int", [2]), "t", "append")
        .total_rows
        == 2
    )


def test_failed_replace_preserves_existing_rows(spark, frame, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.load(frame("n int", [1]), "t")
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        warehouse.load(
            spark.range(0, 8, numPartitions=4).selectExpr("1 div (id - 7) AS n"), "t"
        )
    assert (
        rows(warehouse.table("t"))
        == rows(Warehouse(spark, tmp_path, "after_failure").table("t"))
        == [(1,)]
    )
    warehouse.load(warehouse.table("t").selectExpr("n + 1 AS n"), "t")
    assert rows(warehouse.table("t")) == [(2,)] and len(warehouse.superseded("t")) == 2


def test_filesystem_takes_precedence_over_stale_catalog(spark, frame, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    stale_warehouse = Warehouse(spark, tmp_path, "behind")
    warehouse.load(frame("n int", [1, 2]), "t")
    assert stale_warehouse.load(frame("n int", [3]), "t", "append").total_rows == 3
    warehouse.drop("t")
    assert not stale_warehouse.has("t")
    assert stale_warehouse.load(frame("n int", [4]), "t", "append").total_rows == 1
    assert rows(warehouse.sql("SELECT * FROM t")) == [(4,)]


def test_small_key_lookup_prunes_partitions_and_size_avoids_table_scan(
    spark, frame, tmp_path, monkeypatch
):
    table = KeyedTable(
        spark, tmp_path, VERSIONED_SCHEMA, ["key"], ["version"], max_parts=2
    )
    for version in range(3):
        table.merge(
            frame(
                VERSIONED_SCHEMA,
                [(str(key + 50 * version), version, "") for key in range(100)],
            )
        )
    matched_df = table.read(frame("key string", ["60"]))
    assert rows(matched_df) == [("60", 1, "")]
    assert re.search(
        r"PartitionFilters: .*_bucket#\d+ = \d+.*\nPushedFilters: .*EqualTo\(_hash",
        get_physical_plan(matched_df),
    )
    monkeypatch.delattr(KeyedTable, "read")
    assert table.size() == 200


def test_merge_counts_inserts_and_updates_and_is_idempotent(spark, frame, tmp_path):
    table = KeyedTable(spark, tmp_path / "t", VERSIONED_SCHEMA, ["key"], ["version"])
    first_df = frame(
        VERSIONED_SCHEMA,
        [("a", 1, "old"), ("b", 5, "kept"), (None, 1, "x"), (None, 1, "x")],
    )
    second_df = frame(
        VERSIONED_SCHEMA, [("a", 2, None), ("b", 4, "stale"), ("c", 1, "new")]
    )
    assert rows(table.read()) == []
    assert [table.merge(batch_df) for batch_df in (first_df, second_df, first_df)] == [
        MergeCounts(3, 0),
        MergeCounts(1, 1),
        MergeCounts(0, 0),
    ]
    assert rows(table.read()) == [
        (None, 1, "x"),
        ("a", 2, None),
        ("b", 5, "kept"),
        ("c", 1, "new"),
    ]


def test_partial_write_is_ignored_and_can_be_retried(spark, frame, tmp_path):
    table = KeyedTable(spark, tmp_path, VERSIONED_SCHEMA, ["key"], ["version"])
    table.put(frame(VERSIONED_SCHEMA, [("a", 1, "old")]))
    uncommitted_dir = tmp_path / "_part=000000002-000000002"
    uncommitted_dir.mkdir()
    (uncommitted_dir / "part-0.parquet").write_text("half a file")
    assert rows(table.read()) == [("a", 1, "old")]
    assert table.merge(frame(VERSIONED_SCHEMA, [("a", 2, "new")])) == MergeCounts(0, 1)
    assert rows(table.read()) == [("a", 2, "new")]


def test_compaction_preserves_latest_rows_and_clear_empties_table(
    spark, frame, tmp_path
):
    rng, written_rows = random.Random(1), []
    table = KeyedTable(
        spark, tmp_path, VERSIONED_SCHEMA, ["key"], ["version"], max_parts=2
    )
    for size in (3000, 5, 5, 5, 5):
        batch = [
            (str(rng.randrange(size)), rng.randrange(9), str(rng.random()))
            for _ in range(size)
        ]
        table.put(frame(VERSIONED_SCHEMA, batch))
        written_rows += batch
    latest_rows = list({row[0]: row for row in sorted(written_rows)}.values())
    assert rows(table.read()) == latest_rows
    assert table.superseded() and not any(
        part_dir.endswith("1-000000001") for part_dir in table.superseded()
    )
    table.compact()
    assert rows(table.read()) == latest_rows
    table.clear()
    assert rows(table.read()) == []


def test_stage_materializes_result_and_collects_metrics(spark):
    staged = stage(
        spark.range(100).select(expr("uuid()").alias("id")), longest=F.max(length("id"))
    )
    assert (staged.rows, staged.metrics) == (
        100,
        {"longest": 36},
    ) and staged.size_bytes > 3600
    assert rows(staged.frame) == rows(staged.frame)


def test_stage_and_release_deletes_only_intermediate_results(spark):
    source_df = stage(spark.range(3)).frame
    intermediate_dfs = []

    def build():
        intermediate_dfs.append(stage(source_df.filter("id > 0")).frame)
        return intermediate_dfs[0].filter("id < 2")

    assert rows(stage_and_release(build).frame) == [(1,)] and source_df.count() == 3
    assert not any(
        paths.exists(spark, path) for path in intermediate_dfs[0].inputFiles()
    )
    with pytest.raises(ValueError, match="not a scratch folder"):
        paths.remove_temp_dir(spark, "somewhere/else")


def test_scratch_path_requires_shared_directory_on_cluster():
    spark_context = SimpleNamespace(
        master="spark://cluster.example:7077", getCheckpointDir=lambda: None
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=spark_context), "stage")


def test_sales_exports_are_compressed_and_lossless(spark, tmp_path):
    note = ' "é",\\\r\n😀 ' * 10
    sales_df = spark.range(2_000).select(
        col("id").alias("quantity"), lit(note).alias("notes")
    )
    sales_df.write.parquet(str(tmp_path / "store_transactions.parquet"))
    report = export_file_formats(spark, str(tmp_path)).collect()
    assert [(row.rows_read, row.notes_chars) for row in report] == [
        (2_000, 2_000 * len(note))
    ] * 4
    assert max(row.size_kb for row in report) < 50


def test_large_text_export_is_split_into_files_for_parallel_reads(spark, tmp_path):
    df = spark.range(0, 300_000, numPartitions=1)
    exported_df = read_export(
        spark, export(df, tmp_path / "numbers.csv").path, df.schema
    )
    assert (
        len(exported_df.inputFiles()) == 2 and exported_df.distinct().count() == 300_000
    )
