import time
from functools import partial

import pytest
from pyspark.sql.functions import col

from tablewright.models.enrichment import enrich_text
from tablewright.models.offline import first_sentence_provider
from tablewright.models.router import ModelRouter
from tablewright.operators.history import lineage, summarize_runs
from tablewright.plans.metered import compute_run_costs, run_model_job
from tablewright.plans.row_counts import CountedFrame
from tablewright.plans.run import JobRun
from tablewright.scratch import stage
from tablewright.session import run_concurrently
from tablewright.sinks.output import OutputFolder
from tests.comparison import get_physical_plan, rows
from tests.fake_models import unavailable_provider


@pytest.fixture
def output(spark, tmp_path):
    return OutputFolder(spark, tmp_path)


def read_audit_steps(output):
    return output.spark.read.parquet(output.path("audit", "steps"))


def failing_step(_):
    raise RuntimeError("out of order")


def test_audit_records_row_counts_and_column_changes(spark, frame, output):
    with JobRun(output, "demo") as run:
        df = run.step("read", "extract", lambda: spark.range(10))
        df = run.step(
            "parity",
            "transform",
            lambda df: df.select((col("id") % 2).alias("odd")).distinct(),
            df,
        )
        run.step("unused", "transform", lambda df: df.filter("odd > 5"), df)
        run.step("save", "load", lambda df: output.export(df, "odd.csv"), df)

    assert rows(
        read_audit_steps(output),
        "step_no",
        "step_name",
        "rows_in",
        "rows_out",
        "columns_added",
        "columns_removed",
    ) == [
        (1, "read", 0, 10, ["id"], []),
        (2, "parity", 10, 2, ["odd"], ["id"]),
        (3, "unused", 2, 0, [], []),
        (4, "save", 2, 2, [], []),
    ]
    expected_lineage = [
        ("id", "parity", "removed"),
        ("id", "read", "added"),
        ("odd", "parity", "added"),
    ]
    assert (
        rows(
            lineage(read_audit_steps(output)), "column_name", "step_name", "change_kind"
        )
        == expected_lineage
    )
    empty_calls_df = frame(
        "call_id long, run_id long, input_tokens long, output_tokens long, error_text string",
        [],
    )
    assert rows(
        summarize_runs(read_audit_steps(output), empty_calls_df),
        "run_status",
        "step_count",
        "rows_processed",
        "call_count",
    ) == [("completed", 4, 2, 0)]


def test_row_counting_does_not_rescan_source(spark, output):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    with JobRun(output, "demo") as run:
        df = run.step(
            "read",
            "extract",
            lambda: spark.range(100).mapInArrow(count_rows, "id long"),
        )
        df = run.step("dedup", "transform", lambda df: df.distinct(), df)
        run.step("save", "load", lambda df: output.warehouse.load(df, "ids"), df)
    assert rows_read.value == 100
    assert rows(run.audit(), "rows_out") == [(100,)] * 3


def test_failing_step_is_recorded_and_aborts_run_after_retries(spark, output):
    with pytest.raises(RuntimeError), JobRun(output, "demo", retry_seconds=0) as run:
        df = run.step("read", "extract", lambda: spark.range(3), snapshot=True)
        run.step("check", "transform", failing_step, df, retries=2)
        run.step("save", "load", lambda df: output.export(df, "never.csv"), df)
    assert rows(
        read_audit_steps(output),
        "step_name",
        "status",
        "attempts",
        "rows_out",
        "error_text",
    ) == [
        ("check", "failed", 3, None, "RuntimeError: out of order"),
        ("read", "completed", 1, 3, None),
    ]


def test_data_error_is_attributed_to_originating_lazy_step(spark, output):
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"), JobRun(
        output, "demo"
    ) as run:
        df = run.step("read", "extract", lambda: spark.range(3))
        df = run.step(
            "divide", "transform", lambda df: df.selectExpr("1 div id AS n"), df
        )
        df = run.step("double", "transform", lambda df: df.selectExpr("2 * n AS n"), df)
        run.load_table("save", df, "numbers")
    steps_df = read_audit_steps(output).withColumn(
        "blamed", col("error_text").contains("DIVIDE_BY_ZERO")
    )
    assert rows(steps_df, "step_no", "status", "rows_out", "blamed") == [
        (1, "completed", 3, None),
        (2, "failed", None, True),
        (3, "skipped", None, False),
        (4, "skipped", None, False),
    ]


def test_unevaluated_step_remains_pending(spark, output):
    with pytest.raises(RuntimeError), JobRun(output, "demo") as run:
        run.step(
            "check",
            "transform",
            failing_step,
            run.step("read", "extract", lambda: spark.range(3)),
        )
    assert rows(read_audit_steps(output), "step_no", "status") == [
        (1, "pending"),
        (2, "failed"),
    ]


def test_loaded_table_supports_predicate_pushdown(spark, output):
    with JobRun(output, "demo") as run:
        loaded_df = run.load_table("save", spark.range(10), "numbers")
    assert "GreaterThan(id,5)" in get_physical_plan(loaded_df.filter("id > 5"))
    assert rows(run.audit(), "rows_in", "rows_out") == [(10, 10)]


def test_costs_are_computed_from_per_run_logs(frame, output):
    texts_df = frame("text string", ["One.", None])
    summarize = partial(enrich_text, name="text", operations=["summary"])
    for provider in (first_sentence_provider(), unavailable_provider()):
        run_model_job(output, "summaries", texts_df, summarize, ModelRouter(provider))
    schema = "provider string, model_prefix string, input_usd double, output_usd double"
    prices_df = frame(schema, [("offline", "", 1e6, 2e6)])
    successful_run, outage_run = sorted(compute_run_costs(output, prices_df).collect())
    assert (
        successful_run.rows_processed,
        successful_run.call_count,
        successful_run.failed_calls,
    ) == (2, 1, 0)
    assert (
        successful_run.cost_usd
        == successful_run.input_tokens + 2 * successful_run.output_tokens
        > 0
    )
    assert (outage_run.call_count, outage_run.failed_calls, outage_run.cost_usd) == (
        0,
        1,
        0,
    )


def test_run_reports_input_parse_errors(output, tmp_path):
    (tmp_path / "a.csv").write_text("n,s\n1,a\n2,a,b\n3\nx,a\n")
    (tmp_path / "b.ndjson").write_text('{"n": 4}\n{"n"\n')
    with JobRun(output, "demo") as run:
        csv_df = run.read_files("first", tmp_path / "a.csv", "n int", "csv")
        ndjson_df = run.read_files("second", tmp_path / "b.ndjson", "n int", "ndjson")
        assert rows(run.load_table("save", csv_df.union(ndjson_df), "numbers")) == [
            (None,),
            (1,),
            (2,),
            (3,),
            (4,),
        ]
    assert rows(output.report("demo_first_problems")) == [
        ("mistyped n", 1),
        ("ragged", 2),
    ]
    assert rows(output.report("demo_second_problems")) == [("malformed", 1)]


def test_row_counts_exclude_failed_attempts(spark, output):
    conditions = iter(["assert_true(id < 90) IS NULL", "true"])
    with JobRun(output, "demo", retry_seconds=0) as run:
        df = run.step("read", "extract", lambda: spark.range(0, 100, numPartitions=20))
        run.step(
            "save",
            "load",
            lambda df: output.export(df.filter(next(conditions)), "ids.parquet"),
            df,
            retries=1,
        )
    assert rows(run.audit(), "step_name", "attempts", "rows_out") == [
        ("read", 1, 100),
        ("save", 2, 100),
    ]


def test_recomputed_tasks_do_not_double_count_rows(spark, tmp_path):
    def wait_for(marker):
        deadline = time.monotonic() + 60
        while not (tmp_path / marker).exists() and time.monotonic() < deadline:
            time.sleep(0.05)

    def block_until_shuffle_loss(batches):
        (tmp_path / "reading").touch()
        wait_for("lost")
        yield from batches

    def simulate_shuffle_loss():
        wait_for("reading")
        spark_env = spark.sparkContext._jsc.sc().env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        (tmp_path / "lost").touch()

    counted = CountedFrame(spark.range(0, 100, numPartitions=4))
    num_partitions = spark.sparkContext.defaultParallelism + 1
    shuffled_df = counted.frame.repartition(num_partitions, "id").mapInArrow(
        block_until_shuffle_loss, "id long"
    )
    staged, _ = run_concurrently(
        spark, lambda: stage(shuffled_df), simulate_shuffle_loss
    )
    assert (
        staged.rows,
        counted.rows(may_recount=False),
        counted.rows(may_recount=True),
    ) == (100, None, 100)


def test_resume_uses_only_snapshots_from_incomplete_run(spark, output):
    def run_job(num_rows, second_step=lambda df: df, third_step=lambda df: df):
        with JobRun(output, "demo", resume=True) as run:
            df = run.step(
                "first", "extract", lambda: spark.range(num_rows), snapshot=True
            )
            run.step(
                "third",
                "transform",
                third_step,
                run.step("second", "transform", second_step, df, snapshot=True),
            )
        return [
            (status, count)
            for _, status, count in rows(run.audit(), "step_no", "status", "rows_out")
        ]

    assert run_job(1) == [("completed", 1)] * 3
    with pytest.raises(RuntimeError):
        run_job(2, second_step=failing_step)
    with pytest.raises(RuntimeError):
        run_job(3, third_step=failing_step)
    assert run_job(4) == [("skipped", 2), ("skipped", 2), ("completed", 2)]


def test_step_requires_known_type_and_valid_unique_name(spark, output):
    run = JobRun(output, "demo")
    run.step("read", "extract", lambda: spark.range(1))
    for name, step_type in [
        ("read", "extract"),
        ("../up", "extract"),
        ("other", "magic"),
    ]:
        with pytest.raises(ValueError):
            run.step(name, step_type, lambda: spark.range(1))
