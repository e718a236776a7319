"""Run job steps with audit logging, retries and snapshots for resuming.

Steps are ordinary function calls that compose a single lazy plan; this module does not schedule them.
"""

import datetime as dt
import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tablewright import paths
from tablewright.frames import create_small_df, union_all
from tablewright.models.router import CALL_SCHEMA, ModelRouter
from tablewright.operators.history import column_changes
from tablewright.plans.checked_input import ValidatedInput
from tablewright.plans.row_counts import CountedFrame
from tablewright.session import run_concurrently
from tablewright.sinks.files import export
from tablewright.sinks.output import OutputFolder

logger = logging.getLogger(__name__)

STEP_TYPES = ("extract", "transform", "ai_transform", "load")
AUDIT_SCHEMA = (
    "step_id bigint, run_id bigint, job_name string, step_no int, step_name string, step_type string, "
    "status string, attempts int, started_at timestamp, finished_at timestamp, duration_seconds double, "
    "rows_in bigint, rows_out bigint, columns_added array<string>, columns_removed array<string>, error_text string"
)
CALL_LOG_SCHEMA = f"task string, {CALL_SCHEMA}, run_id bigint"


@dataclass
class _Step:
    number: int
    name: str
    step_type: str
    source: CountedFrame | None
    started_at: dt.datetime
    seconds: float = 0.0
    status: str = "failed"
    attempts: int = 0
    result: CountedFrame | None = None
    error_text: str | None = None


class JobRun:
    """Context manager for a single job run.

    On exit, including on error, steps are appended to ``audit/steps`` in the output folder, added and removed
    columns to ``audit/column_changes``, and calls made through ``models`` to ``audit/model_calls``.
    With ``resume``, steps that have a complete snapshot from an unfinished earlier run are skipped.
    """

    def __init__(
        self,
        output: OutputFolder,
        job_name: str,
        resume: bool = False,
        retry_seconds: float = 1.0,
        models: Sequence[ModelRouter | None] = (),
    ):
        self.output = output
        self.job_name = job_name
        self.run_id = time.time_ns() // 1000
        self._retry_seconds = retry_seconds
        self._steps: list[_Step] = []
        self._failed = False
        self._models = list(filter(None, models))
        self._inputs: dict[str, ValidatedInput] = {}
        self._calls: list[DataFrame] = []
        # A resumed run inherits the earlier run's series ID and only reuses snapshots marked with that ID.
        markers = paths.list_dir(output.spark, self._snapshot_path("_series"))
        has_unfinished_run = markers and not markers[-1].endswith(".done")
        self._series = (
            markers[-1] if resume and has_unfinished_run else str(self.run_id)
        )

    def __enter__(self) -> "JobRun":
        paths.touch(self.output.spark, self._snapshot_path("_series", self._series))
        return self

    def __exit__(self, error_type, error, traceback) -> None:
        self._failed = error is not None
        if self._failed:
            self._settle_lazy_steps(error)
        audit_df = self.audit().coalesce(1)
        logs = {"steps": audit_df, "column_changes": column_changes(audit_df)}
        if self._models:
            logs["model_calls"] = self.model_calls()
        log_writes = [
            partial(log.write.parquet, self.output.path("audit", name), "append")
            for name, log in logs.items()
        ]
        report_writes = [
            partial(source.report, f"{self.job_name}_{name}_problems")
            for name, source in self._inputs.items()
        ]
        run_concurrently(
            self.output.spark, *log_writes, *([] if self._failed else report_writes)
        )
        if not self._failed:
            paths.touch(
                self.output.spark,
                self._snapshot_path("_series", f"{self._series}.done"),
            )

    def step(
        self,
        name: str,
        step_type: str,
        func: Callable[..., DataFrame | None],
        source: DataFrame | None = None,
        *,
        snapshot: bool = False,
        retries: int = 0,
    ) -> DataFrame:
        """Run ``func(source)``, or ``func()`` without a source. If it returns no DataFrame, pass the source through.

        Steps are lazy, so execution time is attributed to the step that materializes the result, while data errors
        are traced back to the step that caused them. ``snapshot`` materializes the result immediately, which is
        also useful when it is read several times or only partially (e.g. by ``head``). A failed step is retried
        up to ``retries`` times with linear backoff before it fails the run.
        """
        return self._run(
            self._begin(name, step_type, source), func, source, snapshot, retries
        )

    def read_files(
        self, name: str, path: str, schema: str, file_format: str, **options
    ) -> DataFrame:
        """Run an extract step that reads files with ``read_file`` and drops malformed records.

        If the run succeeds, the ``<job>_<step>_problems`` report counts the records that were malformed or had
        a field count or type mismatch.
        """

        def read() -> DataFrame:
            self._inputs[name] = ValidatedInput(
                self.output, path, schema, file_format, **options
            )
            return self._inputs[name].rows

        return self.step(name, "extract", read)

    def load_table(self, name: str, source: DataFrame, table: str) -> DataFrame:
        """Run a load step that overwrites a table, and return the table.

        The row count is already known, so no observation is needed and filters can be pushed down to the scan.
        """

        def load(df: DataFrame) -> CountedFrame:
            row_count = self.output.warehouse.load(df, table).total_rows
            return CountedFrame(self.output.warehouse.table(table), row_count)

        return self._run(self._begin(name, "load", source), load, source)

    def model_calls(self) -> DataFrame:
        """Return all model calls made so far in this run, with schema ``CALL_LOG_SCHEMA``."""
        self._calls += [router.take_calls(self.output.spark) for router in self._models]
        return union_all(self._calls).withColumn("run_id", lit(self.run_id))

    def side_steps(
        self, step_type: str, source: DataFrame, **steps: Callable[[DataFrame], object]
    ) -> None:
        """Concurrently run steps that only read a materialized DataFrame, such as reports and exports."""

        def run_and_discard_result(
            func: Callable[[DataFrame], object], df: DataFrame
        ) -> None:
            func(df)

        tasks = [
            partial(
                self._run,
                self._begin(name, step_type, source),
                partial(run_and_discard_result, func),
                source,
            )
            for name, func in steps.items()
        ]
        run_concurrently(self.output.spark, *tasks)

    def audit(self) -> DataFrame:
        """Return one row per step of this run so far, with schema ``AUDIT_SCHEMA``."""
        return create_small_df(
            self.output.spark, map(self._audit_row, self._steps), AUDIT_SCHEMA
        )

    def _begin(self, name: str, step_type: str, source: DataFrame | None) -> _Step:
        if step_type not in STEP_TYPES:
            raise ValueError(
                f"Unknown step type {step_type!r}; use one of {', '.join(STEP_TYPES)}"
            )
        if not name.isidentifier() or any(step.name == name for step in self._steps):
            raise ValueError(f"A step needs a plain name of its own, not {name!r}")
        counted_source = next(
            (result for result in self._frames() if result.frame is source), None
        )
        if counted_source is None and source is not None:
            counted_source = CountedFrame(source)
        self._steps.append(
            _Step(
                len(self._steps) + 1,
                name,
                step_type,
                counted_source,
                dt.datetime.now(dt.UTC),
            )
        )
        return self._steps[-1]

    def _settle_lazy_steps(self, error: BaseException) -> None:
        """Update step statuses after a failure so that no unevaluated step is recorded as completed.

        If a Spark job failed, the lazy steps are evaluated in order. The first to raise is marked as failed and
        later ones as skipped. After any other error, the lazy steps are marked as pending.
        """
        is_data_error = isinstance(
            error, (PySparkException, Py4JJavaError)
        ) and not isinstance(error, AnalysisException)
        failed_step = None
        for step in self._steps:
            is_unevaluated = (
                step.status == "completed"
                and step.result
                and step.result.rows(may_recount=False) is None
            )
            if failed_step and (is_unevaluated or step.status == "failed"):
                step.status, step.result, step.error_text = (
                    "skipped",
                    None,
                    f"Step {failed_step.name} failed",
                )
            elif is_unevaluated and not is_data_error:
                step.status = "pending"
            elif is_unevaluated:
                start_time = time.perf_counter()
                try:
                    step.result.evaluate()
                except Exception as cause:
                    step.status, step.result, step.error_text = (
                        "failed",
                        None,
                        f"{type(cause).__name__}: {cause}",
                    )
                    failed_step = step
                step.seconds += time.perf_counter() - start_time

    def _frames(self) -> list[CountedFrame]:
        return [step.result for step in self._steps if step.result]

    def _run(
        self,
        step: _Step,
        func: Callable,
        source: DataFrame | None,
        snapshot: bool = False,
        retries: int = 0,
    ) -> DataFrame:
        spark = self.output.spark
        start_time = time.perf_counter()
        if snapshot and paths.exists(spark, self._stamp(step)):
            snapshot_df = spark.read.parquet(self._snapshot_path(step.name))
            step.status = "skipped"
            step.result = CountedFrame(snapshot_df, snapshot_df.count())
        while step.status == "failed":
            step.attempts += 1
            try:
                step.result = self._attempt(
                    step, func() if source is None else func(source), snapshot
                )
                step.status, step.error_text = "completed", None
            except Exception as error:
                step.error_text = f"{type(error).__name__}: {error}"
                logger.warning(
                    "%s: attempt %d of step %s failed: %s",
                    self.job_name,
                    step.attempts,
                    step.name,
                    error,
                )
                for counted_frame in self._frames():
                    counted_frame.distrust()
                if step.attempts > retries:
                    raise
                time.sleep(self._retry_seconds * step.attempts)
            finally:
                step.seconds = time.perf_counter() - start_time
        for counted_frame in self._frames():
            counted_frame.rows(may_recount=False)
        logger.info("%s: step %s %s", self.job_name, step.name, step.status)
        return step.result and step.result.frame

    def _attempt(
        self, step: _Step, result: object, snapshot: bool
    ) -> CountedFrame | None:
        if not isinstance(result, DataFrame):
            return result if isinstance(result, CountedFrame) else step.source
        if not snapshot:
            return CountedFrame(result)
        export_result = export(result, self._snapshot_path(step.name), "parquet")
        paths.touch(self.output.spark, self._stamp(step))
        return CountedFrame(
            self.output.spark.read.schema(result.schema).parquet(export_result.path),
            export_result.rows,
        )

    def _audit_row(self, step: _Step) -> tuple:
        input_columns = set(step.source.frame.columns if step.source else [])
        output_columns = (
            set(step.result.frame.columns) if step.result else input_columns
        )
        return (
            self.run_id * 1000 + step.number,
            self.run_id,
            self.job_name,
            step.number,
            step.name,
            step.step_type,
            step.status,
            step.attempts,
            step.started_at,
            step.started_at + dt.timedelta(seconds=step.seconds),
            step.seconds,
            step.source.rows(not self._failed) if step.source else 0,
            step.result.rows(not self._failed) if step.result else None,
            sorted(output_columns - input_columns),
            sorted(input_columns - output_columns),
            step.error_text,
        )

    def _snapshot_path(self, *parts: str) -> str:
        return self.output.path("snapshots", self.job_name, *parts)

    def _stamp(self, step: _Step) -> str:
        return self._snapshot_path(step.name, f"_series_{self._series}")


def read_step_log(output: OutputFolder) -> DataFrame:
    """Read the step audit log for all runs in an output folder."""
    return _read_log(output, "steps", AUDIT_SCHEMA)


def read_call_log(output: OutputFolder) -> DataFrame:
    """Read the model call log for all runs in an output folder."""
    return _read_log(output, "model_calls", CALL_LOG_SCHEMA)


def _read_log(output: OutputFolder, name: str, schema: str) -> DataFrame:
    spark = output.spark
    path = output.path("audit", name)
    return (
        spark.read.schema(schema).parquet(path)
        if paths.exists(spark, path)
        else create_small_df(spark, [], schema)
    )
