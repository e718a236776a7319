"""Run a single model step as an audited job, and compute the cost of the runs in an output folder."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from tablewright.models.costs import price_calls, usage_by_run
from tablewright.models.router import ModelRouter
from tablewright.operators.history import summarize_runs
from tablewright.plans.run import JobRun, read_call_log, read_step_log
from tablewright.sinks.output import OutputFolder


def run_model_job(
    output: OutputFolder,
    table: str,
    source_df: DataFrame,
    transform: Callable[..., DataFrame],
    models: ModelRouter,
) -> int:
    """Append ``transform(source_df, models=models)`` to a table, log all steps and model calls, and return the run_id."""
    with JobRun(output, table, models=[models]) as run:
        input_df = run.step("read", "extract", lambda: source_df)
        result_df = run.step(
            "ask_model",
            "ai_transform",
            lambda df: transform(df, models=models),
            input_df,
        )
        run.step(
            "load",
            "load",
            lambda df: output.warehouse.load(df, table, "append"),
            result_df,
        )
    return run.run_id


def compute_run_costs(output: OutputFolder, prices: DataFrame) -> DataFrame:
    """Return each logged run's totals, with its failed calls and the token usage and cost of its successful calls.

    This reads only the folder's step log, its call log and the prices, so it covers the runs of all jobs.
    """
    calls = read_call_log(output)
    usage = usage_by_run(price_calls(calls, prices))
    return (
        summarize_runs(read_step_log(output), calls)
        .join(usage, "run_id", "left")
        .fillna(0, usage.columns)
    )
