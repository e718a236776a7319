"""Run all end-to-end jobs sequentially, writing to a single output folder."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tablewright.frames import create_small_df
from tablewright.models.router import ModelRouter
from tablewright.plans.integration import run_integration_job
from tablewright.plans.invoices import run_invoice_job
from tablewright.plans.open_data import run_open_data_job
from tablewright.plans.reviews import run_reviews_job
from tablewright.plans.sales import run_sales_job
from tablewright.sinks.output import OutputFolder

logger = logging.getLogger(__name__)

OUTCOME_SCHEMA = "job_no int, job_name string, status string, rows_loaded bigint, error_text string, duration_seconds double"


@dataclass(frozen=True)
class Sources:
    """Input sources for the jobs. The integration job also reads ``sales`` unless ``integration_sales`` is set."""

    sales: str
    reviews: str
    scans: str | DataFrame
    catalog: str
    responses: str
    passengers: str | None = None
    integration_sales: str | None = None


@dataclass(frozen=True)
class JobModels:
    """Model routers by task type; they may all be the same. ``max_chars`` is the character limit per review."""

    text: ModelRouter
    privacy: ModelRouter
    vision: ModelRouter
    max_chars: int | None = None


def run_all(
    spark: SparkSession,
    sources: Sources,
    output: str,
    models: JobModels,
    skip_invoices: bool = False,
    with_open_data: bool = False,
) -> DataFrame:
    """Run the jobs sequentially, continuing on failure, and return one row per job.

    Also saves the outcomes as the job_outcomes report, and lists the written outputs and their sizes in
    the outputs report.
    """
    jobs = {
        "open_data_job": lambda: run_open_data_job(spark, sources.passengers, output),
        "sales_analytics_job": lambda: run_sales_job(spark, sources.sales, output),
        "customer_reviews_job": lambda: run_reviews_job(
            spark,
            sources.reviews,
            output,
            models.text,
            models.privacy,
            models.max_chars,
        ),
        "invoice_processing_job": lambda: run_invoice_job(
            spark, sources.scans, output, models.vision
        ),
        "multi_source_integration_job": lambda: run_integration_job(
            spark,
            sources.integration_sales or sources.sales,
            sources.catalog,
            sources.scans,
            sources.responses,
            output,
        ),
    }
    if not with_open_data:
        del jobs["open_data_job"]
    if skip_invoices:
        del jobs["invoice_processing_job"]

    outcomes = [
        (job_no, name, *_execute_job(name, job))
        for job_no, (name, job) in enumerate(jobs.items(), 1)
    ]
    folder = OutputFolder(spark, output)
    folder.save_report(folder.contents(), "outputs")
    return folder.save_report(
        create_small_df(spark, outcomes, OUTCOME_SCHEMA), "job_outcomes"
    )


def _execute_job(
    name: str, job: Callable[[], DataFrame]
) -> tuple[str, int, str | None, float]:
    start_time = time.perf_counter()
    try:
        return "OK", job().count(), None, time.perf_counter() - start_time
    except Exception as error:
        logger.error("%s failed: %s", name, error)
        return (
            "FAILED",
            0,
            f"{type(error).__name__}: {error}",
            time.perf_counter() - start_time,
        )
