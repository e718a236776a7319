"""Run the whole jobs from the command line, or ask SQL of what they loaded."""

import argparse
import logging
import pkgutil
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tablewright.models.router import ModelRouter
from tablewright.plans.intake import ingest_folder
from tablewright.plans.integration import run_integration_job
from tablewright.plans.invoices import run_invoice_job
from tablewright.plans.mapping import run_mapping_job
from tablewright.plans.metered import compute_run_costs
from tablewright.plans.open_data import run_open_data_job
from tablewright.plans.reviews import run_reviews_job
from tablewright.plans.sales import run_sales_job
from tablewright.plans.suite import JobModels, Sources, run_all
from tablewright.session import build_session
from tablewright.sinks.output import OutputFolder
from tablewright.sources.files import read_file

_SOURCES = {
    "sales": "CSV files of till sales",
    "reviews": "CSV files of customer reviews",
    "passengers": "CSV files of passengers",
    "scans": "folder of invoice images and PDFs",
    "catalog": "JSON files of products",
    "responses": "Parquet table of stored API responses",
    "files": "folder of files that each have their own columns",
    "prices": "table of provider, model_prefix, input_usd and output_usd per million tokens",
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and show the first rows of its result. Return exit status 1 if a job failed."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tablewright").setLevel(logging.INFO)
    result = _run(
        SparkSession.getActiveSession() or build_session(f"tablewright {args.command}"),
        args,
    )
    result.show(truncate=60)
    return int(
        args.command == "all" and not result.filter("status = 'FAILED'").isEmpty()
    )


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    match args.command:
        case "sales":
            return run_sales_job(
                spark, args.sales, args.output, args.models, resume=args.resume
            )
        case "open-data":
            return run_open_data_job(
                spark, args.passengers, args.output, args.models, resume=args.resume
            )
        case "reviews":
            return run_reviews_job(spark, args.reviews, args.output, args.models)
        case "invoices":
            return run_invoice_job(
                spark, args.scans, args.output, args.models, args.resume
            )
        case "integration":
            inputs = (args.sales, args.catalog, args.scans, args.responses)
            return run_integration_job(spark, *inputs, args.output, args.models)
        case "intake":
            return ingest_folder(spark, args.files, args.output)
        case "map":
            return run_mapping_job(
                spark, args.files, args.targets, args.output, args.models
            )
        case "costs":
            return compute_run_costs(
                OutputFolder(spark, args.output),
                read_file(spark, args.prices).fillna(""),
            )
        case "all":
            sources = Sources(
                args.sales,
                args.reviews,
                args.scans,
                args.catalog,
                args.responses,
                args.passengers,
            )
            models = JobModels(
                text=args.models, privacy=args.models, vision=args.models
            )
            return run_all(
                spark,
                sources,
                args.output,
                models,
                args.skip_invoices,
                bool(args.passengers),
            )
    return OutputFolder(spark, args.output).warehouse.sql(args.query)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tablewright", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str,
        description: str,
        *sources: str,
        models: str = "",
        resumable: bool = False,
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        for source in sources:
            subparser.add_argument(
                f"--{source}", required=True, metavar="PATH", help=_SOURCES[source]
            )
        subparser.add_argument(
            "--output",
            required=True,
            metavar="PATH",
            help="folder of tables, exports and reports",
        )
        if models:
            help_kwargs = {
                "metavar": "MODULE:FUNCTION",
                "help": "a function that returns a ModelRouter",
            }
            subparser.add_argument(
                "--models",
                type=_load_router,
                required=models == "required",
                **help_kwargs,
            )
        if resumable:
            subparser.add_argument(
                "--resume",
                action="store_true",
                help="go on from the snapshots of a stopped run",
            )
        return subparser

    add_command(
        "sales",
        "clean, screen and load sales",
        "sales",
        models="optional",
        resumable=True,
    )
    add_command(
        "open-data",
        "clean, screen and load a passenger list",
        "passengers",
        models="optional",
        resumable=True,
    )
    add_command(
        "reviews", "redact, enrich and load reviews", "reviews", models="required"
    )
    add_command(
        "invoices",
        "extract, cross-check and load invoices",
        "scans",
        models="required",
        resumable=True,
    )
    add_command(
        "integration",
        "merge sales with the catalog",
        "sales",
        "catalog",
        "scans",
        "responses",
        models="optional",
    )
    add_command(
        "intake", "load a folder of CSV, TSV and JSON files without a schema", "files"
    )
    map_parser = add_command(
        "map",
        "load CSV and TSV files under target names that a model picks",
        "files",
        models="required",
    )
    map_parser.add_argument(
        "--targets",
        required=True,
        nargs="+",
        metavar="NAME",
        help="the columns to load",
    )
    add_command("costs", "report the rows, model calls and cost of every run", "prices")
    all_sources = ("sales", "reviews", "scans", "catalog", "responses")
    all_parser = add_command(
        "all", "run the jobs in turn", *all_sources, models="required"
    )
    all_parser.add_argument(
        "--passengers",
        metavar="PATH",
        help="also run the open-data job, on these files",
    )
    all_parser.add_argument(
        "--skip-invoices",
        action="store_true",
        help="leave out the job that needs a vision model",
    )
    add_command("sql", "query the loaded tables").add_argument("query", help="SQL text")
    return parser


def _load_router(name: str) -> ModelRouter:
    try:
        return pkgutil.resolve_name(name)()
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(f"cannot load {name}: {error}") from error
