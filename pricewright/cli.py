"""Command-line interface for running pipeline stages or a built-in job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame, SparkSession

from pricewright.plans import (
    backtests,
    ingestion,
    panel,
    pricing,
    runs,
    sales,
    streams,
    training,
    updates,
)
from pricewright.plans.runner import STAGES, run_stages
from pricewright.plans.stages import PricingRun
from pricewright.session import build_session
from pricewright.settings import Settings
from pricewright.sources.formats import MissingInputError

JOB_MODULES = (
    runs,
    ingestion,
    sales,
    panel,
    training,
    pricing,
    backtests,
    updates,
    streams,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: func
        for module in JOB_MODULES
        for name, func in vars(module).items()
        if inspect.isfunction(func)
        and func.__module__ == module.__name__
        and not name.startswith("_")
    }


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--master",
        help="Spark master; by default that of spark-submit or the Spark configuration",
    )
    for setting in fields(Settings):
        flag = "--" + setting.name.replace("_", "-")
        meaning = setting.metadata["meaning"]
        common.add_argument(
            flag,
            type=setting.type,
            default=setting.default,
            help=f"{meaning} (default %(default)s)",
        )

    parser = argparse.ArgumentParser(
        "pricewright", description="Demand modelling and price recommendation on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    run_parser = subparsers.add_parser(
        "run", parents=[common], help="prepare, train, recommend and evaluate"
    )
    run_parser.add_argument(
        "--input",
        help="an xlsx workbook, a folder of them, or a Parquet table of invoice lines",
    )
    run_parser.add_argument(
        "--output", required=True, help="folder for the stages' results"
    )
    run_parser.add_argument(
        "--stages", nargs="+", choices=STAGES, help="run only these stages"
    )
    run_parser.add_argument(
        "--resume", action="store_true", help="reuse the stages that have finished"
    )
    run_parser.add_argument(
        "--model",
        help="price and backtest with this saved model instead of training one",
    )
    run_parser.add_argument(
        "--prices",
        help="backtest this CSV list of stock_code, country_top and recommended_price",
    )

    job_parser = subparsers.add_parser(
        "job", parents=[common], help="run one job on a folder of input tables"
    )
    job_parser.add_argument("name", choices=discover_jobs(), metavar="NAME")
    job_parser.add_argument("--data", required=True, help="folder of input tables")
    job_parser.add_argument(
        "--output", help="folder for what the job stores on its way"
    )
    job_parser.add_argument(
        "--save",
        help="write the result to this new Parquet table instead of showing its first rows",
    )
    subparsers.add_parser("jobs", help="list the jobs")
    return parser


def _run(spark: SparkSession, options: argparse.Namespace, settings: Settings) -> int:
    run = PricingRun(spark, options.output, settings, options.model)
    reports = run_stages(
        run, options.input, options.resume, options.stages, options.prices
    )
    for report in reports:
        row_summary = (
            "" if report.output_rows is None else f"{report.output_rows:,} rows"
        )
        print(
            f"{report.stage:<10} {report.status:<8} {report.error or row_summary}".rstrip()
        )
    return int(any(report.error for report in reports))


def _job(spark: SparkSession, options: argparse.Namespace, settings: Settings) -> int:
    job = discover_jobs()[options.name]
    available_kwargs = {"settings": settings, "output_dir": options.output}
    job_kwargs = {
        name: value
        for name, value in available_kwargs.items()
        if name in inspect.signature(job).parameters
    }
    result_df = job(spark, options.data, **job_kwargs)
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(truncate=False)
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command and return its exit code."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "jobs":
        for name, job in discover_jobs().items():
            print(f"{name}: {inspect.getdoc(job).splitlines()[0]}")
        return 0
    if options.command == "run":
        selected_stages = options.stages or [
            stage for stage in STAGES if stage != "train" or not options.model
        ]
        options.stages = [stage for stage in STAGES if stage in selected_stages]
        if "prepare" in options.stages and not options.input:
            parser.error("the prepare stage needs --input")
    try:
        settings = Settings(
            **{
                setting.name: getattr(options, setting.name)
                for setting in fields(Settings)
            }
        )
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("pricewright").setLevel(logging.INFO)
    try:
        return (_run if options.command == "run" else _job)(
            build_session(options.master), options, settings
        )
    except MissingInputError as error:
        parser.exit(1, f"{error}\n")
