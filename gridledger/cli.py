"""CLI for listing jobs, running batch and streaming jobs, and maintaining tables."""

import argparse
import inspect
import logging
import tomllib
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import SparkSession

from gridledger.config import ConfigError, DestinationConfig, Site
from gridledger.jobs import batch_jobs
from gridledger.settings import Settings
from gridledger.sinks.destination import Destination
from gridledger.sinks.staging import Staged
from gridledger.sinks.warehouse import Warehouse
from gridledger.sources.tables import InputError
from gridledger.streaming.jobs import STREAM_JOBS
from gridledger.streaming.runner import StreamRunner

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    command = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("gridledger").setLevel(logging.INFO)
    try:
        command.action(command)
    except (ConfigError, InputError) as error:
        log.error("%s", error)
        return 2
    return 0


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--config", help="TOML file with the site's inputs, destination and rules"
    )
    common.add_argument("--source", help="folder that holds <input>.parquet")
    common.add_argument("--warehouse", help="folder to publish Parquet tables under")
    common.add_argument(
        "--namespace", default="reliability", help="catalog name of --warehouse"
    )
    common.add_argument(
        "--run-date", type=date.fromisoformat, help="yyyy-mm-dd; today by default"
    )

    parser = argparse.ArgumentParser(
        "gridledger", description="Grid reliability jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the jobs").set_defaults(action=_list_jobs)

    run = subparsers.add_parser("run", parents=[common], help="run a batch job")
    run.add_argument("job", choices=batch_jobs(), metavar="job")
    run.add_argument(
        "--option",
        action="append",
        default=[],
        type=tomllib.loads,
        metavar="NAME=VALUE",
        help="a further argument of the job, in TOML syntax",
    )
    run.add_argument(
        "--save-as", metavar="TABLE", help="publish the result under this name"
    )
    run.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="result rows to print"
    )
    run.set_defaults(action=_run_batch_job)

    stream = subparsers.add_parser(
        "stream", parents=[common], help="run a streaming job"
    )
    stream.add_argument("job", choices=STREAM_JOBS, metavar="job")
    stream.add_argument(
        "--landing", required=True, help="files arrive in <landing>/<input>/"
    )
    stream.add_argument(
        "--every", type=int, metavar="SECONDS", help="keep running at this pace"
    )
    stream.add_argument(
        "--state-partitions", type=int, help="fixed by a stream's first start"
    )
    stream.set_defaults(action=_run_stream_job)

    superseded = subparsers.add_parser(
        "superseded", parents=[common], help="list a table's old folders"
    )
    superseded.add_argument("table")
    superseded.set_defaults(action=_list_superseded_folders)
    return parser


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in batch_jobs().items():
        print(f"run     {name:30} {_get_doc_summary(job)}")
    for name, stream_job in STREAM_JOBS.items():
        print(f"stream  {name:30} {_get_doc_summary(stream_job.start)}")


def _run_batch_job(command: argparse.Namespace) -> None:
    job, (site, settings) = batch_jobs()[command.job], _resolve_config(command)
    job_params = inspect.signature(job).parameters
    options = {
        name: value for option in command.option for name, value in option.items()
    }
    if unknown := set(options) - set(job_params):
        raise ConfigError(f"{command.job} has no option {', '.join(sorted(unknown))}")
    if command.save_as and site.destination is None:
        raise ConfigError("--save-as needs --warehouse or a configured destination")

    spark = _get_spark_session(command.job, site)
    destination = site.open_destination(spark)
    if "settings" in job_params:
        options["settings"] = settings
    if destination is None:
        if {"destination", "warehouse"} & set(job_params):
            log.warning(
                "No destination is given: tables go to a trial warehouse and are not kept"
            )
    elif "destination" in job_params:
        options["destination"] = destination
    elif "warehouse" in job_params:
        options["warehouse"] = _resolve_warehouse(destination)

    result_df = job(spark, site.open_source(spark), **options)
    if command.save_as:
        result_df = destination.replace(command.save_as, result_df)
    if command.show:
        result_df.show(command.show, truncate=40)


def _run_stream_job(command: argparse.Namespace) -> None:
    site, settings = _resolve_config(command)
    spark = _get_spark_session(command.job, site)
    warehouse = _resolve_warehouse(site.open_destination(spark))
    runner = StreamRunner(warehouse, command.every, command.state_partitions)
    STREAM_JOBS[command.job].run(
        site.open_source(spark), command.landing, runner, settings
    )


def _list_superseded_folders(command: argparse.Namespace) -> None:
    site, _ = _resolve_config(command)
    warehouse = _resolve_warehouse(
        site.open_destination(_get_spark_session("superseded", site))
    )
    for folder in warehouse.superseded_folders(command.table):
        print(folder)


def _resolve_config(command: argparse.Namespace) -> tuple[Site, Settings]:
    """Load the configuration file, if any, and apply command-line overrides."""
    site = Site.load(command.config) if command.config else Site()
    if command.source:
        site = replace(site, input_folder=command.source)
    if command.warehouse:
        site = replace(
            site, destination=DestinationConfig(command.namespace, command.warehouse)
        )
    run_date = command.run_date or site.settings.get("run_date") or date.today()
    try:
        return site, Settings(**{**site.settings, "run_date": run_date})
    except (TypeError, ValueError) as error:
        raise ConfigError(f"Invalid settings: {error}") from error


def _get_spark_session(job_name: str, site: Site) -> SparkSession:
    builder = SparkSession.builder.appName(f"gridledger {job_name}")
    if site.destination or site.inputs:
        # Use a catalog that persists across runs. Trial warehouses are dropped from it at exit.
        builder = builder.enableHiveSupport()
    return SparkSession.getActiveSession() or builder.getOrCreate()


def _resolve_warehouse(destination: Destination | None) -> Warehouse:
    target = destination.target if isinstance(destination, Staged) else destination
    if not isinstance(target, Warehouse):
        raise ConfigError(
            "This job updates Parquet tables: give --warehouse or a destination root"
        )
    return target


def _get_doc_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0].replace("``", "")
