"""Command-line interface to list jobs, run a job, or query a built star schema with SQL."""

import argparse
import inspect
import logging
import tomllib
from collections.abc import Callable, Sequence
from contextlib import AbstractContextManager, nullcontext
from dataclasses import replace
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from landfall import downloads, insights, loads, models, plans, quality, streaming
from landfall.config import Config, load_config, parse_config
from landfall.plans.questions import register_star_views
from landfall.session import build_session
from landfall.sinks.databases import get_configured_database
from landfall.sinks.job_log import JobLog
from landfall.sinks.warehouse import Warehouse

JOB_PACKAGES = (plans, loads, streaming, downloads, quality, insights, models)

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: getattr(package, name) for package in JOB_PACKAGES for name in package.__all__
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the requested command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        _list_jobs()
        return

    try:
        config = _build_config(args)
        params = _parse_job_parameters(args, config) if args.command == "run" else {}
    except (OSError, ValueError) as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("landfall").setLevel(logging.INFO)
    spark = build_session(config.spark_settings)
    job = args.job if args.command == "run" else None
    if (
        job == "publish_star_to_database"
        and not get_configured_database(spark, "").is_shared()
    ):
        parser.error(
            "nobody could read that database: configure a metastore or a JDBC URL"
        )
    try:
        with _log_job_attempt(spark, config, job):
            if job:
                result_df = JOBS[job](spark, args.sources or config.sources, **params)
            else:
                register_star_views(spark, config.output_dir)
                result_df = spark.sql(args.question)
            if args.save:
                result_df.write.parquet(args.save)
            else:
                result_df.show(args.rows, truncate=False)
    except (AnalysisException, FileNotFoundError) as error:
        # The first line identifies the invalid path or column; the rest is the query plan.
        parser.exit(1, f"{parser.prog}: error: {str(error).strip().splitlines()[0]}\n")


def get_cli_job_log(spark: SparkSession, output_dir: str) -> JobLog:
    """Return the log of CLI job outcomes and durations for `output_dir`."""
    return JobLog(Warehouse(spark, output_dir), "commands")


def _log_job_attempt(
    spark: SparkSession, config: Config, job: str | None
) -> AbstractContextManager:
    if not (job and config.output_dir):
        return nullcontext()
    job_log = get_cli_job_log(spark, config.output_dir)
    return job_log.attempt(job_log.next_run_no(), job)


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--config", metavar="FILE", help="TOML file of sources and output folder"
    )
    common.add_argument(
        "--output", metavar="DIR", help="the output folder, instead of the file's"
    )
    common.add_argument(
        "--save", metavar="DIR", help="write the result to a new Parquet folder"
    )
    common.add_argument(
        "--rows", type=int, default=20, help="result rows to show (default 20)"
    )

    parser = argparse.ArgumentParser(prog="landfall", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs and their parameters")
    run_parser = subparsers.add_parser("run", parents=[common], help="run a job")
    run_parser.add_argument("job", choices=JOBS, metavar="JOB")
    run_parser.add_argument(
        "parameters", nargs="*", metavar="NAME=VALUE", help="such as top=5"
    )
    run_parser.add_argument(
        "--sources", metavar="DIR", help="a folder of sources, instead of the file's"
    )
    sql_parser = subparsers.add_parser(
        "sql", parents=[common], help="query the tables of a built star"
    )
    sql_parser.add_argument("question")
    return parser


def _list_jobs() -> None:
    for package in JOB_PACKAGES:
        print(f"{package.__name__}:")
        for name in package.__all__:
            params = ", ".join(_get_job_parameters(JOBS[name]))
            print(
                f"  {name}({params})\n      {inspect.getdoc(JOBS[name]).splitlines()[0]}"
            )


def _get_job_parameters(job: Callable) -> dict[str, inspect.Parameter]:
    """Return the job parameters that can be set from the CLI.

    Excludes the session, the sources and keyword-only parameters, which take Python objects.
    """
    params = list(inspect.signature(job).parameters.values())[2:]
    return {
        param.name: param for param in params if param.kind is not param.KEYWORD_ONLY
    }


def _build_config(args: argparse.Namespace) -> Config:
    config = load_config(args.config) if args.config else parse_config({})
    config = replace(config, output_dir=args.output or config.output_dir)
    if args.command == "run" and not (args.sources or config.sources):
        raise ValueError("name the sources with --sources or --config")
    if args.command == "sql" and not config.output_dir:
        raise ValueError("name the folder of the built star with --output or --config")
    return config


def _parse_job_parameters(args: argparse.Namespace, config: Config) -> dict[str, Any]:
    """Parse NAME=VALUE pairs. String parameters are used verbatim; others are parsed as TOML."""
    accepted_params = _get_job_parameters(JOBS[args.job])
    params = (
        {"output_dir": config.output_dir} if "output_dir" in accepted_params else {}
    )
    for pair in args.parameters:
        name, _, raw_value = pair.partition("=")
        if name not in accepted_params:
            raise ValueError(f"{args.job} has no parameter {name}")
        is_string = accepted_params[name].annotation in (str, str | None)
        try:
            params[name] = (
                raw_value
                if is_string
                else tomllib.loads(f"value = {raw_value}")["value"]
            )
        except tomllib.TOMLDecodeError as error:
            raise ValueError(
                f"cannot read the value of {name}: {raw_value!r}"
            ) from error
    return params
