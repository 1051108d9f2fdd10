"""Command-line interface: ``python -m nextshelf JOB ...``, with options from job signatures."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from nextshelf.plans import (
    audits,
    baselines,
    evaluation,
    experiments,
    ingest,
    maps,
    matrices,
    new_books,
    preparation,
    profiling,
    promotion,
    ranking_model,
    rating_model,
    recommendations,
)
from nextshelf.session import local_session
from nextshelf.sources.storage import Location
from nextshelf.streaming import csv_files, monitoring, online_model, shelves
from nextshelf.streaming.feed import Feed

_MODULES = (
    ingest,
    profiling,
    preparation,
    matrices,
    audits,
    rating_model,
    promotion,
    ranking_model,
    new_books,
    experiments,
    baselines,
    evaluation,
    recommendations,
    maps,
    csv_files,
    shelves,
    monitoring,
    online_model,
)

Jobs = Mapping[str, Callable[..., DataFrame]]


def discover_jobs(*modules: ModuleType) -> Jobs:
    """Return the public functions defined in ``modules`` whose first parameter is ``spark``."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and next(iter(inspect.signature(function).parameters), None) == "spark"
    }


JOBS = discover_jobs(*_MODULES)


def build_parser(jobs: Jobs = JOBS) -> argparse.ArgumentParser:
    """Build one subcommand per job. Required parameters are positional; the rest are options."""
    parser = argparse.ArgumentParser("nextshelf", description="Run one job on Spark.")
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_parameter(subparser, parameter)
        subparser.add_argument(
            "--save", help="write the result to this new Parquet folder"
        )
        subparser.add_argument(
            "--local", type=int, metavar="CPUS", help="run on this machine"
        )
    return parser


def _add_parameter(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    default = parameter.default
    if default is parameter.empty:
        subparser.add_argument(parameter.name)
        return
    if parameter.name == "feed":
        subparser.add_argument(
            "--feed", metavar="FOLDER", help="default: replay the stored table"
        )
        subparser.add_argument(
            "--files-per-batch", type=int, default=Feed.files_per_batch
        )
        subparser.add_argument(
            "--interval", help="such as '5 minutes'; default: stop when caught up"
        )
        return
    if isinstance(default, bool):
        parse_kwargs = {"action": argparse.BooleanOptionalAction}
    elif isinstance(default, tuple):
        parse_kwargs = {"type": type(default[0]), "nargs": "+"}
    else:
        parse_kwargs = {"type": str if default is None else type(default)}
    default_help = (
        "a new folder in spark.checkpoint.dir"
        if parameter.name == "out"
        else "%(default)s"
    )
    option = "--" + parameter.name.replace("_", "-")
    subparser.add_argument(
        option, default=default, help=f"default: {default_help}", **parse_kwargs
    )


def parse_arguments(
    argv: Sequence[str] | None = None, jobs: Jobs = JOBS
) -> dict[str, Any]:
    """Parse ``argv`` into the job's keyword arguments plus ``job``, ``save`` and ``local``."""
    parser = build_parser(jobs)
    arguments = vars(parser.parse_args(argv))
    if "feed" in arguments:
        feed_options = {
            name: arguments.pop(name) for name in ("files_per_batch", "interval")
        }
        if arguments["feed"]:
            arguments["feed"] = Feed(arguments["feed"], **feed_options)
        elif feed_options["interval"]:
            parser.error("--interval needs --feed")
    return arguments


def main(argv: Sequence[str] | None = None, jobs: Jobs = JOBS) -> None:
    """Run one job, then save its result or show the first rows."""
    arguments = parse_arguments(argv, jobs)
    job_name, save_path, cpus = (arguments.pop(key) for key in ("job", "save", "local"))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("nextshelf").setLevel(logging.INFO)
    if cpus:
        spark = local_session(cpus)
    else:
        spark = SparkSession.builder.appName(f"nextshelf {job_name}").getOrCreate()
    result_df = jobs[job_name](spark, **arguments)
    if save_path:
        Location(spark, save_path).write(result_df)
    else:
        result_df.show(truncate=60)
