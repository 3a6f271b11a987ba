"""Build subcommands from job functions, mapping parameters to options and docstrings to help."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import get_args, get_origin

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from trackfeed.cli.batch_jobs import BATCH_JOBS
from trackfeed.cli.derived_tables import DERIVED_TABLE_JOBS
from trackfeed.cli.stream_jobs import STREAM_JOBS
from trackfeed.session import build_session

JOBS = {**BATCH_JOBS, **DERIVED_TABLE_JOBS, **STREAM_JOBS}

_TYPE_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job in its own Spark session."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("trackfeed").setLevel(logging.INFO)
    with build_session(f"trackfeed {args.job}", hive=args.hive) as spark:
        run_job(spark, args)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(
        "trackfeed", description="Load, sync and publish rail feeds."
    )
    parser.add_argument(
        "--hive", action="store_true", help="use the Hive metastore as catalog"
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.partition("\n")[0]
        subparser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in _get_job_parameters(job):
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **_build_argument_kwargs(parameter),
            )
    return parser


def run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job to completion. A stream with a trigger interval runs until stopped."""
    job = JOBS[args.job]
    result = job(
        spark, **{p.name: getattr(args, p.name) for p in _get_job_parameters(job)}
    )
    if isinstance(result, StreamingQuery):
        result.awaitTermination()


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    """Return a job's parameters, excluding the leading Spark session."""
    return list(inspect.signature(job, eval_str=True).parameters.values())[1:]


def _build_argument_kwargs(parameter: inspect.Parameter) -> dict:
    """Build argparse kwargs for an ``X``, ``X | None``, ``list[X]`` or ``Sequence[X]`` parameter."""
    value_type = next(iter(get_args(parameter.annotation)), parameter.annotation)
    kwargs = {"type": _TYPE_PARSERS.get(value_type, value_type)}
    if get_origin(parameter.annotation) in (list, Sequence):
        kwargs["nargs"] = "+"
    if parameter.default is parameter.empty:
        return {**kwargs, "required": True}
    return {**kwargs, "default": parameter.default, "help": "default: %(default)s"}
