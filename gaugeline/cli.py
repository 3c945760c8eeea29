"""Command-line interface with one subcommand per batch or streaming job.

A batch job's arguments and help are generated from its signature and docstring to stay in sync.
"""

import argparse
import inspect
import json
import typing
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gaugeline.plans import (
    daily,
    feeds,
    incremental,
    ingest,
    learning,
    merge,
    reconcile,
    reports,
    serving,
)
from gaugeline.session import build_session
from gaugeline.settings import DEFAULTS, Settings
from gaugeline.streaming.figures import BadBucketAlerts, BucketTotals, DailyRefresh
from gaugeline.streaming.health import FeedHealth, PostingGaps, UnresolvedPostings
from gaugeline.streaming.ingest import Ingest, IntoStore

JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (
        ingest,
        merge,
        daily,
        incremental,
        feeds,
        reconcile,
        serving,
        reports,
        learning,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    and inspect.signature(function).return_annotation is DataFrame
}

STREAMING_JOBS = {
    f"stream_{job.name}": job
    for job in (
        Ingest,
        IntoStore,
        BucketTotals,
        DailyRefresh,
        BadBucketAlerts,
        FeedHealth,
        UnresolvedPostings,
        PostingGaps,
    )
}

_CONVERTERS = {date: date.fromisoformat, int: int, float: float}


def _assignment(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _setting(text: str) -> tuple[str, bool | float]:
    name, value = _assignment(text)
    valid_names = [field.name for field in fields(Settings)]
    if name not in valid_names:
        raise argparse.ArgumentTypeError(f"{name} is none of {', '.join(valid_names)}")
    return name, json.loads(value)


def _add_command(subparsers, name: str, target: Callable) -> argparse.ArgumentParser:
    """Add a subcommand with an argument for each parameter of ``target`` after the session."""
    description = inspect.getdoc(target).replace("``", "")
    command = subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )
    for parameter in list(inspect.signature(target).parameters.values())[1:]:
        parameter_type = (
            typing.get_args(parameter.annotation) or [parameter.annotation]
        )[0]
        if parameter_type is Settings:
            command.add_argument(
                "--set",
                dest=parameter.name,
                action="append",
                default=[],
                type=_setting,
                metavar="NAME=VALUE",
                help="change a threshold or switch, as in require_verified=false",
            )
        elif parameter.default is parameter.empty:
            command.add_argument(parameter.name)
        else:
            command.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                type=_CONVERTERS.get(parameter_type, str),
                default=parameter.default,
                help=None if parameter.default is None else "default: %(default)s",
            )
    command.add_argument("--master", help="Spark master; leave out under spark-submit")
    command.add_argument(
        "--conf", action="append", default=[], type=_assignment, metavar="KEY=VALUE"
    )
    command.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="rows to print"
    )
    return command


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="gaugeline", description="Service-quality analytics."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, job in JOBS.items():
        command = _add_command(subparsers, name, job)
        command.add_argument(
            "--save", metavar="PATH", help="also write the result to a new folder"
        )
        command.add_argument(
            "--format", choices=["parquet", "json", "csv"], default="parquet"
        )
    for name, job in STREAMING_JOBS.items():
        command = _add_command(subparsers, name, job)
        command.add_argument(
            "--every", help='keep running at an interval such as "1 minute"'
        )
    return parser


def _call_with_options(
    target: Callable, spark: SparkSession, options: argparse.Namespace
):
    parameter_names = list(inspect.signature(target).parameters)[1:]
    kwargs = {name: getattr(options, name) for name in parameter_names}
    if "settings" in kwargs:
        kwargs["settings"] = replace(DEFAULTS, **dict(kwargs["settings"]))
    return target(spark, **kwargs)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return exit code 1 if ``check_suite`` reports a failed check, else 0."""
    options = build_parser().parse_args(argv)
    spark = build_session(options.master, dict(options.conf))
    if options.command in STREAMING_JOBS:
        job = _call_with_options(STREAMING_JOBS[options.command], spark, options)
        job.start(options.every).awaitTermination()
        result = job.result()
    else:
        result = _call_with_options(JOBS[options.command], spark, options)
        if options.save:
            result.write.format(options.format).option("header", True).save(
                options.save
            )
    if options.show:
        result.show(options.show, truncate=False)
    return int(
        options.command == "check_suite" and not result.filter("NOT passed").isEmpty()
    )
