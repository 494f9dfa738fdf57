"""Command-line interface for listing, describing and running jobs."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
import typing
from collections.abc import Sequence
from datetime import date
from itertools import groupby
from types import NoneType
from typing import Any

from pyspark.sql import SparkSession

from sojourn.jobs import Job, all_jobs
from sojourn.sources.export import UnencodableRowError
from sojourn.sources.workspace import TableExistsError


def _parse_value(text: str, value_type: Any) -> Any:
    """Parse an option as the given type. Tuples are comma-separated, and an empty optional value is ``None``."""
    type_args = typing.get_args(value_type)
    if NoneType in type_args:
        return _parse_value(text, type_args[0]) if text else None
    if typing.get_origin(value_type) is tuple:
        return tuple(
            _parse_value(part, type_args[0]) for part in text.split(",") if part
        )
    if value_type is bool:
        if text not in ("true", "false"):
            raise ValueError(f"{text!r} is neither true nor false")
        return text == "true"
    return date.fromisoformat(text) if value_type is date else value_type(text)


def parse_options(job: Job, assignments: Sequence[str]) -> dict[str, Any]:
    """Parse ``name=value`` pairs into keyword arguments for ``job``. ``name.field=value`` sets a dataclass field."""
    parameters = dict(
        list(inspect.signature(job, eval_str=True).parameters.items())[2:]
    )
    options: dict[str, Any] = {}
    for assignment in assignments:
        target, _, text = assignment.partition("=")
        name, _, field = target.partition(".")
        if name not in parameters:
            raise ValueError(
                f"{job.__name__} has no option {name}; it has: {', '.join(parameters) or 'none'}"
            )
        option_type = parameters[name].annotation
        if not dataclasses.is_dataclass(option_type):
            options[name] = _parse_value(text, option_type)
            continue
        fields = typing.get_type_hints(option_type)
        if field not in fields:
            raise ValueError(
                f"{name} is set field by field: {', '.join(f'{name}.{key}' for key in fields)}"
            )
        current = options.get(name, parameters[name].default)
        options[name] = dataclasses.replace(
            current, **{field: _parse_value(text, fields[field])}
        )
    return options


def _print_list(jobs: dict[str, Job]) -> None:
    for module, module_jobs in groupby(jobs.values(), key=lambda job: job.__module__):
        print(module)
        for job in module_jobs:
            print(f"  {job.__name__:34} {inspect.getdoc(job).splitlines()[0]}")


def _print_description(job: Job) -> None:
    print(inspect.getdoc(job))
    for option in list(inspect.signature(job).parameters.values())[2:]:
        print(f"  {option.name}={option.default}")


def _parser(jobs: dict[str, Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="sojourn", description="Time in status for helpdesk issues."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list all jobs")
    describe = subparsers.add_parser(
        "describe", help="show what a job does, and its options with their defaults"
    )
    describe.add_argument("job", choices=jobs, metavar="JOB")
    run = subparsers.add_parser("run", help="run a job")
    run.add_argument("job", choices=jobs, metavar="JOB")
    run.add_argument(
        "data_dir", metavar="DATA_DIR", help="the folder with the helpdesk's tables"
    )
    run.add_argument(
        "options", nargs="*", metavar="NAME=VALUE", help="options of the job"
    )
    run.add_argument(
        "--save",
        metavar="PATH",
        help="write the result to a new Parquet folder instead of showing it",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, which defaults to ``sys.argv[1:]``."""
    jobs = all_jobs()
    parser = _parser(jobs)
    args = parser.parse_args(argv)
    if args.command == "list":
        return _print_list(jobs)
    job = jobs[args.job]
    if args.command == "describe":
        return _print_description(job)

    try:
        options = parse_options(job, args.options)
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(levelname)s %(message)s")
    spark = SparkSession.builder.appName(f"sojourn {args.job}").getOrCreate()
    try:
        result = job(spark, args.data_dir, **options)
    except (FileNotFoundError, TableExistsError, UnencodableRowError) as job_error:
        raise SystemExit(f"{args.job}: {job_error}") from job_error
    return result.write.parquet(args.save) if args.save else result.show(truncate=False)
