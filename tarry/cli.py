"""Command-line interface: ``python -m tarry JOB DATA_DIR [options]``.

Each job parameter is exposed as a CLI option, as is each field of the job's rules and stream options.
"""

import argparse
import dataclasses
import inspect
import logging
import os
import re
import typing
from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tarry.jobs import Job, discover_jobs
from tarry.session import build_session
from tarry.sources.exports import export

# Read the secret from the environment because command-line arguments are visible in the process list.
SECRET_VARIABLE = "TARRY_SECRET"

_ARG_PARSERS: dict[type, Callable[[str], Any]] = {
    int: int,
    float: float,
    str: str,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _get_field_help(config: object, name: str) -> str:
    """Extract a field's help text from the docstring of its config class."""
    match = re.search(
        rf"^    {name}: (.*(\n        .*)*)", inspect.getdoc(config), re.MULTILINE
    )
    return match.group(1).replace("``", "'") if match else ""


def _add_option(
    parser: argparse.ArgumentParser,
    name: str,
    annotation: Any,
    default: Any,
    help_text: str = "",
) -> None:
    arg_types = typing.get_args(annotation) or (annotation,)

    def parse_value(value: str) -> Any:
        try:
            return (
                None
                if value == "none" and type(None) in arg_types
                else _ARG_PARSERS[arg_types[0]](value)
            )
        except ValueError:
            raise argparse.ArgumentTypeError(
                f"{value!r} is not a valid {arg_types[0].__name__}"
            ) from None

    parser.add_argument(
        "--" + name.replace("_", "-"),
        type=parse_value,
        nargs="+" if typing.get_origin(annotation) is Sequence else None,
        default=default,
        metavar=arg_types[0].__name__.upper(),
        help=f"{help_text} (default: {default})",
    )


def build_parser(jobs: Mapping[str, Job] | None = None) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job in ``jobs``, defaulting to all discovered jobs."""
    parser = argparse.ArgumentParser(
        prog="tarry", description="Run one Spark job over a folder of tables."
    )
    subparsers = parser.add_subparsers(metavar="JOB", required=True)
    for name, job in (jobs or discover_jobs()).items():
        description = inspect.getdoc(job).replace("``", "'")
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir",
            help="a folder of Parquet tables, a visit store or catalog:DATABASE",
        )
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the result to a new folder instead of showing it",
        )
        subparser.add_argument(
            "--save-format",
            metavar="FORMAT",
            default="parquet",
            help="(default: parquet)",
        )
        for param in _get_job_parameters(job):
            if dataclasses.is_dataclass(param.default):
                for field in dataclasses.fields(param.default):
                    default = getattr(param.default, field.name)
                    _add_option(
                        subparser,
                        field.name,
                        field.type,
                        default,
                        _get_field_help(param.default, field.name),
                    )
            elif param.name != "secret":
                _add_option(subparser, param.name, param.annotation, param.default)
    return parser


def get_job_kwargs(args: argparse.Namespace) -> dict[str, Any]:
    """Build the keyword arguments for the selected job."""
    job_kwargs = {}
    for param in _get_job_parameters(args.job):
        if dataclasses.is_dataclass(param.default):
            fields = {
                field.name: getattr(args, field.name)
                for field in dataclasses.fields(param.default)
            }
            job_kwargs[param.name] = dataclasses.replace(param.default, **fields)
        elif param.name != "secret":
            job_kwargs[param.name] = getattr(args, param.name)
        elif secret := os.environ.get(SECRET_VARIABLE):
            job_kwargs[param.name] = secret
        else:
            raise ValueError(
                f"this job needs a secret in the environment variable {SECRET_VARIABLE}"
            )
    return job_kwargs


def main(
    argv: Sequence[str] | None = None,
    spark: SparkSession | None = None,
    jobs: Mapping[str, Job] | None = None,
) -> None:
    """Run one job, and show or save its result."""
    parser = build_parser(jobs)
    args = parser.parse_args(argv)
    try:
        job_kwargs = get_job_kwargs(args)
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tarry").setLevel(logging.INFO)

    result: DataFrame = args.job(
        spark or build_session(args.job.__name__), args.data_dir, **job_kwargs
    )
    if args.save:
        export(result, args.save, args.save_format)
    else:
        result.show(100, truncate=False)
