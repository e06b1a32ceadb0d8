"""Command-line interface with one subcommand per job and one option per job parameter."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date, datetime
from types import ModuleType

from pyspark.sql import DataFrame

from clientloom import plans, streaming
from clientloom.session import start_session

_ARGUMENT_PARSERS = {
    int: int,
    float: float,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def _get_package_jobs(package: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    return {name: getattr(package, name) for name in package.__all__}


JOBS = _get_package_jobs(plans) | _get_package_jobs(streaming)


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    """Add the command-line option for a job parameter.

    Directories, dates and timestamps are required because their defaults are only for trial runs.
    """
    flag = "--" + parameter.name.replace("_", "-")
    param_type = parameter.annotation
    if param_type in (bool, bool | None):
        parser.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=parameter.default
        )
    elif param_type == dict[str, str] | None:
        parser.add_argument(flag, type=json.loads, metavar="JSON")
    elif parameter.name.endswith("_dir") or param_type in (date, datetime):
        parser.add_argument(
            flag, type=_ARGUMENT_PARSERS.get(param_type, str), required=True
        )
    else:
        parser.add_argument(
            flag,
            type=_ARGUMENT_PARSERS.get(param_type, str),
            default=parameter.default,
            help="(%(default)s)",
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all jobs, using their docstrings as help text."""
    parser = argparse.ArgumentParser(
        "clientloom", description="CRM analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        summary = description.partition("\n")[0]
        job_parser = subparsers.add_parser(name, help=summary, description=description)
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_option(job_parser, parameter)
        job_parser.add_argument("--save-as", help="a new Parquet folder for the result")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(build_parser().parse_args(argv))
    job = JOBS[options.pop("job")]
    output_path = options.pop("save_as")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    result_df = job(start_session(), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=60)
