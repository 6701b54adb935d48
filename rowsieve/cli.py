"""Command-line interface: ``python -m rowsieve JOB SOURCE [options]``.

Each job's keyword-only parameters are exposed as options.
"""

import argparse
import inspect
import logging
import sys
import typing
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from rowsieve.errors import RowsieveError
from rowsieve.jobs import (
    dbscan,
    detectors,
    features,
    ingestion,
    kdistance,
    kmeans,
    lof,
    missing_values,
    neighbors,
    profiles,
    updates,
)
from rowsieve.session import build_session
from rowsieve.sources.delimited import show_or_write
from rowsieve.sources.tables import MULTILINE_SETTING, SEPARATOR_SETTING
from rowsieve.streaming import outliers, quality

_JOB_MODULES = (
    ingestion,
    missing_values,
    profiles,
    features,
    neighbors,
    kdistance,
    lof,
    kmeans,
    dbscan,
    detectors,
    updates,
    quality,
    outliers,
)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser(
    jobs: Mapping[str, Callable[..., DataFrame]],
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rowsieve", description="Run a job, and print or save its result."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        description = inspect.getdoc(job).replace("``", "")
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.add_argument(
            "source",
            help="a table or text file, or a folder that holds the job's tables",
        )
        command.add_argument(
            "--save",
            metavar="FOLDER",
            help="write the result to a new folder as tab-separated text",
        )
        command.add_argument(
            "--show",
            type=int,
            default=20,
            metavar="ROWS",
            help="rows to print without --save",
        )
        command.add_argument(
            "--sep",
            default="",
            help="the separator of a text table, if its name does not tell",
        )
        command.add_argument(
            "--multiline",
            action="store_true",
            help="quoted cells of a text table hold line breaks",
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.kind is parameter.KEYWORD_ONLY:
                _add_option(command, parameter)
    return parser


def main(
    argv: Sequence[str] | None = None,
    jobs: Mapping[str, Callable[..., DataFrame]] | None = None,
) -> int:
    """Run the job named in ``argv`` and return the exit code. ``jobs`` defaults to ``discover_jobs()``."""
    jobs = jobs or discover_jobs()
    options = vars(build_parser(jobs).parse_args(argv))
    job_name, source, save_path, show_rows = (
        options.pop(name) for name in ("job", "source", "save", "show")
    )
    logging.basicConfig(format="%(message)s")
    logging.getLogger("rowsieve").setLevel(logging.INFO)
    spark = build_session()
    spark.conf.set(SEPARATOR_SETTING, options.pop("sep"))
    spark.conf.set(MULTILINE_SETTING, options.pop("multiline"))
    try:
        show_or_write(jobs[job_name](spark, source, **options), save_path, show_rows)
    except RowsieveError as error:
        print(f"rowsieve: {error}", file=sys.stderr)
        return 1
    return 0


def _add_option(command: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    flag = f"--{parameter.name.replace('_', '-')}"
    annotation = parameter.annotation
    if annotation is bool:
        command.add_argument(
            flag, action=argparse.BooleanOptionalAction, default=parameter.default
        )
        return
    command.add_argument(
        flag,
        type=next(iter(typing.get_args(annotation)), annotation),
        nargs="*" if typing.get_origin(annotation) is Sequence else None,
        default=parameter.default,
        help="default: %(default)s",
    )
