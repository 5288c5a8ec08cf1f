"""Command-line interface: ``python -m mostrador JOB DATA_DIR [--out-dir DIR] [options]``.

Each job is a subcommand whose options are derived from the keyword parameters of the job function.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import date, datetime
from decimal import Decimal
from types import ModuleType
from typing import get_args, get_origin, get_type_hints

from pyspark.sql import DataFrame

from mostrador import plans, streaming
from mostrador.session import build_session

JobRegistry = dict[str, Callable[..., DataFrame]]

_PARSERS = {
    str: str,
    int: int,
    Decimal: Decimal,
    date: date.fromisoformat,
    datetime: datetime.fromisoformat,
}


def jobs() -> JobRegistry:
    """Return all jobs by name: the public functions that take ``spark`` and ``data_dir`` and return a DataFrame."""
    registry = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            registry |= discover_jobs(importlib.import_module(module.name))
    return dict(sorted(registry.items()))


def discover_jobs(module: ModuleType) -> JobRegistry:
    return {
        name: function
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and _is_job(function)
    }


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    return (
        list(signature.parameters)[:2] == ["spark", "data_dir"]
        and signature.return_annotation == "DataFrame"
    )


def _add_job_arguments(subparser: argparse.ArgumentParser, job: Callable) -> None:
    hints = get_type_hints(job)
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        hint = hints[parameter.name]
        required = parameter.default is parameter.empty
        arg_type = (get_args(hint) or (hint,))[0]
        flag = "--" + parameter.name.replace("_", "-")
        common_kwargs = dict(
            required=required,
            default=argparse.SUPPRESS,
            help=None if required else f"default: {parameter.default}",
        )
        if arg_type is bool:
            subparser.add_argument(
                flag, action=argparse.BooleanOptionalAction, **common_kwargs
            )
        elif arg_type in _PARSERS:
            is_sequence = get_origin(hint) is Sequence
            subparser.add_argument(
                flag,
                type=_PARSERS[arg_type],
                nargs="+" if is_sequence else None,
                **common_kwargs,
            )


def build_parser(available: JobRegistry | None = None) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="mostrador", description="Run one data job on Spark."
    )
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in (available or jobs()).items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "data_dir",
            help="a folder of NAME.parquet tables, or the output folder of another job",
        )
        _add_job_arguments(subparser, job)
        subparser.add_argument(
            "--report-dir",
            help="write the job's whole report to this new folder, as Parquet",
        )
        subparser.add_argument(
            "--show",
            type=int,
            default=20,
            help="otherwise print this many of its rows (default: 20)",
        )
    return parser


def main(
    argv: Sequence[str] | None = None, available: JobRegistry | None = None
) -> None:
    arguments = vars(build_parser(available).parse_args(argv))
    job = arguments.pop("job")
    report_dir = arguments.pop("report_dir")
    num_rows = arguments.pop("show")
    logging.basicConfig(format="%(message)s")
    logging.getLogger("mostrador").setLevel(logging.INFO)
    report_df = job(build_session(), **arguments)
    if report_dir:
        report_df.write.parquet(report_dir)
    else:
        report_df.show(num_rows, truncate=60)
