"""Command-line interface: one subcommand per job, with the job's keyword arguments as options."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from typing import get_args, get_type_hints

from pyspark.sql import DataFrame

from termgrove import plans, streaming
from termgrove.errors import TermgroveError
from termgrove.session import build_session

Job = Callable[..., DataFrame]

_PARSERS = {date: date.fromisoformat, datetime: datetime.fromisoformat}


def discover_jobs() -> dict[str, Job]:
    """Return the public functions in the job packages that take ``spark`` and ``data_dir``, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                if not name.startswith("_") and [
                    *inspect.signature(function).parameters
                ][:2] == ["spark", "data_dir"]:
                    jobs[name] = function
    return dict(sorted(jobs.items()))


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="termgrove", description="Build, maintain and query concept trees."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--data-dir",
            required=True,
            help="folder of the input tables; never changed",
        )
        subparser.add_argument(
            "--store-dir",
            help="folder of published versions; by default a new scratch folder",
        )
        subparser.add_argument(
            "--output",
            help="new folder for the result as Parquet; by default a sample is printed",
        )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
        _add_job_options(subparser, job)
    return parser


def _add_job_options(subparser: argparse.ArgumentParser, job: Job) -> None:
    hints = get_type_hints(job)
    for name, parameter in inspect.signature(job).parameters.items():
        if parameter.kind is parameter.KEYWORD_ONLY:
            option_type = (get_args(hints[name]) or [hints[name]])[0]
            required = parameter.default is parameter.empty
            subparser.add_argument(
                f"--{name.replace('_', '-')}",
                **(
                    {"action": "store_true"}
                    if option_type is bool
                    else {"type": _PARSERS.get(option_type, option_type)}
                ),
                required=required,
                default=argparse.SUPPRESS,
                help=None if required else f"default: {parameter.default!r}",
            )


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and return the exit code."""
    arguments = vars(build_parser().parse_args(argv))
    job = arguments.pop("job")
    output = arguments.pop("output")
    settings = dict(setting.split("=", 1) for setting in arguments.pop("conf"))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("termgrove").setLevel(logging.INFO)
    try:
        result = job(build_session(settings=settings), **arguments)
    except TermgroveError as error:
        print(f"termgrove: {error}", file=sys.stderr)
        return 1
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=60)
    return 0
