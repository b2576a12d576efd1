"""Run a job from the command line. Job parameters are exposed as options."""

import argparse
import dataclasses
import inspect
from collections.abc import Sequence
from datetime import date
from typing import Any

from starwright.jobs import Job, find_jobs
from starwright.session import start_session
from starwright.sources.databases import DatabaseTable
from starwright.star.slicers import Slicers

_SLICER_FIELDS = [field.name for field in dataclasses.fields(Slicers)]
_PARSERS = {int: int, float: float, date: date.fromisoformat}


def build_parser(*packages: str) -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job in `packages` (default: the warehouse jobs)."""
    parser = argparse.ArgumentParser(prog="starwright", description=__doc__)
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for name, job in find_jobs(*packages).items():
        docstring = inspect.getdoc(job)
        summary = docstring.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=docstring)
        subparser.set_defaults(job=job)
        subparser.add_argument("input", help="where the job's input tables are")
        subparser.add_argument(
            "--save", metavar="PATH", help="write the result to a new folder"
        )
        subparser.add_argument(
            "--show", metavar="ROWS", type=int, default=20, help="rows to print"
        )
        for parameter in _get_job_options(job):
            _add_option(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None, packages: Sequence[str] = ()) -> None:
    """Run the requested job and print or save its result."""
    args = build_parser(*packages).parse_args(argv)
    options = {
        parameter.name: _value(args, parameter)
        for parameter in _get_job_options(args.job)
    }
    result = args.job(start_session(), args.input, **options)
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(args.show, truncate=False)


def _get_job_options(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job).parameters.values())[2:]


def _to_cli_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _add_option(parser: argparse.ArgumentParser, parameter: inspect.Parameter) -> None:
    if parameter.annotation is Slicers:
        group = parser.add_argument_group(
            "slicers", "any of these replaces the saved selection"
        )
        for name in _SLICER_FIELDS:
            group.add_argument(
                _to_cli_flag(name), nargs="+", type=int if name == "year" else str
            )
    elif parameter.annotation == Sequence[DatabaseTable]:
        parser.add_argument(
            _to_cli_flag(parameter.name),
            nargs="+",
            type=_parse_database_table,
            default=(),
            metavar="TABLE@URL",
        )
    else:
        converter = _PARSERS.get(parameter.annotation, str)
        parser.add_argument(
            _to_cli_flag(parameter.name),
            type=converter,
            default=parameter.default,
            help="default: %(default)s",
        )


def _parse_database_table(text: str) -> DatabaseTable:
    table, url = text.split("@", 1)
    return DatabaseTable(url, table)


def _value(args: argparse.Namespace, parameter: inspect.Parameter) -> Any:
    if parameter.annotation is not Slicers:
        return getattr(args, parameter.name)
    slicer_values = {
        name: getattr(args, name) for name in _SLICER_FIELDS if getattr(args, name)
    }
    return Slicers(**slicer_values) if slicer_values else parameter.default
