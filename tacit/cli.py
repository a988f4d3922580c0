"""CLI entry point: ``python -m tacit <job> [options]``. Each job is a subcommand with its parameters as options."""

from __future__ import annotations

import argparse
import inspect
import logging
import typing
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, is_dataclass, replace
from types import ModuleType
from typing import Any

from pyspark.sql import DataFrame

from tacit.plans import (
    evaluation,
    experiments,
    ingest,
    lifecycle,
    matrix,
    online,
    reports,
    serving,
    splits,
    training,
)
from tacit.session import build_session
from tacit.streaming import deployed, feedback

BATCH_MODULES = (
    ingest,
    matrix,
    splits,
    training,
    serving,
    evaluation,
    online,
    lifecycle,
    experiments,
    reports,
)
JOB_MODULES = (*BATCH_MODULES, feedback, deployed)

Job = Callable[..., DataFrame]


def discover_jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> dict[str, Job]:
    """Return the public functions defined in ``modules`` that take a ``spark`` parameter, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and "spark" in inspect.signature(function).parameters
    }


def build_parser(modules: Sequence[ModuleType]) -> argparse.ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = argparse.ArgumentParser(prog="tacit", description="Data jobs on Spark.")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, job in discover_jobs(modules).items():
        summary = inspect.getdoc(job).splitlines()[0].replace("%", "%%")
        settings_docs = (
            inspect.getdoc(p.annotation)
            for p in _get_job_parameters(job)
            if is_dataclass(p.default)
        )
        subparser = subparsers.add_parser(
            name,
            help=summary,
            description=inspect.getdoc(job),
            epilog="\n\n".join(settings_docs),
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(job=job)
        subparser.add_argument(
            "--show", type=int, default=20, metavar="ROWS", help="result rows to print"
        )
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the result to a new Parquet folder instead",
        )
        for option, type_hint, default in _iter_job_options(job):
            _add_option(subparser, option, type_hint, default)
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = JOB_MODULES
) -> None:
    """Run the job named in ``argv``, then save its result or print the first rows."""
    args = vars(build_parser(modules).parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tacit").setLevel(logging.INFO)
    job_kwargs = {
        parameter.name: (
            replace(
                parameter.default,
                **{name: args[name] for name in asdict(parameter.default)},
            )
            if is_dataclass(parameter.default)
            else args[parameter.name]
        )
        for parameter in _get_job_parameters(args["job"])
    }
    result = args["job"](build_session(), **job_kwargs)
    if args["save"]:
        result.write.parquet(args["save"])
    else:
        result.show(args["show"])


def _get_job_parameters(job: Job) -> list[inspect.Parameter]:
    return list(inspect.signature(job, eval_str=True).parameters.values())[1:]


def _iter_job_options(job: Job) -> Iterator[tuple[str, Any, Any]]:
    """Yield the name, type and default of each option. A settings dataclass expands to one option per field."""
    for parameter in _get_job_parameters(job):
        if is_dataclass(parameter.default):
            type_hints = typing.get_type_hints(parameter.annotation)
            yield from (
                (name, type_hints[name], value)
                for name, value in asdict(parameter.default).items()
            )
        else:
            yield parameter.name, parameter.annotation, parameter.default


def _add_option(
    parser: argparse.ArgumentParser, name: str, type_hint: Any, default: Any
) -> None:
    required = default is inspect.Parameter.empty
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        type=(typing.get_args(type_hint) or [type_hint])[0],
        nargs="+" if typing.get_origin(type_hint) is Sequence else None,
        required=required,
        default=None if required else default,
        help=None if required or default is None else "default: %(default)s",
    )
