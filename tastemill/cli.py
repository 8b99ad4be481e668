"""Command-line interface with one subcommand per job, plus `query` for the predefined queries.

A job's path parameters become positional arguments, and its keyword-only parameters become options.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from types import ModuleType, UnionType
from typing import Any, Literal, get_args, get_origin, get_type_hints

from pyspark.sql import SparkSession

from tastemill import jobs, plans
from tastemill.jobs.output import Output
from tastemill.session import build_session


def _discover_public_functions(package: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in a package's modules, keyed by name."""
    module_infos = pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    modules = [importlib.import_module(info.name) for info in module_infos]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


JOBS = _discover_public_functions(jobs)
QUERIES = _discover_public_functions(plans)


def query(
    spark: SparkSession, name: str, data_dir: str, *, output: str | None = None
) -> None:
    """Run a predefined query on a data directory and write the result to `output`, or show it."""
    result_df = QUERIES[name](spark, data_dir)
    if output:
        Output(spark, output).write(name, result_df)
    else:
        result_df.show(truncate=60)


def _get_argument_options(annotation: Any) -> dict[str, Any]:
    """Map a type annotation to keyword arguments for `add_argument`."""
    if isinstance(annotation, UnionType):
        return _get_argument_options(get_args(annotation)[0])
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if get_origin(annotation) is Literal:
        return {"choices": get_args(annotation)}
    if get_origin(annotation) is Sequence:
        return {"nargs": "+", "type": get_args(annotation)[0]}
    return {"type": annotation}


def _add_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    type_hints = get_type_hints(job)
    _, *parameters = inspect.signature(job).parameters.values()
    for parameter in parameters:
        flag = "--" + parameter.name.replace("_", "-")
        options = _get_argument_options(type_hints[parameter.name])
        if job is query and parameter.name == "name":
            parser.add_argument(
                "name", choices=QUERIES, metavar="name", help="one of: %(choices)s"
            )
        elif parameter.kind is not parameter.KEYWORD_ONLY:
            parser.add_argument(parameter.name)
        elif parameter.default is parameter.empty:
            parser.add_argument(flag, required=True, **options)
        else:
            parser.add_argument(
                flag, default=parameter.default, help="default: %(default)s", **options
            )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(prog="tastemill", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, job in {**JOBS, "query": query}.items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name.replace("_", "-"),
            help=docstring.splitlines()[0],
            description=docstring,
        )
        subparser.set_defaults(job=job)
        _add_arguments(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand in the session provided by `spark-submit`, or in a local session."""
    args = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("tastemill").setLevel(logging.INFO)
    job = args.pop("job")
    job(SparkSession.getActiveSession() or build_session(), **args)
