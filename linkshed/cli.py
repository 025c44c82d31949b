"""Command-line interface: ``python -m linkshed <name> <data_dir> [options]`` runs any query, job or stream."""

import argparse
import inspect
import json
import logging
from collections.abc import Mapping, Sequence
from datetime import date
from types import UnionType
from typing import Any, get_args, get_origin

from pyspark.sql import SparkSession

from linkshed.catalog import discover_queries
from linkshed.session import build_session
from linkshed.sources.delimited import CSV_OPTIONS

DEFAULT_SHOW_ROWS = 20
DEFAULT_TODAY_PARAMS = ("as_of", "first_week", "last_week")


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per catalog entry and an option for each of its parameters."""
    parser = argparse.ArgumentParser(
        prog="linkshed", description="Public-transport connectivity analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="name")
    for name, function in sorted(discover_queries().items()):
        description = inspect.getdoc(function)
        command = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        command.set_defaults(function=function)
        command.add_argument("data_dir", help="folder that holds the input tables")
        for parameter in list(inspect.signature(function).parameters.values())[2:]:
            flag = "--" + parameter.name.replace("_", "-")
            arg_options = _argparse_options(parameter.annotation)
            default = (
                "today" if parameter.name in DEFAULT_TODAY_PARAMS else parameter.default
            )
            command.add_argument(
                flag, default=default, help="default: %(default)s", **arg_options
            )
        command.add_argument(
            "--master", help="Spark master, if not given to spark-submit"
        )
        command.add_argument(
            "--save",
            metavar="PATH",
            help="new folder for the result: CSV if *.csv, else Parquet",
        )
    return parser


def _argparse_options(annotation: Any) -> dict[str, Any]:
    """Return the ``add_argument`` keyword arguments for a type annotation."""
    if isinstance(annotation, UnionType):
        return _argparse_options(get_args(annotation)[0])
    if get_origin(annotation) is Sequence:
        return {"nargs": "+", **_argparse_options(get_args(annotation)[0])}
    if get_origin(annotation) is Mapping:
        key_type = get_args(annotation)[0]
        return {
            "type": lambda text: {key_type(k): v for k, v in json.loads(text).items()},
            "metavar": "JSON",
        }
    if annotation is bool:
        return {"action": argparse.BooleanOptionalAction}
    if annotation is date:
        return {"type": _parse_date, "metavar": "YYYY-MM-DD|today"}
    return {"type": annotation}


def _parse_date(text: str) -> date:
    return date.today() if text == "today" else date.fromisoformat(text)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and save its result or show the first rows."""
    options = vars(build_parser().parse_args(argv))
    function, master, path = (
        options.pop(name) for name in ("function", "master", "save")
    )
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("linkshed").setLevel(logging.INFO)

    result = function(
        SparkSession.getActiveSession() or build_session(master), **options
    )
    if path is None:
        result.show(DEFAULT_SHOW_ROWS)
    elif path.endswith(".csv"):
        result.write.options(**CSV_OPTIONS).csv(path)
    else:
        result.write.parquet(path)
