"""Command-line interface: `python -m tokentide QUERY --input FOLDER [options]`.

Each public query function is a subcommand, and its keyword-only parameters become options.
"""

import argparse
import dataclasses
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import date
from types import ModuleType

from pyspark.sql import DataFrame

from tokentide.operators.training import Training
from tokentide.queries import (
    buyers,
    evaluation,
    features,
    forecasting,
    ingestion,
    prices,
    streams,
    tokens,
)
from tokentide.session import build_session

QUERY_MODULES = (
    forecasting,
    prices,
    tokens,
    features,
    evaluation,
    buyers,
    ingestion,
    streams,
)

OPTION_KWARGS_BY_TYPE = {
    int: {"type": int},
    float: {"type": float},
    str: {},
    str | None: {},
    bool: {"action": argparse.BooleanOptionalAction},
    date: {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    list[str] | None: {"nargs": "+"},
    tuple[str, ...]: {
        "type": lambda names: tuple(names.split(",")),
        "metavar": "NAME,NAME",
    },
    tuple[float, ...]: {
        "type": lambda numbers: tuple(map(float, numbers.split(","))),
        "metavar": "N,N",
    },
    dict[str, str] | None: {"type": json.loads, "metavar": "JSON"},
}

OPTION_HELP = {
    "output": "where the job keeps its tables, instead of scratch space",
    "day": "the day to forecast",
    "today": "the current day, whose own trades are not used",
    "cutoff": "the first day whose trades are not learned from or counted",
    "first": "the first day of the range",
    "last": "the last day of the range",
    "since": "the day from which arrivals count as new",
    "log": "a Parquet table of forecasts to use instead of the input's forecast_log",
    "store": "the output folder of earlier renewals of the model store",
    "pooled": "train one network on all contracts instead of one for each",
    "lookback": "the days in an input window",
    "load": "the name of this delivery; using it again replaces that delivery",
    "loads": "the number of batches in which the rows arrive",
    "files": "a folder of files to read instead of the table",
}


def discover_queries(
    modules: Sequence[ModuleType] = QUERY_MODULES,
) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def _get_keyword_params(query: Callable) -> list[inspect.Parameter]:
    return [
        param
        for param in inspect.signature(query).parameters.values()
        if param.kind is param.KEYWORD_ONLY
    ]


def _add_option(parser, name: str, option_type: type, default: object) -> None:
    help_text = OPTION_HELP.get(name, "") + (
        "" if default is None else " (default: %(default)s)"
    )
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        default=default,
        help=help_text.strip(),
        **OPTION_KWARGS_BY_TYPE[option_type],
    )


def build_parser(
    modules: Sequence[ModuleType] = QUERY_MODULES,
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tokentide", description="Run one of Tokentide's jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="QUERY")
    for name, query in discover_queries(modules).items():
        description = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        subparser.add_argument(
            "--input",
            required=True,
            metavar="FOLDER",
            help="the folder with the input tables",
        )
        subparser.add_argument(
            "--result",
            metavar="FOLDER",
            help="a new folder for the result, instead of showing it",
        )
        subparser.add_argument(
            "--master", help="the Spark master, if spark-submit does not set it"
        )
        for param in _get_keyword_params(query):
            if param.annotation is Training:
                group = subparser.add_argument_group("training")
                for field in dataclasses.fields(Training):
                    _add_option(
                        group,
                        field.name,
                        field.type,
                        getattr(param.default, field.name),
                    )
            else:
                _add_option(subparser, param.name, param.annotation, param.default)
    return parser


def main(
    argv: Sequence[str] | None = None, modules: Sequence[ModuleType] = QUERY_MODULES
) -> None:
    parser = build_parser(modules)
    args = vars(parser.parse_args(argv))
    try:
        _run_query(discover_queries(modules)[args["query"]], args)
    except (ValueError, FileExistsError, FileNotFoundError) as exc:
        parser.exit(1, f"{parser.prog}: {exc}\n")


def _run_query(query: Callable[..., DataFrame], args: dict) -> None:
    if "training" in inspect.signature(query).parameters:
        args["training"] = Training(
            **{field.name: args[field.name] for field in dataclasses.fields(Training)}
        )
    options = {param.name: args[param.name] for param in _get_keyword_params(query)}
    result = query(build_session(args["master"]), args["input"], **options)
    if args["result"]:
        result.write.parquet(args["result"])
    else:
        result.show(truncate=False)
