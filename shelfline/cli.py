"""Command-line interface. Exposes ``query`` and each public function of :mod:`shelfline.commands` as a subcommand."""

import argparse
import dataclasses
import importlib
import inspect
import pkgutil
import typing
from collections.abc import Callable, Sequence
from datetime import date
from decimal import Decimal, InvalidOperation
from types import ModuleType, UnionType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shelfline import commands, queries
from shelfline.session import build_session
from shelfline.sources.snapshots import Snapshot


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command and print its result."""
    args = vars(_build_parser().parse_args(argv))
    spark = SparkSession.getActiveSession() or build_session(
        local_cores=args["local_cores"]
    )
    command = args["command"]
    result = command(
        spark,
        **{
            param.name: _get_argument_value(param, args)
            for param in _get_command_parameters(command)
        },
    )
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, Snapshot):
        print(f"Version {result.version} of {result.root}")
        for table in result.tables:
            print(table, *result.folders(table), sep="\n    ")
    elif args["save"]:
        result.write.parquet(args["save"])
    else:
        result.show(args["rows"], truncate=60)


def query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a built-in query on a data directory."""
    registry = get_builtin_queries()
    if name not in registry:
        raise SystemExit(
            f"There is no query {name}. Choose from: {', '.join(sorted(registry))}"
        )
    return registry[name](spark, data_dir)


def get_builtin_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the query functions in :mod:`shelfline.queries`, keyed by name."""
    registry = {}
    for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        registry |= _get_public_functions(importlib.import_module(module.name))
    return registry


def _get_public_functions(module: ModuleType) -> dict[str, Callable]:
    return {
        name: value
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and not name.startswith("_")
    }


def _build_parser() -> argparse.ArgumentParser:
    parent_parser = argparse.ArgumentParser(add_help=False)
    parent_parser.add_argument(
        "--local-cores", type=int, help="run on this many cores of this machine"
    )
    parent_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows of a result to print"
    )
    parent_parser.add_argument(
        "--save", help="write a whole result to this new Parquet folder instead"
    )
    parser = argparse.ArgumentParser(
        "shelfline", description="Retail data jobs on Spark."
    )
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in (query, *_get_public_functions(commands).values()):
        summary = inspect.getdoc(command)
        subparser = subcommands.add_parser(
            command.__name__.replace("_", "-"),
            help=summary,
            description=summary,
            parents=[parent_parser],
        )
        subparser.set_defaults(command=command)
        for param in _get_command_parameters(command):
            _add_argument(subparser, param.name, param.annotation, param.default)
    return parser


def _get_command_parameters(command: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(command).parameters.values())[1:]


def _add_argument(
    parser: argparse.ArgumentParser, name: str, arg_type: type, default: object
) -> None:
    """Add a positional argument, or an option if there is a default. Dataclasses expand to one option per field."""
    if dataclasses.is_dataclass(arg_type):
        for field in dataclasses.fields(arg_type):
            _add_argument(parser, field.name, field.type, field.default)
        return
    if isinstance(arg_type, UnionType):
        arg_type = typing.get_args(arg_type)[0]
    if typing.get_origin(arg_type) in (list, Sequence):
        kwargs = {"type": typing.get_args(arg_type)[0], "nargs": "+"}
    else:
        kwargs = {
            "type": {date: date.fromisoformat, Decimal: _decimal}.get(
                arg_type, arg_type
            )
        }
    if default is inspect.Parameter.empty:
        parser.add_argument(name, **kwargs)
    else:
        parser.add_argument(
            f"--{name.replace('_', '-')}",
            default=default,
            help="default: %(default)s",
            **kwargs,
        )


def _decimal(text: str) -> Decimal:
    try:
        return Decimal(text)
    except InvalidOperation:
        raise argparse.ArgumentTypeError(f"{text!r} is not a number") from None


def _get_argument_value(param: inspect.Parameter, args: dict) -> object:
    arg_type = param.annotation
    if dataclasses.is_dataclass(arg_type):
        return arg_type(
            **{field.name: args[field.name] for field in dataclasses.fields(arg_type)}
        )
    return args[param.name]
