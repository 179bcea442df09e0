"""The commands' names and options."""

import argparse
import inspect
from collections.abc import Callable, Iterable
from datetime import date

from forecastlake.cli import commands
from forecastlake.jobs.retirement import REQUEST_COLUMNS
from forecastlake.models.queries import BACKTESTS
from forecastlake.registry import GROUPS, get_all_queries, get_group_queries

Parser = argparse.ArgumentParser


def _setting(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _add_key_value_arg(parser: Parser, flag: str, purpose: str) -> None:
    parser.add_argument(
        flag,
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help=purpose,
    )


def _data(parser: Parser) -> None:
    parser.add_argument(
        "--data", required=True, help="folder that holds the input tables"
    )


def _lake(parser: Parser) -> None:
    parser.add_argument(
        "--lake", required=True, help="folder or bucket of the raw lake"
    )


def _layout(parser: Parser) -> None:
    parser.add_argument(
        "--layout",
        choices=["envelopes", "documents"],
        default="envelopes",
        help="JSON Lines as extract writes them (the default), or one document per file",
    )


def _service(parser: Parser) -> None:
    cities = parser.add_mutually_exclusive_group(required=True)
    cities.add_argument(
        "--city", action="append", help="a city to request; may be repeated"
    )
    cities.add_argument("--locations", help="Parquet table with a column city_query")
    parser.add_argument(
        "--endpoint", required=True, help="address of the forecast service"
    )
    parser.add_argument("--concurrency", type=int, default=4, help="requests at a time")
    parser.add_argument(
        "--requests-per-minute", type=float, help="limit for all tasks together"
    )
    parser.add_argument(
        "--attempts", type=int, default=3, help="tries for each request"
    )
    parser.add_argument(
        "--request-log", help="Parquet folder to which every request is added"
    )
    parser.add_argument(
        "--missing-only", action="store_true", help="skip cities answered today"
    )
    parser.add_argument(
        "--max-failed", type=float, metavar="SHARE", help="stop if more fail"
    )


def _storage(parser: Parser) -> None:
    parser.add_argument(
        "--warehouse", help="folder of the namespace, if not the catalog's choice"
    )
    parser.add_argument(
        "--format", default="parquet", help="how a catalog table is stored"
    )
    _add_key_value_arg(
        parser, "--option", "an option of the format or connector; may be repeated"
    )


def _target(parser: Parser, required: bool = True) -> None:
    target = parser.add_mutually_exclusive_group(required=required)
    target.add_argument(
        "--table", metavar="NAMESPACE.NAME", help="a table in Spark's catalog"
    )
    target.add_argument(
        "--connector", help="or jdbc, duckdb or a Spark connector, with options"
    )
    _storage(parser)


def _versioned_table(parser: Parser) -> None:
    parser.add_argument("--folder", required=True, help="folder of the versioned table")


def _checkpoint(parser: Parser) -> None:
    parser.add_argument(
        "--checkpoint", required=True, help="folder that keeps the progress"
    )


def _state(parser: Parser) -> None:
    parser.add_argument(
        "--state", help="folder that spares the next load reading the whole lake"
    )


def _result(parser: Parser) -> None:
    parser.add_argument(
        "--output", help="new folder for the whole result; else 20 rows are shown"
    )


def _format_command_overview(groups: Iterable[str]) -> str:
    lines = []
    for group in groups:
        lines.append(f"\n{group}:")
        for name, query in get_group_queries(group).items():
            lines.append(f"  {name:34}{inspect.getdoc(query).splitlines()[0]}")
    return "\n".join(lines)


def build_parser() -> Parser:
    """One subcommand for each public function of `commands`, described by its docstring."""
    parser = Parser(prog="forecastlake", description="Weather forecast jobs on Spark.")
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable, *option_groups: Callable[[Parser], None]) -> Parser:
        text = inspect.getdoc(command)
        subcommand = subcommands.add_parser(
            command.__name__.replace("_", "-"),
            help=text.splitlines()[0],
            description=text,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        subcommand.set_defaults(command=command)
        for add_options in option_groups:
            add_options(subcommand)
        _add_key_value_arg(subcommand, "--conf", "a Spark setting; may be repeated")
        subcommand.add_argument(
            "--verbose", action="store_true", help="log each step's counts"
        )
        return subcommand

    add(commands.extract, _service, _lake)

    load = add(commands.load, _lake, _layout, _state)
    _target(load, required=False)
    load.add_argument(
        "--newest-only", action="store_true", help="one snapshot, not one per city"
    )

    add(commands.daily, _service, _lake, _target, _state)

    replay = add(commands.replay, _data, _lake, _target, _state)
    replay.add_argument(
        "--day", required=True, type=date.fromisoformat, help="a UTC date"
    )

    follow = add(commands.follow, _lake, _layout, _storage, _checkpoint)
    follow.add_argument(
        "--table", required=True, metavar="NAMESPACE.NAME", help="its own table"
    )

    add(commands.archive, _lake, _layout, _data, _checkpoint)

    quarantine = add(commands.quarantine, _data)
    quarantine.add_argument(
        "name", choices=["payloads", "forecast_history"], help="the table"
    )
    quarantine.add_argument("--output", required=True, help="new folder for both parts")

    add(commands.audit, _target)
    add(commands.schema, _lake)

    inventory = add(commands.inventory, _lake, _result)
    inventory.add_argument(
        "--listing", required=True, help="new folder for one row per file"
    )

    compact_lake = add(commands.compact_lake, _lake)
    compact_lake.add_argument(
        "--documents", required=True, help="the lake of single documents"
    )
    compact_lake.add_argument(
        "--left-out", required=True, help="new folder for what is not copied"
    )

    add(commands.backfill, _data, _versioned_table)
    add(commands.rebuild, _data, _versioned_table)
    add(commands.upsert, _data, _versioned_table)
    add(commands.compact_table, _versioned_table)
    add(commands.compact_files, _versioned_table)
    add(commands.migrate, _data, _versioned_table)
    add(commands.obsolete, _versioned_table)

    retire = add(commands.retire, _data, _versioned_table)
    retire.add_argument(
        "name", choices=REQUEST_COLUMNS, help="which kind of table it is"
    )
    retire.add_argument(
        "--cold", required=True, help="folder of the table of retired rows"
    )

    stream = add(commands.stream, _data, _result)
    stream.add_argument("name", choices=get_group_queries("streams"), metavar="NAME")
    stream.add_argument(
        "--folder", required=True, help="keeps the progress and the tables"
    )
    stream.epilog = _format_command_overview(["streams"])

    query = add(commands.query, _data, _result)
    query.add_argument("name", choices=get_all_queries(), metavar="NAME")
    query.epilog = _format_command_overview(GROUPS)

    backtest = add(commands.backtest, _data, _result)
    backtest.add_argument(
        "name", choices=[model.__name__ for model in BACKTESTS], help="the model"
    )
    backtest.add_argument(
        "--cutoff", required=True, type=date.fromisoformat, help="a UTC date"
    )
    return parser
