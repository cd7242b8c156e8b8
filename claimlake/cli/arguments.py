"""The arguments of every command."""

import inspect
from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Callable
from datetime import date, datetime

from claimlake.cli import commands
from claimlake.plans.directory import discover_plans
from claimlake.reports import directory as reports

_POSITIONALS = {
    "input": {"help": "file or folder to read"},
    "valid": {"help": "folder for the valid claims"},
    "quarantine": {"help": "folder for the rejected claims"},
    "trace": {"help": "folder of the run trace"},
    "lake": {"help": "folder of the lake"},
    "warehouse": {"help": "folder of the model tables"},
    "table": {"help": "folder of the lake or of any other versioned table"},
    "root": {"help": "folder for all outputs"},
    "path": {
        "help": "a bronze table or raw claim files for a bronze report, else the lake"
    },
    "data_dir": {"help": "folder with the input tables, each as <name>.parquet"},
    "statement": {"help": "one Spark SQL statement"},
    "version": {"type": int},
    "old": {"type": int},
    "new": {"type": int},
    "job": {"choices": list(commands.STREAM_FEEDS)},
}


def build_parser() -> ArgumentParser:
    """The parser of all commands."""
    root = ArgumentParser(
        prog="claimlake",
        description="Validate, store and analyse insurance claims on Spark.",
    )
    subcommands = root.add_subparsers(required=True, metavar="command")

    def command(
        action: Callable,
        positionals: str,
        *option_sets: Callable,
        names: dict[str, str] | None = None,
    ):
        own = subcommands.add_parser(
            action.__name__, help=action.__doc__, description=action.__doc__
        )
        own.set_defaults(action=action)
        if names:
            own.add_argument(
                "name", choices=names, metavar="name", help="one of those listed below"
            )
            own.formatter_class = RawDescriptionHelpFormatter
            own.epilog = "\n".join(
                f"{name:28}{purpose}" for name, purpose in names.items()
            )
        for name in positionals.split():
            own.add_argument(name, **_POSITIONALS[name])
        for add_options in option_sets:
            add_options(own)
        return own

    validate = command(
        commands.validate, "input valid quarantine trace", _catalog, _as_of
    )
    validate.add_argument("--bronze", help="also keep every record in this table")
    layout = validate.add_mutually_exclusive_group()
    layout.add_argument(
        "--arrays",
        action="store_true",
        help="each file is one JSON array, not JSON lines",
    )
    _archived(layout)
    command(commands.load, "input lake trace")
    models = command(commands.models, "lake warehouse")
    models.add_argument(
        "--select",
        choices=("all", "silver", "gold"),
        default="all",
        help="the tables to build",
    )
    command(commands.test, "warehouse", _catalog)
    command(commands.failures, "warehouse", _catalog, _display)
    command(commands.docs, "warehouse", _display).set_defaults(rows=100)
    command(commands.run, "input root", _catalog, _as_of, _archived)
    command(commands.trace, "trace", _display)
    command(commands.runs, "trace", _display)

    command(commands.append, "input lake quarantine", _catalog, _as_of)
    command(commands.merge, "input lake")
    command(commands.refresh, "lake warehouse")
    command(commands.compact, "table")
    command(commands.restore, "table version")
    command(commands.unused, "table").add_argument(
        "--keep", type=int, default=30, help="versions to keep readable"
    )
    command(commands.history, "table", _display)
    command(commands.show, "table", _version, _display)
    command(commands.diff, "lake old new", _display)

    command(
        commands.report,
        "path",
        _catalog,
        _version,
        _display,
        names=reports.get_report_descriptions(),
    )
    sql = command(commands.sql, "lake statement", _version, _display)
    sql.add_argument(
        "--raw",
        help="claim files or a bronze table for the bronze view; by default that of the run",
    )
    sql.add_argument(
        "--view",
        type=_named_version,
        action="append",
        default=[],
        metavar="NAME=VERSION",
        help="also offer a version of the lake, by number or ISO moment, under this name; can be repeated",
    )
    sql.add_argument("--warehouse", help="also offer the model tables of this folder")

    stream = command(commands.stream, "job input root", _catalog, _as_of)
    stream.add_argument(
        "--format",
        choices=("parquet", "json"),
        default="parquet",
        help="format of the arriving files",
    )
    stream.add_argument(
        "--every",
        help="keep running and look for files at this interval, such as '1 minute'",
    )
    stream.add_argument(
        "--remember-for",
        help="recognise redeliveries for this long only, such as '90 days'",
    )

    plans = {
        name: inspect.getdoc(function) for name, function in discover_plans().items()
    }
    plan = command(commands.plan, "data_dir", _as_of, _display, names=plans)
    plan.add_argument("--output-dir", help="where a plan that writes puts its outputs")
    return root


def _catalog(command: ArgumentParser) -> None:
    command.add_argument(
        "--catalog", help="folder with your own insurance_types and providers tables"
    )


def _archived(command: ArgumentParser) -> None:
    command.add_argument(
        "--archived",
        action="store_true",
        help="each line holds linea_id, fichero_id and texto",
    )


def _named_version(text: str) -> tuple[str, int | datetime]:
    name, version = text.split("=", 1)
    return name, int(version) if version.isdigit() else datetime.fromisoformat(version)


def _as_of(command: ArgumentParser) -> None:
    command.add_argument(
        "--as-of",
        type=date.fromisoformat,
        help="last valid accident day, as yyyy-MM-dd",
    )


def _version(command: ArgumentParser) -> None:
    either = command.add_mutually_exclusive_group()
    either.add_argument("--version", type=int, help="read this version")
    either.add_argument(
        "--at",
        type=datetime.fromisoformat,
        help="read the version current at this ISO moment",
    )


def _display(command: ArgumentParser) -> None:
    command.add_argument("--rows", type=int, default=20, help="rows to print")
    command.add_argument(
        "--save", help="write the whole result as Parquet to this new folder instead"
    )
