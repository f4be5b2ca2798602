"""Run the jobs and reports for the order feed, the link board and their logs."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from ordermill.commands import STREAMING_JOBS, Commands
from ordermill.queries.index import discover_queries
from ordermill.session import build_session
from ordermill.settings import Settings, SettingsError

# Maps each command parameter to its argparse name or flag and options.
_ARGUMENTS = {
    "source": ("source", {"help": "the file, folder or glob pattern to read"}),
    "topic": ("topic", {"help": "a topic's name in the settings"}),
    "job": ("job", {"choices": STREAMING_JOBS}),
    "batch_id": (
        "--batch-id",
        {
            "type": int,
            "required": True,
            "help": "the delivery's number; a rerun repeats it",
        },
    ),
    "catch_up": (
        "--catch-up",
        {"action": "store_true", "help": "stop once nothing is waiting"},
    ),
    "record_lag": (
        "--record-lag",
        {"action": "store_true", "help": "record each batch's lag"},
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected command."""
    parser = _build_parser()
    args = vars(parser.parse_args(argv))
    command = args.pop("command")
    settings_path = args.pop("settings")
    if command == "list":
        for name, query in discover_queries().items():
            print(f"{name:28} {_docstring_summary(query)}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    try:
        settings = Settings.load(settings_path) if settings_path else Settings({})
        spark = build_session(settings.optional("spark"))
        if command != "query":
            getattr(Commands(spark, settings), command.replace("-", "_"))(**args)
            return
    except SettingsError as error:
        parser.error(str(error))

    result_df = discover_queries()[args["name"]](spark, args["data"])
    if args["output"]:
        result_df.write.parquet(args["output"])
    else:
        result_df.show(truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ordermill", description=__doc__)
    parser.add_argument(
        "--settings", metavar="FILE", help="the deployment's TOML settings"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    subparsers.add_parser("list", help="List the queries.")
    query_parser = subparsers.add_parser(
        "query", help="Run a query over a folder of tables."
    )
    query_parser.add_argument("name", choices=discover_queries(), metavar="NAME")
    query_parser.add_argument(
        "--data", required=True, help="the folder of <table>.parquet inputs"
    )
    query_parser.add_argument(
        "--output", help="a new folder for the result, which is otherwise shown"
    )

    for name, method in vars(Commands).items():
        if not name.startswith("_"):
            command_parser = subparsers.add_parser(
                name.replace("_", "-"), help=_docstring_summary(method)
            )
            for parameter in list(inspect.signature(method).parameters)[1:]:
                flag, options = _ARGUMENTS[parameter]
                command_parser.add_argument(flag, **options)
    return parser


def _docstring_summary(function: object) -> str:
    return inspect.getdoc(function).splitlines()[0]
