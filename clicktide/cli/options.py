"""Shared CLI options and the argument parser generated from the command signatures."""

import inspect
from argparse import ArgumentParser, ArgumentTypeError
from collections.abc import Callable, Iterable

from clicktide.catalog import discover_queries
from clicktide.cli.stream_commands import STREAM_JOBS
from clicktide.functions.clock import utc_ms


def _assignment(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return key, value


KEY_VALUE_ARG_SETTINGS = {"type": _assignment, "nargs": "+", "metavar": "NAME=VALUE"}

OPTIONS = {
    "as_of": {
        "type": utc_ms,
        "help": "ISO time, UTC unless it names a zone; by default now",
    },
    "backfilled": {
        "help": "output of the backfill command, whose activities count too"
    },
    "batch_output": {"help": "folder of the stored batch views, or of their versions"},
    "camel_case": {
        "action": "store_true",
        "help": "the dataset's columns are spelt like prevPage",
    },
    "checkpoint": {"help": "folder for the job's position and state"},
    "data_dir": {"help": "folder that holds the shop's tables"},
    "dataset": {"help": "location of the master dataset"},
    "days": {"type": int, "help": "days of raw activities to keep"},
    "destination": {"help": "new folder for text files, or kafka://host:port/topic"},
    "earlier": {"help": "output of the previous run, whose archive is carried over"},
    "interval": {"type": float, "help": "seconds between batches"},
    "job_name": {
        "choices": STREAM_JOBS,
        "metavar": "JOB",
        "help": "one of %(choices)s",
    },
    "landing": {"help": "folder of tab-separated log files"},
    "look_back": {"type": int, "help": "hours to recompute"},
    "messages": {"help": "Parquet table of the messages that the broker holds"},
    "once": {
        "action": "store_true",
        "help": "stop when the source has been read to its end",
    },
    "output": {"help": "folder to write to"},
    "partitions": KEY_VALUE_ARG_SETTINGS
    | {"help": "partitions per topic; by default the broker is asked"},
    "products": {"help": "Parquet table of the listed products and their brands"},
    "quarantine": {"help": "folder of the rejected messages"},
    "query_name": {
        "choices": discover_queries(),
        "metavar": "QUERY",
        "help": "one of %(choices)s",
    },
    "records": {"help": "Parquet table of typed web log records"},
    "recovered": {"help": "checkpoint of the recover command"},
    "refused": {"help": "new table for the records that cannot be encoded"},
    "renew": {
        "type": float,
        "help": "minutes after which a newer batch view takes over",
    },
    "serve_output": {"help": "output folder of the serve command"},
    "show": {
        "type": int,
        "metavar": "ROWS",
        "help": "print this many rows of the result",
    },
    "slack": {
        "type": int,
        "help": "minutes by which one partition may be read behind another",
    },
    "source": {
        "help": "kafka://host:port[,host:port], or a folder of Parquet messages"
    },
    "source_options": KEY_VALUE_ARG_SETTINGS
    | {"help": "settings for Spark's reader, such as rate limits"},
    "speed_output": {"help": "output folder of a speed layer"},
    "statement": {"help": "a Spark SQL statement"},
    "topics": {"nargs": "+", "help": "topics to read; for a folder, by default all"},
    "views": {"help": "folder of the batch views' versions"},
}


def build_parser(commands: Iterable[Callable[..., None]]) -> ArgumentParser:
    """Build a parser with one subcommand per function. Arguments without defaults are required."""
    parser = ArgumentParser(
        prog="clicktide", description="Clickstream analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in commands:
        name = command.__name__.replace("_", "-")
        description = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.set_defaults(command=command)
        _, *parameters = inspect.signature(command).parameters.values()
        for parameter in parameters:
            _add_argument(subparser, parameter)
    return parser


def _add_argument(parser: ArgumentParser, parameter: inspect.Parameter) -> None:
    settings = OPTIONS[parameter.name]
    flag = f"--{parameter.name.replace('_', '-')}"
    if parameter.kind is not parameter.KEYWORD_ONLY:
        parser.add_argument(parameter.name, **settings)
    elif parameter.default is parameter.empty:
        parser.add_argument(flag, required=True, **settings)
    else:
        parser.add_argument(flag, default=parameter.default, **settings)
