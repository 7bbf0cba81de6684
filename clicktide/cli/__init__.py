"""Command-line interface. Each command is a function whose keyword arguments are its options."""

import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from clicktide.cli import batch_commands, stream_commands
from clicktide.cli.options import build_parser
from clicktide.session import build_session
from clicktide.storage.scratch import scratch_scope

COMMANDS = (*stream_commands.COMMANDS, *batch_commands.COMMANDS)


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command, then clean up its scratch data."""
    options = vars(build_parser(COMMANDS).parse_args(argv))
    command = options.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("clicktide").setLevel(logging.INFO)
    with scratch_scope():
        command(spark or build_session(f"clicktide {command.__name__}"), **options)
