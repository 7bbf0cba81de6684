"""The command line of the corpus reports: `python -m clicktide.llm REPORT ...`."""

import inspect
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import SparkSession

from clicktide.llm import queries
from clicktide.session import build_session
from clicktide.storage.scratch import scratch_scope

REPORTS = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Write one report as Parquet and clean up its scratch data."""
    parser = ArgumentParser(prog="clicktide.llm", description=queries.__doc__)
    parser.add_argument(
        "report", choices=REPORTS, metavar="REPORT", help="one of %(choices)s"
    )
    parser.add_argument(
        "--data-dir", required=True, help="folder that holds the corpus tables"
    )
    parser.add_argument("--output", required=True, help="new folder for the result")
    args = parser.parse_args(argv)
    spark = spark or build_session(f"clicktide {args.report}")
    with scratch_scope():
        REPORTS[args.report](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
