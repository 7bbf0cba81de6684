"""Helper expressions for string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def filled(*columns: str) -> Column:
    """Check that all `columns` are non-null and non-empty. The result is never null."""
    return F.expr(
        " AND ".join(f"{column} IS NOT NULL AND {column} != ''" for column in columns)
    )


def null_if_empty(column: str) -> Column:
    """Replace empty strings with null so that aggregates skip them."""
    return F.expr(f"CASE WHEN {column} != '' THEN {column} END")


def parse_integer(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 64-bit integer; return null for anything else.

    A cast alone is too lenient: it accepts surrounding whitespace.
    """
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("bigint"))


def strip_trailing_newline(column: str) -> Column:
    """Remove a single trailing line feed, if present."""
    return F.expr(
        f"if(endswith({column}, '\n'), left({column}, length({column}) - 1), {column})"
    )
