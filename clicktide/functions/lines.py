"""Parsing and formatting of log lines: seven tab-separated fields, with no quoting or escaping."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.functions.clock import HOUR_MS, truncate_to_unit
from clicktide.functions.text import parse_integer, strip_trailing_newline

# Log line fields, in the order producers write them.
LINE_FIELDS = (
    "event_ms",
    "referrer",
    "action",
    "prev_page",
    "visitor",
    "page",
    "product",
)

_FIELDS_SQL = "split(if(endswith(_line, '\t'), trim(TRAILING '\t' FROM _line), nvl(_line, '')), '\t')"
_FIELD_COUNT_SQL = "if(size(_fields) = 1 AND _fields[0] = '', 0, size(_fields))"
_REJECT_REASON_SQL = f"""
    CASE WHEN field_count = 0 THEN 'empty'
         WHEN field_count < {len(LINE_FIELDS)} THEN 'too_few_fields'
         WHEN field_count > {len(LINE_FIELDS)} THEN 'too_many_fields'
         WHEN event_ms IS NULL THEN 'bad_timestamp'
    END
"""


def inspect_lines(df: DataFrame, line: Column) -> DataFrame:
    """Parse and validate `line`, adding its fields, `timestamp_hour`, `field_count` and `reason`.

    `reason` is null for a valid line, and otherwise 'empty', 'too_few_fields',
    'too_many_fields' or 'bad_timestamp'. Trailing tabs do not count as fields, so a line with an
    empty product is one field short.
    """
    field_exprs = (
        f"get(_fields, {i}) AS {name}" for i, name in enumerate(LINE_FIELDS) if i > 0
    )
    return (
        df.withColumn("_line", line)
        # Exploding a single-element array splits each line only once. With a plain projection,
        # every pushed-down filter would re-evaluate the split.
        .selectExpr("*", f"explode(array({_FIELDS_SQL})) AS _fields")
        .withColumn("event_ms", parse_integer(F.expr("_fields[0]")))
        .selectExpr("*", *field_exprs, f"{_FIELD_COUNT_SQL} AS field_count")
        .withColumns(
            {
                "timestamp_hour": truncate_to_unit("event_ms", HOUR_MS),
                "reason": F.expr(_REJECT_REASON_SQL),
            }
        )
        .drop("_line", "_fields")
    )


def filter_valid_lines(inspected_df: DataFrame) -> DataFrame:
    """Keep the lines that passed validation and drop the validation columns."""
    return inspected_df.filter(F.col("reason").isNull()).drop("reason", "field_count")


def inspect_messages(messages_df: DataFrame) -> DataFrame:
    """Apply `inspect_lines` to broker message values, stripping the usual trailing newline."""
    return inspect_lines(messages_df, strip_trailing_newline("msg_value"))


def parse_messages(messages_df: DataFrame) -> DataFrame:
    """Parse batch or streaming messages into fields, dropping invalid messages."""
    return filter_valid_lines(inspect_messages(messages_df))


def format_line() -> Column:
    """Format a record as a log line without a trailing newline. Nulls become empty strings."""
    return F.concat_ws(
        "\t",
        *(F.coalesce(F.col(name).cast("string"), F.lit("")) for name in LINE_FIELDS),
    )
