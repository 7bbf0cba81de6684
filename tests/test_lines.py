"""Tests for log line parsing and timestamp arithmetic. The malformed lines are synthetic."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clicktide.functions import clock
from clicktide.functions.clock import HOUR_MS, LONG_MAX, LONG_MIN
from clicktide.functions.lines import LINE_FIELDS, inspect_messages, parse_messages
from clicktide.functions.measures import under_exposed
from clicktide.ingest.publish import encode_records
from clicktide.sources.tables import RECORD_SCHEMA
from tests.odd_tables import truncate_to_hour
from tests.support import SOAP, row_multiset, multiset_of, make_df

LINE_SUFFIX = f"\tSearch\tpurchase\t\tVisitor-1\tPage-2\t{SOAP}"
FEW_EXAMPLES = settings(max_examples=3, deadline=None, derandomize=True, database=None)


def values(spark, lines):
    return make_df(spark, "msg_value string", [(line,) for line in lines])


def test_parsing_preserves_field_values(spark):
    parsed_df = parse_messages(values(spark, [f"7200001{LINE_SUFFIX}\n"]))
    assert row_multiset(parsed_df, "timestamp_hour", *LINE_FIELDS) == multiset_of(
        (7200000, 7200001, "Search", "purchase", "", "Visitor-1", "Page-2", SOAP)
    )


def test_malformed_lines_have_expected_rejection_reasons(spark):
    expected = [
        (f"1{LINE_SUFFIX}", 7, None),
        (f"+1{LINE_SUFFIX}\t\t\n", 7, None),
        (f"{LONG_MIN}{LINE_SUFFIX}\r\n", 7, None),
        (None, 0, "empty"),
        ("\t\t\n", 0, "empty"),
        ("\n\n", 1, "too_few_fields"),
        ("1\ta\tb\tc\td\te\t\n", 6, "too_few_fields"),
        (f"1{LINE_SUFFIX}\textra\n", 8, "too_many_fields"),
        (f"1{LINE_SUFFIX}\t\n\n", 8, "too_many_fields"),
        (LINE_SUFFIX, 7, "bad_timestamp"),
        (f" 1{LINE_SUFFIX}", 7, "bad_timestamp"),
        (f"1\n{LINE_SUFFIX}", 7, "bad_timestamp"),
        (f"1.0{LINE_SUFFIX}", 7, "bad_timestamp"),
        (f"\N{ARABIC-INDIC DIGIT ONE}{LINE_SUFFIX}", 7, "bad_timestamp"),
        (f"{LONG_MAX + 1}{LINE_SUFFIX}", 7, "bad_timestamp"),
    ]
    inspected_df = inspect_messages(values(spark, [line for line, *_ in expected]))
    assert row_multiset(
        inspected_df, "msg_value", "field_count", "reason"
    ) == multiset_of(*expected)


def test_parsing_strips_only_one_trailing_newline_from_product(spark):
    parsed_df = parse_messages(
        values(spark, [f"1{LINE_SUFFIX}\n\n", f"1{LINE_SUFFIX}\r\n"])
    )
    assert row_multiset(parsed_df, "product") == multiset_of(
        (SOAP + "\n",), (SOAP + "\r",)
    )


@FEW_EXAMPLES
@given(
    st.lists(
        st.tuples(
            st.integers(LONG_MIN, LONG_MAX),
            *[st.none() | st.text('abcdefgh ,"\\é\U0001f600\t\n', max_size=2)] * 6,
        ),
        min_size=40,
        max_size=40,
    )
)
def test_records_round_trip_or_are_rejected(spark, records):
    encoded_df = encode_records(
        make_df(spark, RECORD_SCHEMA, [(0, *record) for record in records])
    )
    parsed_df = parse_messages(encoded_df.select(F.col("line").alias("msg_value")))
    normalized_rows = [
        (ms, *(field or "" for field in fields)) for ms, *fields in records
    ]
    valid_rows = [
        row
        for row in normalized_rows
        if row[-1] and not re.search("[\t\n]", "".join(row[1:]))
    ]
    assert row_multiset(parsed_df, *LINE_FIELDS) == multiset_of(*valid_rows)
    assert encoded_df.filter("refusal IS NULL").count() == len(valid_rows)


def test_timestamp_arithmetic_handles_full_bigint_range(spark):
    timestamps = [0, 1, -1, HOUR_MS, -HOUR_MS, -HOUR_MS - 1, LONG_MAX, LONG_MIN]
    result_df = make_df(spark, "ms bigint", [(ms,) for ms in timestamps]).select(
        clock.truncate_to_unit("ms", HOUR_MS),
        clock.slot("ms", HOUR_MS),
        clock.saturating_add("ms", 5),
        clock.saturating_add("ms", -5),
    )
    assert row_multiset(result_df) == multiset_of(
        *(
            (
                truncate_to_hour(ms),
                ms // HOUR_MS,
                min(ms + 5, LONG_MAX),
                max(ms - 5, LONG_MIN),
            )
            for ms in timestamps
        )
    )


def test_naive_timestamps_default_to_utc():
    assert (
        clock.utc_ms("2025-03-17")
        == clock.utc_ms("2025-03-17T01:00+01:00")
        == 1742169600000
    )


def test_under_exposed_ratio_rounds_down_and_is_zero_without_purchases(spark):
    counts_df = make_df(
        spark, "page_view_count bigint, purchase_count bigint", [(7, 2), (7, 0), (1, 2)]
    )
    assert [row[0] for row in counts_df.select(under_exposed()).collect()] == [3, 0, 0]
