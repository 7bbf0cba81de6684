"""Tests for late data in streaming jobs when one Kafka partition lags hours behind another."""

import pytest

from clicktide.models.next_page import MODEL_SCHEMA, NEXT_PAGES, score_clicks
from clicktide.streaming.closed_hours import close_hours
from clicktide.streaming.feed_health import FEED_HEALTH_TABLE, monitor_feed
from clicktide.streaming.first_arrivals import drop_retries
from clicktide.streaming.idle_timeout import track_lives
from clicktide.streaming.leaders import (
    HEAVY_HITTERS_TABLE,
    keep_leaderboard,
    track_heavy_hitters,
)
from clicktide.streaming.sessions import build_sessions
from clicktide.streaming.view_to_purchase import match_purchases
from tests.feed import make_hit
from tests.support import TEA, row_multiset, multiset_of, make_df, minutes_after_noon


def total(df, column):
    return sum(value for (value,) in row_multiset(df, column).elements())


# Job name -> (start function, action it processes, function counting the messages in its output).
WATERMARKED_JOBS = {
    "deduplicate": (drop_retries, "share", lambda table: table.read().count()),
    "key lives": (
        track_lives,
        "purchase",
        lambda lifetimes: total(lifetimes.close(), "purchase_count"),
    ),
    "sessions": (
        build_sessions,
        "share",
        lambda sessions: total(sessions.close(), "hits"),
    ),
    "purchases": (match_purchases, "purchase", lambda matches: matches.close().count()),
    "hours": (
        close_hours,
        "purchase",
        lambda hours: total(hours.counts.close(), "purchase_count"),
    ),
    "board": (
        keep_leaderboard,
        "page_view",
        lambda leaderboard: total(leaderboard.read(), "page_view_count") / 4,
    ),
}


@pytest.mark.parametrize("name", WATERMARKED_JOBS)
def test_every_message_reaches_output_or_late_data_table(feed, name):
    start_query, action, count_output_messages = WATERMARKED_JOBS[name]
    delayed_messages = [
        make_hit(
            minutes_after_noon(minute), action, kafka_partition=1, msg_offset=minute
        )
        for minute in (0, 1, 895)
    ]
    with feed.job() as job:
        output = start_query(feed.stream(), job)
        for batch in (
            [make_hit(minutes_after_noon(900), action)],
            [make_hit(minutes_after_noon(1500), action)],
            delayed_messages,
        ):
            feed.send(*batch, to=job)
    (late_data,) = job.lagging.values()
    late_rows = row_multiset(late_data.table.read(), "msg_offset", "msg_value")
    assert late_rows == multiset_of(
        *((msg["msg_offset"], msg["msg_value"]) for msg in delayed_messages[:2])
    )
    assert (late_data.count, count_output_messages(output)) == (2, 3)


def test_order_independent_jobs_process_partition_lagging_three_hours(
    spark, feed, tmp_path
):
    def make_click(minute, partition):
        line = f"{minutes_after_noon(minute)}\tInternal\tpage_view\tPage-1\tVisitor-1\tPage-2\t{TEA}\n"
        return make_hit(
            minutes_after_noon(minute),
            msg_value=line,
            kafka_partition=partition,
            msg_offset=minute,
        )

    model_path = str(tmp_path / "model")
    make_df(
        spark, MODEL_SCHEMA, [("Page-1", "Page-2"), (None, "Page-0")]
    ).write.parquet(model_path)
    with feed.job() as job:
        tables = [
            start_query(feed.stream(), job)
            for start_query in (monitor_feed, track_heavy_hitters)
        ]
        for table in (*tables, score_clicks(feed.stream(), job, model_path)):
            table.batches_per_fold = 2
        for batch in (
            [(840, 0)],
            [(841, 0)],
            [(660, 1), (662, 1)],
            [(660, 1), (840, 0)],
        ):
            feed.send(*(make_click(*click_args) for click_args in batch), to=job)

    health_columns = ("arrival_hour", "row_count", "redelivered", "missing_offsets")
    assert row_multiset(spark.table(FEED_HEALTH_TABLE), *health_columns) == multiset_of(
        (minutes_after_noon(840), 3, 1, 0), (minutes_after_noon(660), 3, 1, 1)
    )
    products_df = spark.table(HEAVY_HITTERS_TABLE).filter("field = 'product'")
    assert row_multiset(
        products_df, "arrival_day", "estimated_lines", "day_lines"
    ) == multiset_of((minutes_after_noon(-720), 3, 3), (minutes_after_noon(720), 3, 3))
    predictions = row_multiset(spark.table(NEXT_PAGES), "msg_offset", "predicted_page")
    assert predictions == multiset_of(
        *((offset, "Page-2") for offset in (660, 662, 840, 841))
    )
