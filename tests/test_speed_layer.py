"""Tests for the speed layer and the serving views that merge it with the batch layer."""

import time

import pytest
from pyspark.errors import StreamingQueryException

from clicktide.functions.clock import DAY_MS
from clicktide.plans.serving import (
    SERVED_ACTIVITY_VIEW,
    ServedActivity,
    store_counts_with_offsets,
)
from clicktide.storage.batch_views import VersionedOutput
from clicktide.streaming.idle_timeout import track_lives
from clicktide.streaming.replay import LateRowsError, replay
from tests.feed import make_hit
from tests.support import (
    NOON,
    SOAP,
    TEA,
    Crash,
    activities,
    row_multiset,
    multiset_of,
    minutes_after_noon,
)


def test_new_batch_version_supersedes_speed_view_without_double_counting(
    spark, feed, folder
):
    versions = VersionedOutput(folder / "views")
    feed.send(make_hit(), make_hit(), make_hit(product=SOAP))
    master_rows = [{"until_offset": "1"}, {"until_offset": "2"}]
    for num_batch_rows, expected_source in ((1, "both"), (2, "batch")):
        store_counts_with_offsets(
            activities(spark, *master_rows[:num_batch_rows]), versions
        )
        with feed.job() as job:
            ServedActivity(feed.source, job, versions)
            job.drain()
        served_rows = row_multiset(
            spark.table(SERVED_ACTIVITY_VIEW), "product", "page_view_count", "source"
        )
        assert served_rows == multiset_of((TEA, 2, expected_source), (SOAP, 1, "speed"))


def test_interrupted_handover_keeps_current_version_and_can_be_retried(
    spark, feed, folder
):
    def read_served_counts():
        return row_multiset(spark.table(SERVED_ACTIVITY_VIEW), "page_view_count")

    versions = VersionedOutput(folder / "views")
    store_counts_with_offsets(activities(spark), versions)
    old_version = versions.current()
    new_activity_df = activities(spark, *[{"until_offset": "2"}] * 2)
    with feed.job() as job:
        serving_layer = ServedActivity(feed.source, job, versions)
        with pytest.raises(Crash), serving_layer.handover(new_activity_df):
            feed.send(make_hit(), make_hit(), make_hit(), to=job)
            raise Crash
        assert (
            read_served_counts() == multiset_of((3,))
            and versions.current().path == old_version.path
        )

        with serving_layer.handover(new_activity_df):
            feed.send(make_hit())
        assert read_served_counts() == multiset_of((4,)) and len(job.queries) == 1
    assert (
        serving_layer.speed_view.read().groupBy().sum("page_view_count").first()[0] == 2
    )


def test_wait_logs_late_rows_and_propagates_query_failure(feed, caplog):
    def fail_batch(batch_df, batch_id):
        raise Crash("disk full")

    with feed.job() as job, pytest.raises(StreamingQueryException, match="disk full"):
        track_lives(feed.stream(), job)
        for arrival_minute in (600, 601, 0):
            feed.send(make_hit(minutes_after_noon(arrival_minute)), to=job)
        job.start("failing", feed.stream(), fail_batch)
        job.wait(poll_seconds=0.05)
    assert "key_lives, batch 2: 1 lagging rows" in caplog.text
    assert not any(query.isActive for query in job.queries.values())


def test_replay_delivers_all_rows_in_time_ordered_batches(spark, feed):
    def record_batches(messages_df, job):
        batches = []
        job.start(
            "batches",
            messages_df,
            lambda batch_df, _: batches.append(row_multiset(batch_df, "msg_offset")),
        )
        return batches

    feed.send(
        *(make_hit(minutes_after_noon(n), msg_offset=n) for n in reversed(range(12)))
    )
    batches = replay(spark.read.parquet(str(feed.inbox)), record_batches)
    assert len(batches) == 3
    assert [offset for batch in batches for (offset,) in sorted(batch)] == list(
        range(12)
    )

    batches = replay(
        spark.read.parquet(str(feed.inbox)), record_batches, batch_ms=5 * 60_000
    )
    assert [batch.total() for batch in batches] == [5, 5, 2]


def test_replay_raises_instead_of_dropping_pre_epoch_rows(spark, feed):
    feed.send(make_hit(broker_ts=-DAY_MS))
    with pytest.raises(LateRowsError):
        replay(spark.read.parquet(str(feed.inbox)), track_lives)


def test_hours_without_new_messages_are_served_without_a_shuffle(
    spark, feed, folder, capsys
):
    versions = VersionedOutput(folder / "views")
    store_counts_with_offsets(
        activities(spark, {}, {"timestamp_hour": NOON - DAY_MS}), versions
    )
    with feed.job() as job:
        serving_layer = ServedActivity(feed.source, job, versions)
        feed.send(make_hit(), make_hit(), to=job)
    served_df = serving_layer.speed_view.view(SERVED_ACTIVITY_VIEW)
    counts = row_multiset(served_df, "timestamp_hour", "page_view_count", "source")
    assert counts == multiset_of((NOON, 2, "both"), (NOON - DAY_MS, 1, "batch"))
    served_df.explain()
    assert "Union" in capsys.readouterr().out.partition("Exchange")[0]
