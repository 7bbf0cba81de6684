"""Tests for streaming jobs across micro-batches: output, state eviction and restart recovery."""

import pytest

from clicktide.functions.clock import DAY_MS
from clicktide.models.online_conversion import OnlineConversionModel
from clicktide.sources.tables import UPLOAD_SCHEMA
from clicktide.streaming.closed_hours import close_hours
from clicktide.streaming.first_arrivals import drop_retries, find_new_visitors
from clicktide.streaming.idle_timeout import track_lives
from clicktide.streaming.leaders import LEADERBOARD_TABLE, keep_leaderboard
from clicktide.streaming.log_folder import UPLOADED_ACTIVITY_TABLE, count_uploads
from clicktide.streaming.profiles import keep_profiles
from clicktide.streaming.sessions import build_sessions
from clicktide.streaming.spike_alerts import raise_spike_alerts, usual_levels
from clicktide.streaming.view_to_purchase import match_purchases
from tests.feed import StreamHarness, make_hit
from tests.odd_tables import TEXT, TIME
from tests.support import (
    NOON,
    SOAP,
    TEA,
    activities,
    row_multiset,
    multiset_of,
    minutes_after_noon,
)


def run_with_crash_and_restart(feed, start_query, first_batch, second_batch):
    """Process one batch, simulate a crash before its commit, then restart and process another."""
    for batch in (first_batch, second_batch):
        feed.lose_last_commits()
        feed.send(*batch)
        with feed.job() as job:
            output = start_query(feed.stream(), job)
            job.drain()
    return output


def test_key_state_resets_after_idle_timeout(feed):
    with feed.job(idle_batches=True) as job:
        lifetimes = track_lives(feed.stream(), job)
        feed.send(make_hit(), to=job)
        feed.send(
            make_hit(broker_ts=minutes_after_noon(120)),
            make_hit(broker_ts=minutes_after_noon(300)),
            to=job,
        )
    columns = ("first_ms", "last_ms", "page_view_count")
    assert row_multiset(lifetimes.table.read(), *columns) == multiset_of(
        (NOON, minutes_after_noon(120), 2)
    )
    assert row_multiset(lifetimes.still_open(), *columns) == multiset_of(
        (minutes_after_noon(300), minutes_after_noon(300), 1)
    )


def test_hourly_window_closes_on_broker_time_and_is_never_updated(feed):
    with feed.job() as job:
        hourly_output = close_hours(feed.stream(), job)
        feed.send(make_hit(), make_hit(NOON + 365 * DAY_MS, broker_ts=NOON), to=job)
        feed.send(
            make_hit(broker_ts=minutes_after_noon(180) - 1),
            make_hit(minutes_after_noon(200)),
            to=job,
        )
        feed.send(make_hit(broker_ts=minutes_after_noon(201)), to=job)
    assert row_multiset(hourly_output.counts.table.read()) == multiset_of(
        (TEA, NOON, 0, 0, 2)
    )
    assert row_multiset(hourly_output.counts.still_open()) == multiset_of(
        (TEA, minutes_after_noon(180), 0, 0, 1)
    )
    assert row_multiset(hourly_output.set_aside.read(), "reason") == multiset_of(
        ("early",), ("late",)
    )


def test_late_hit_merges_two_open_sessions(feed):
    with feed.job(idle_batches=True) as job:
        sessions = build_sessions(feed.stream(), job)
        feed.send(make_hit(), make_hit(minutes_after_noon(60)), to=job)
        feed.send(
            make_hit(minutes_after_noon(30), broker_ts=minutes_after_noon(150)),
            make_hit(minutes_after_noon(400)),
            to=job,
        )
    assert row_multiset(sessions.table.read(), "start_ms", "end_ms", "hits") == {
        (NOON, minutes_after_noon(60), 3): 1
    }
    assert row_multiset(sessions.still_open(), "start_ms") == multiset_of(
        (minutes_after_noon(400),)
    )


def test_purchase_matches_late_views_before_state_is_evicted(feed):
    purchase = make_hit(minutes_after_noon(60), "purchase", msg_offset=50)
    late_views = [
        make_hit(event_ms, broker_ts=minutes_after_noon(110))
        for event_ms in (NOON - 1, NOON, minutes_after_noon(60) + 1)
    ]
    with feed.job(idle_batches=True) as job:
        matches = match_purchases(feed.stream(), job)
        feed.send(purchase, purchase, make_hit(minutes_after_noon(60)), to=job)
        feed.send(*late_views, make_hit(minutes_after_noon(900), "purchase"), to=job)
    assert row_multiset(
        matches.table.read(), "prior_views", "first_view_ms"
    ) == multiset_of((2, NOON))
    assert feed.state_rows(matches.name) == 1


def test_closed_leaderboard_windows_are_evicted_from_state_but_stay_published(
    spark, feed
):
    with feed.job(idle_batches=True) as job:
        keep_leaderboard(feed.stream(), job, places=1)
        feed.send(make_hit(), make_hit(), make_hit(product=SOAP), to=job)
        feed.send(
            make_hit(product=SOAP),
            make_hit(product=SOAP),
            make_hit(minutes_after_noon(600)),
            to=job,
        )
    top_products = row_multiset(
        spark.table(LEADERBOARD_TABLE), "product", "page_view_count"
    )
    assert top_products == {(SOAP, 3): 4, (TEA, 1): 4}
    assert feed.state_rows(LEADERBOARD_TABLE) == 4


def test_retries_extend_deduplication_ttl_across_restart(feed):
    second_batch = [
        make_hit(broker_ts=broker_ms)
        for broker_ms in (minutes_after_noon(240), minutes_after_noon(360) + 1)
    ]
    deduplicated = run_with_crash_and_restart(
        feed,
        drop_retries,
        [make_hit(), make_hit(broker_ts=minutes_after_noon(120))],
        second_batch,
    )
    assert row_multiset(deduplicated.read(), "broker_ms") == multiset_of(
        (NOON,), (minutes_after_noon(360) + 1,)
    )


def test_expired_deduplication_state_is_evicted(feed):
    with feed.job(idle_batches=True) as job:
        drop_retries(feed.stream(), job)
        feed.send(*(make_hit(minutes_after_noon(n)) for n in (0, 1, 2, 900)), to=job)
    assert feed.state_rows("unique_messages") <= 2


def test_new_visitor_is_emitted_once_across_restart(spark, feed):
    new_visitors = run_with_crash_and_restart(
        feed,
        lambda messages_df, job: find_new_visitors(
            messages_df, job, activities(spark, {})
        ),
        [
            make_hit(),
            make_hit(minutes_after_noon(2), visitor="Visitor-2"),
            make_hit(minutes_after_noon(1), visitor="Visitor-2"),
        ],
        [
            make_hit(minutes_after_noon(3), visitor=f"Visitor-{number}")
            for number in (1, 2, 3)
        ],
    )
    assert row_multiset(new_visitors.read(), "visitor", "first_seen_ms") == multiset_of(
        ("Visitor-2", minutes_after_noon(1)), ("Visitor-3", minutes_after_noon(3))
    )


def test_replayed_batch_is_merged_into_profiles_once(spark, feed):
    profiles = run_with_crash_and_restart(
        feed,
        lambda messages_df, job: keep_profiles(messages_df, job, activities(spark, {})),
        [make_hit(), make_hit(minutes_after_noon(60), "purchase")],
        [make_hit(minutes_after_noon(-60), broker_ts=minutes_after_noon(61))],
    )
    assert row_multiset(profiles.read()) == multiset_of(
        ("Visitor-1", minutes_after_noon(-60), minutes_after_noon(60), 1, 0, 2)
    )


def test_spike_alert_is_emitted_once_in_triggering_batch(spark, feed):
    baseline_df = usual_levels(
        activities(spark, *[{"timestamp_hour": NOON - DAY_MS}] * 21), NOON
    )
    with feed.job() as job:
        alerts = raise_spike_alerts(feed.stream(), job, baseline_df)
        feed.send(*(make_hit(minutes_after_noon(n)) for n in range(1, 6)), to=job)
        assert alerts.read().isEmpty()
        for batch in (range(6, 9), range(9, 20)):
            feed.send(*(make_hit(minutes_after_noon(n)) for n in batch), to=job)
            assert row_multiset(alerts.read()) == multiset_of(
                (TEA, NOON, 1.5, minutes_after_noon(7))
            )


def test_counts_only_latest_upload_despite_out_of_order_arrival_and_restart(
    spark, feed
):
    def upload(modified_minute, product):
        body = make_hit(product=product)["msg_value"]
        columns = {"file_name": TEXT, "modified_ts": TIME, "body": TEXT}
        feed.add_file(
            [
                {
                    "file_name": "a.log",
                    "modified_ts": minutes_after_noon(modified_minute),
                    "body": body,
                }
            ],
            columns,
        )

    for uploads in ([(1, TEA), (3, SOAP)], [(2, TEA)]):
        feed.lose_last_commits()
        with feed.job() as job:
            count_uploads(
                spark.readStream.schema(UPLOAD_SCHEMA).parquet(str(feed.inbox)), job
            )
            for modified_minute, product in uploads:
                upload(modified_minute, product)
                job.drain()
    assert row_multiset(spark.table(UPLOADED_ACTIVITY_TABLE)) == multiset_of(
        (SOAP, NOON, 0, 0, 1)
    )


def test_online_model_trains_on_each_label_once_and_distinguishes_visitors(spark, feed):
    def make_cart_hits(event_ms):
        return [
            make_hit(event_ms, "add_to_cart", visitor)
            for visitor in ("Buyer", "Browser")
        ]

    first_day_hits = [
        *make_cart_hits(NOON),
        make_hit(NOON + DAY_MS, "purchase", "Buyer"),
    ]
    for batch in (
        first_day_hits,
        make_cart_hits(NOON + 2 * DAY_MS),
        make_cart_hits(NOON + 2 * DAY_MS + 1),
    ):
        feed.lose_last_commits()
        with feed.job() as job:
            online_model = OnlineConversionModel(feed.stream(), job, activities(spark))
            feed.send(*batch, to=job)

    results = online_model.results().orderBy("msg_offset").collect()
    assert [row.converted for row in results] == [True, False, None, None, None, None]
    assert [row.probability for row in results[:2]] == pytest.approx([0.5] * 2)
    assert (
        results[4].probability == results[2].probability > 0.5 > results[5].probability
    )
    shop_feature_df = online_model.model.read().filter("feature = 'shop'")
    assert row_multiset(shop_feature_df, "evidence", "precision") == multiset_of(
        (1.0, 2.0)
    )


def test_cart_arriving_long_after_purchase_is_scored_once_and_used_for_training(
    spark, feed
):
    late_cart = make_hit(
        NOON, "add_to_cart", broker_ts=minutes_after_noon(30 * 60), msg_offset=50
    )
    with feed.job() as job:
        online_model = OnlineConversionModel(feed.stream(), job, activities(spark))
        feed.send(
            make_hit(minutes_after_noon(5), "purchase"),
            make_hit(NOON + 3 * DAY_MS),
            to=job,
        )
        feed.send(late_cart, to=job)
        feed.send(late_cart, make_hit(NOON + 4 * DAY_MS), to=job)
    assert row_multiset(
        online_model.results(), "msg_offset", "converted"
    ) == multiset_of((50, True))
    assert row_multiset(
        online_model.model.read().filter("feature = 'shop'"), "evidence"
    ) == multiset_of((1.0,))


@pytest.mark.parametrize("chosen", [None, "5"])
def test_local_job_temporarily_reduces_shuffle_partitions_unless_configured(
    spark, tmp_path, chosen
):
    conf_key = "spark.sql.shuffle.partitions"
    session = spark.newSession()
    session.conf.unset(conf_key)
    if chosen:
        session.conf.set(conf_key, chosen)
    with StreamHarness(session, tmp_path).job():
        assert session.conf.get(conf_key) == (
            chosen or str(spark.sparkContext.defaultParallelism)
        )
    assert session.conf.get(conf_key, None) == chosen
