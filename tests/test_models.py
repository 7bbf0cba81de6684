"""Model tests: exact results on edge-case tables and accuracy on held-out sample data."""

from collections import Counter
from itertools import groupby, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from clicktide.functions.clock import DAY_MS, HOUR_MS, utc_ms
from clicktide.models.cart_conversion import build_cart_examples
from clicktide.models.recommendations import count_cooccurrences
from clicktide.sources import tables
from tests.support import row_multiset

START, CUT, LAST_DAY = (utc_ms(f"2025-03-{day:02d}") for day in (3, 14, 16))
HISTORY_SQL = f"(FROM master_activity WHERE timestamp_hour < {CUT} AND visitor <> '' AND product <> '')"
CLICK_PREDICATE = "referrer = 'Internal' AND prev_page <> '' AND page <> ''"


def assert_predicts(database, label_col, min_auc):
    """Assert that `probability` reaches `min_auc` and its mean is close to the positive rate."""
    ((auc, bias),) = database.rows(f"""
        SELECT (avg(place) FILTER ({label_col}) - (count_if({label_col}) + 1) / 2)
                   / count_if(NOT {label_col}),
               avg(probability - {label_col}::INT)
        FROM (
            SELECT *, (rank() OVER w + count(*) OVER w) / 2 AS place
            FROM result WHERE {label_col} IS NOT NULL WINDOW w AS (ORDER BY probability)
        )
    """)
    assert auc >= min_auc
    assert abs(bias) <= 0.08


def assert_all(database, condition):
    assert database.value(f"SELECT bool_and(coalesce({condition}, false)) FROM result")


@pytest.mark.query("cart_conversion_model", "odd")
def test_cart_model_labels_and_scores_every_holdout_cart(database):
    database.assert_result_is(f"""
        SELECT record_id, EXISTS (
            FROM weblog_records p
            WHERE p.action = 'purchase' AND p.visitor = c.visitor AND p.product = c.product
              AND (p.event_ms, p.record_id) > (c.event_ms, c.record_id)
              AND p.event_ms::HUGEINT - c.event_ms <= {DAY_MS}
        ) AS converted
        FROM weblog_records c
        WHERE action = 'add_to_cart' AND visitor <> '' AND product <> ''
          AND event_ms >= {utc_ms("2025-02-25")}
    """)
    assert_all(database, "probability BETWEEN 0 AND 1")


@pytest.mark.query("cart_conversion_model", "sf0.1")
def test_cart_model_predicts_holdout_conversions(database):
    assert_predicts(database, "converted", min_auc=0.58)


def test_cart_features_do_not_leak_future_data(spark, data_dir):
    records_df = tables.weblog_records(spark, data_dir("odd"))
    before_cutoff = F.col("event_ms") < utc_ms("2025-02-22")
    full_data_features, past_only_features = (
        dict(
            build_cart_examples(df)
            .filter(before_cutoff)
            .select("record_id", "features")
            .collect()
        )
        for df in (records_df, records_df.filter(before_cutoff))
    )
    assert full_data_features and full_data_features == past_only_features


@pytest.mark.query("online_conversion_model", "odd")
def test_online_model_scores_each_cart_once_and_labels_by_event_time(database):
    database.assert_result_is(f"""
        SELECT DISTINCT topic, kafka_partition, msg_offset, visitor, product,
            CASE WHEN ms <= (SELECT epoch_ms(max(broker_ts)) - {DAY_MS} FROM weblog_messages)
            THEN EXISTS (
                FROM new_lines p
                WHERE p.action = 'purchase' AND p.visitor = c.visitor AND p.product = c.product
                  AND p.ms::HUGEINT - c.ms BETWEEN 0 AND {DAY_MS}
            ) END AS converted
        FROM new_lines c WHERE action = 'add_to_cart' AND visitor <> ''
    """)
    assert_all(database, "probability BETWEEN 0 AND 1")


@pytest.mark.query("online_conversion_model", "sf0.1")
def test_online_model_predicts_conversions_before_training_on_them(database):
    assert_predicts(database, "converted", min_auc=0.58)


@pytest.mark.query("online_conversion_model", "sf0.1")
def test_online_score_for_same_visitor_and_product_changes_after_training(database):
    score_changed = database.rows("""
        SELECT count(DISTINCT probability) > 1 FROM result
        GROUP BY visitor, product HAVING max(batch_id) - min(batch_id) > 6
    """)
    assert score_changed and set(score_changed) == {(True,)}


@pytest.mark.parametrize("products", [30, 10_001])
def test_cooccurrences_count_only_nearby_products_for_any_history_length(
    spark, products
):
    history_df = spark.range(products).selectExpr(
        "'V' AS visitor", "id AS first_hour", "id AS rank"
    )
    distances_df = count_cooccurrences(history_df).select(
        F.abs(F.col("rank") - F.col("other")), "count"
    )
    assert row_multiset(distances_df) == {
        (distance, 1): 2 * (products - distance) for distance in (1, 2, 3)
    }


@pytest.mark.query("product_recommendations", "odd")
def test_recommends_up_to_ten_unseen_products_ordered_by_score(database):
    database.assert_result_is(f"""
        SELECT visitor, unnest(range(1, 1 + least(10, catalogue - met))) AS place
        FROM (SELECT visitor, count(DISTINCT product) AS met FROM {HISTORY_SQL} GROUP BY visitor),
             (SELECT count(DISTINCT product) AS catalogue FROM {HISTORY_SQL})
    """)
    assert not database.rows(
        f"FROM result SEMI JOIN {HISTORY_SQL} h USING (visitor, product)"
    )
    assert not database.rows(f"FROM result ANTI JOIN {HISTORY_SQL} h USING (product)")
    assert not database.rows("""
        FROM result QUALIFY count(*) OVER (PARTITION BY visitor, product) > 1
            OR score > lag(score) OVER (PARTITION BY visitor ORDER BY place)
    """)
    assert_all(database, "isfinite(score)")


@pytest.mark.query("product_recommendations", "sf0.01")
def test_recommendations_beat_popularity_baseline(database):
    baseline_sql = f"""(
        SELECT visitor, product
        FROM (SELECT DISTINCT visitor FROM {HISTORY_SQL})
        CROSS JOIN (SELECT product, count(DISTINCT visitor) AS fans FROM {HISTORY_SQL} GROUP BY ALL)
        ANTI JOIN {HISTORY_SQL} h USING (visitor, product)
        QUALIFY row_number() OVER (PARTITION BY visitor ORDER BY fans DESC, product) <= 10
    )"""
    holdout_sql = f"(FROM master_activity WHERE timestamp_hour >= {CUT})"
    model_hits, baseline_hits = (
        database.value(
            f"SELECT count(*) FROM {relation} SEMI JOIN {holdout_sql} l USING (visitor, product)"
        )
        for relation in ("result", baseline_sql)
    )
    assert model_hits > baseline_hits


@pytest.mark.query("product_demand_forecast", "odd")
def test_forecast_covers_every_product_and_hour(database):
    database.assert_result_is(f"""
        WITH views AS (FROM master_activity WHERE action = 'page_view' AND product IS NOT NULL)
        SELECT product, timestamp_hour, count(action) AS page_view_count
        FROM (
            SELECT DISTINCT product FROM views
            WHERE timestamp_hour >= {START} AND timestamp_hour < {LAST_DAY}
        )
        CROSS JOIN range({LAST_DAY}, {LAST_DAY + DAY_MS}, {HOUR_MS}) hours(timestamp_hour)
        LEFT JOIN views USING (product, timestamp_hour)
        GROUP BY ALL
    """)
    assert_all(database, "isfinite(forecast) AND forecast >= 0")


@pytest.mark.query("product_demand_forecast", "sf0.1")
def test_forecast_beats_product_mean_baseline(database):
    ((model_error, baseline_error),) = database.rows(f"""
        SELECT sum((forecast - page_view_count) ** 2), sum((mean - page_view_count) ** 2)
        FROM result JOIN (
            SELECT product, count(*) / {(LAST_DAY - START) // HOUR_MS} AS mean FROM master_activity
            WHERE action = 'page_view' AND timestamp_hour >= {START} AND timestamp_hour < {LAST_DAY}
            GROUP BY product
        ) USING (product)
    """)
    assert model_error < baseline_error


def product_counts_sql(comparison_op):
    return f"""
        SELECT product, count(*) AS hits, count(*) FILTER (action = 'purchase') AS purchase_count
        FROM master_activity
        WHERE action IN ('page_view', 'add_to_cart', 'purchase') AND product IS NOT NULL
          AND timestamp_hour {comparison_op} {CUT}
        GROUP BY product
    """


@pytest.mark.query("smoothed_conversion_rates", "odd")
def test_every_product_has_rate_strictly_between_zero_and_one(database):
    database.assert_result_is(product_counts_sql("<"))
    assert_all(database, "rate > 0 AND rate < 1")


@pytest.mark.query("smoothed_conversion_rates", "sf0.1")
def test_smoothed_rates_beat_raw_and_overall_rates(database):
    smoothed_error, raw_error, overall_error = (
        database.value(f"""
            SELECT sum(t.hits * ({rate_expr} - t.purchase_count / t.hits) ** 2)
            FROM result r JOIN ({product_counts_sql(">=")}) t USING (product)
        """)
        for rate_expr in (
            "rate",
            "r.purchase_count / r.hits",
            "(SELECT sum(purchase_count) / sum(hits) FROM result)",
        )
    )
    assert smoothed_error < min(raw_error, overall_error)


@pytest.mark.query("stream_next_page_scoring", "odd")
def test_predicts_most_frequent_next_page_for_each_new_click(database):
    clicks = database.rows(
        f"SELECT prev_page, page FROM master_activity WHERE {CLICK_PREDICATE}"
    )
    database.assert_result_is(f"""
        SELECT DISTINCT topic, kafka_partition, msg_offset, prev_page, page
        FROM new_lines WHERE {CLICK_PREDICATE}
    """)
    for prev_page, predicted_page in database.rows(
        "SELECT prev_page, predicted_page FROM result"
    ):
        next_page_counts = Counter(
            sorted(page for source, page in clicks if source == prev_page)
        )
        assert predicted_page == max(next_page_counts, key=next_page_counts.get)


@pytest.mark.query("referrer_removal_effect", "odd")
def test_removal_effects_match_iterative_markov_chain_solution(database):
    channels = {channel for (channel,) in database.rows("FROM referrer_list")} - {
        "Internal"
    }
    journeys = []
    for referrers, actions in database.rows("""
        SELECT list(referrer ORDER BY step), list(action ORDER BY step)
        FROM session_records GROUP BY visitor
    """):
        converted = "purchase" in actions
        touchpoints = (
            referrers[: actions.index("purchase") + 1] if converted else referrers
        )
        states = [
            channel
            for channel, _ in groupby(filter(channels.__contains__, touchpoints))
        ]
        journeys.append(["start", *states, "bought" if converted else "lost"])
    transition_counts = Counter(
        transition for journey in journeys for transition in pairwise(journey)
    )
    outgoing_counts = Counter(source for source, _ in transition_counts.elements())

    def conversion_probability(removed_channel=None):
        probs = Counter()
        for _ in range(2000):
            prev_probs, probs = probs, Counter(bought=1)
            for (source, target), count in transition_counts.items():
                probs[source] += (
                    (source != removed_channel)
                    * prev_probs[target]
                    * count
                    / outgoing_counts[source]
                )
        return probs["start"]

    rows = database.rows("FROM result")
    assert {row[0] for row in rows} == channels & set(outgoing_counts)
    for channel, *values in rows:
        journey_count = sum(channel in journey for journey in journeys)
        expected = [
            journey_count,
            conversion_probability(),
            conversion_probability(channel),
            1 - conversion_probability(channel) / conversion_probability(),
        ]
        assert values == pytest.approx(expected)
