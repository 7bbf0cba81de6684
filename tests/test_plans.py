"""Tests for physical plan properties that affect performance at scale."""

import re

import pytest
from pyspark.sql import functions as F

from clicktide.catalog import discover_queries
from clicktide.functions.lines import parse_messages
from clicktide.operators.joins import join_lookup_salted
from clicktide.plans.batch_layer import count_hourly_actions, filter_recent_hours
from clicktide.sources import tables
from clicktide.storage.master import MasterDataset
from tests.support import NOON, activities

ROWS = 60_000


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def large(spark):
    """Return a session configured to plan queries as if all tables were large."""
    session = spark.newSession()
    settings = {
        "autoBroadcastJoinThreshold": -1,
        "shuffle.partitions": 16,
        "adaptive.coalescePartitions.enabled": False,
        "adaptive.advisoryPartitionSizeInBytes": "16k",
        "adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    }
    for key, value in settings.items():
        session.conf.set(f"spark.sql.{key}", value)
    return session


def make_skewed_records(spark, during_ms):
    """Generate skewed records in which one visitor accounts for half of the rows."""
    return spark.range(ROWS, numPartitions=16).select(
        F.col("id").alias("record_id"),
        F.pmod(F.xxhash64("id"), F.lit(during_ms)).alias("event_ms"),
        F.when(F.col("id") < ROWS / 2, "hot").otherwise(F.hex("id")).alias("visitor"),
    )


def largest_task_share(df):
    partition_ids = (
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pandas()
    )
    return partition_ids.value_counts(normalize=True).max()


def test_batch_layer_prunes_partitions_and_columns(spark, folder, plan_of):
    master = MasterDataset.from_rows(folder / "master", activities(spark, {}))
    plan = plan_of(count_hourly_actions(filter_recent_hours(master.read(), NOON)))
    assert re.search(r"PartitionFilters: .*timestamp_hour\S* >= ", plan)
    assert "ReadSchema: struct<action:string,product:string>" in plan
    assert "partial_count" in plan


def test_parse_messages_splits_each_line_only_once(spark, data_dir, plan_of):
    parsed_df = parse_messages(tables.weblog_messages(spark, data_dir("odd")))
    plan = plan_of(
        parsed_df.where("action = 'purchase' AND visitor != ''").select("product")
    )
    assert plan.count("split(") == 1
    assert "ReadSchema: struct<msg_value:string>" in plan


def test_top_products_applies_group_limit_before_shuffle(large, data_dir, plan_of):
    plan = plan_of(discover_queries()["top_products_hourly"](large, data_dir("odd")))
    assert "row_number(), 10, Partial" in plan


@pytest.mark.parametrize(
    "name",
    [
        "arrival_delay_profile",
        "brand_day_rollup",
        "burst_visitors",
        "master_topic_reconcile",
        "offset_range_replay",
        "published_views_sql",
        "purchase_attribution",
        "rolling_six_hour_views",
        "under_exposed_products",
    ],
)
def test_plan_has_no_cartesian_broadcast_single_partition_or_python_nodes(
    large, data_dir, plan_of, name
):
    plan = plan_of(discover_queries()[name](large, data_dir("odd")))
    assert not re.search("Cartesian|Broadcast|SinglePartition|Python", plan)


def test_salted_join_distributes_hot_key_without_aqe(large):
    large.conf.set("spark.sql.adaptive.enabled", False)
    records_df = make_skewed_records(large, during_ms=1)
    joined_df = join_lookup_salted(
        records_df, records_df.groupBy("visitor").count(), ["visitor"], ["record_id"]
    )
    assert largest_task_share(joined_df) < 0.2
    assert dict(joined_df.groupBy("count").agg(F.count("*")).collect()) == {
        1: 30_000,
        30_000: 30_000,
    }


def test_query_on_published_views_does_not_rescan_master(spark, data_dir):
    result_df = discover_queries()["published_views_sql"](
        spark.newSession(), data_dir("odd")
    )
    assert not any("master_activity" in file for file in result_df.inputFiles())
