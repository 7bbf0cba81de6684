"""Test how persisted batch views handle reruns, rebuilds and late-arriving data."""

from unittest.mock import patch

from clicktide.functions.clock import DAY_MS, HOUR_MS, now_ms
from clicktide.plans.batch_layer import hourly_views, rebuild_views, run_batch_layer
from clicktide.plans.refresh import ScheduledView, recompute_touched_hours
from clicktide.storage.batch_views import BatchViews, VersionedOutput
from clicktide.storage.folders import Folder
from clicktide.storage.master import MasterDataset
from tests.feed import make_hit
from tests.support import (
    NOON,
    SOAP,
    TEA,
    activities,
    row_multiset,
    multiset_of,
    crashing_at,
    list_data_files,
    make_df,
)

MORNING = NOON - 6 * HOUR_MS


def test_later_run_overwrites_lookback_partitions_and_preserves_older_ones(
    spark, folder
):
    hours = (MORNING - HOUR_MS, MORNING, NOON, NOON + DAY_MS)
    activity_df = activities(spark, *({"timestamp_hour": hour} for hour in hours))
    master = MasterDataset.from_rows(folder / "master", activity_df)
    output_path = (folder / "views").path
    run_batch_layer(spark, master.folder.path, output_path, NOON)

    master.append(activity_df)
    views = run_batch_layer(spark, master.folder.path, output_path, NOON + 1)
    assert row_multiset(
        views.read(), "timestamp_hour", "page_view_count", "unique_visitors"
    ) == multiset_of((MORNING, 1, 1), (NOON, 2, 1), (NOON + DAY_MS, 2, 1))
    assert {file.rpartition("/")[0] for file in list_data_files(output_path)} == {
        f"{view}_by_product/timestamp_hour={hour}"
        for view in ("activity", "visitors")
        for hour in hours[1:]
    }


def test_file_discovery_is_limited_to_lookback_window(spark, folder):
    activity_df = activities(
        spark, *({"timestamp_hour": NOON - n * HOUR_MS} for n in range(200))
    )
    master = MasterDataset.from_rows(folder / "master", activity_df)
    output_folder = folder / "views"
    replace_hours = BatchViews.replace_hours
    input_file_counts = []

    def replace_hours_spy(views, hourly_df):
        if views.folder.path == output_folder.path:
            input_file_counts.append(len(hourly_df.inputFiles()))
        replace_hours(views, hourly_df)

    with patch.object(BatchViews, "replace_hours", replace_hours_spy):
        for as_of_ms in (NOON, NOON + DAY_MS):
            run_batch_layer(spark, master.folder.path, output_folder.path, as_of_ms)
    assert input_file_counts == [7, 0]


def test_lookback_ends_now_by_default_and_supports_unpartitioned_master(spark, folder):
    current_hour = now_ms() // HOUR_MS * HOUR_MS
    activity_df = activities(
        spark,
        {"timestamp_hour": current_hour},
        {"timestamp_hour": current_hour - DAY_MS},
    )
    activity_df.write.parquet((folder / "flat").path)
    views = run_batch_layer(spark, (folder / "flat").path, (folder / "views").path)
    assert row_multiset(views.read(), "timestamp_hour") == multiset_of((current_hour,))


def test_interrupted_rebuild_keeps_previous_version_current(spark, folder):
    versions = VersionedOutput(folder)
    new_df = activities(spark, {"product": SOAP})
    old_views = rebuild_views(activities(spark, {}), versions)
    with crashing_at(Folder, "mark_complete"):
        rebuild_views(new_df, versions)
    assert versions.current().path == old_views.folder.path

    assert row_multiset(
        rebuild_views(new_df, versions).read(), "product"
    ) == multiset_of((SOAP,))
    assert row_multiset(old_views.read(), "product") == multiset_of((TEA,))


def test_scheduled_refresh_is_idempotent(spark, folder):
    schema = "product string, timestamp_hour bigint, action string, broker_ms bigint"
    activity_df = make_df(
        spark, schema, [(TEA, MORNING, "purchase", ms) for ms in (NOON - 1, NOON)]
    )
    view = ScheduledView(folder / "view")
    for run_ms in (NOON, NOON, NOON + HOUR_MS):
        view.refresh(activity_df, run_ms)
        assert row_multiset(view.read()) == multiset_of((TEA, MORNING, 1, 0, 0, NOON))


def test_recompute_overwrites_only_affected_hours_and_is_idempotent(
    spark, feed, folder
):
    master_df = activities(spark, {}, {"product": SOAP}, {"timestamp_hour": MORNING})
    views = BatchViews(folder / "views")
    views.replace_hours(hourly_views(master_df))
    morning_files = {
        file for file in list_data_files(views.folder.path) if str(MORNING) in file
    }
    feed.send(make_hit(MORNING), make_hit(visitor="Visitor-2"))
    messages_df = spark.read.parquet(str(feed.inbox))

    for change_type in ("update", "same"):
        report_df = recompute_touched_hours(views, master_df, messages_df)
        assert row_multiset(report_df) == multiset_of(
            (TEA, NOON, 0, 0, 2, 2, change_type)
        )
    assert row_multiset(
        views.read(), "product", "timestamp_hour", "unique_visitors"
    ) == multiset_of((TEA, NOON, 2), (SOAP, NOON, 1), (TEA, MORNING, 1))
    assert morning_files < list_data_files(views.folder.path)
