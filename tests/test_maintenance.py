"""Tests for the on-disk output and idempotency of maintenance jobs."""

from unittest.mock import patch

import pytest

from clicktide.functions.clock import DAY_MS, HOUR_MS
from clicktide.maintenance import schema_upgrade
from clicktide.maintenance.compaction import compact
from clicktide.maintenance.crawlers import (
    find_crawlers,
    purge_crawlers,
    prefilter_by_keys,
)
from clicktide.maintenance.repair import ReplayRepair, repair_working_copy
from clicktide.maintenance.retention import TieredStorage
from clicktide.plans.batch_layer import rebuild_views
from clicktide.storage.batch_views import BatchViews, VersionedOutput
from clicktide.storage.folders import Folder
from clicktide.storage.master import MasterDataset
from tests.feed import make_hit
from tests.support import (
    NOON,
    TEA,
    activities,
    row_multiset,
    multiset_of,
    crashing_at,
    list_data_files,
    minutes_after_noon,
)


def test_compaction_preserves_rows_and_skips_compacted_partitions(spark, folder):
    master = MasterDataset.from_rows(
        folder / "master", activities(spark, {"kafka_partition": 1})
    )
    compacted_files = list_data_files(master.folder.path)
    for visitor in (None, "", ""):
        master.append(activities(spark, {"visitor": visitor}))
    expected_rows = row_multiset(master.read())

    report = row_multiset(
        compact(master), "kafka_partition", "row_count", "files_before", "files_after"
    )
    assert report == multiset_of((0, 3, 3, 1), (1, 1, 1, 1))
    assert row_multiset(master.read()) == expected_rows
    assert compacted_files < list_data_files(master.folder.path)


def test_compaction_splits_large_partition_into_multiple_files(spark, folder):
    master = MasterDataset(folder / "master", "string")
    master.rows_per_file = 5
    master.append(activities(spark, *[{}] * 200))
    master.rows_per_file = 50
    ((row_count, files_before, files_after),) = row_multiset(
        compact(master), "row_count", "files_before", "files_after"
    )
    assert (row_count, files_before) == (200, 20)
    assert 2 <= files_after <= 4


def test_purge_removes_crawlers_from_dataset_and_views(spark, folder):
    crawler_hits = [
        {"visitor": "Crawler", "timestamp_hour": NOON + hour * HOUR_MS}
        for hour in range(24)
    ]
    activities_df = activities(spark, {}, *crawler_hits)
    versions = VersionedOutput(folder / "views")
    rebuild_views(activities_df, versions)
    report_df = purge_crawlers(activities_df, folder / "purged", versions)

    assert row_multiset(report_df, "dropped") == {(True,): 23, (False,): 1}
    assert row_multiset(BatchViews(versions.current()).read()) == multiset_of(
        (TEA, NOON, 0, 0, 1, 1)
    )
    purged_df = MasterDataset(folder / "purged").read()
    assert row_multiset(purged_df, "visitor") == multiset_of(("Visitor-1",))
    assert find_crawlers(purged_df).isEmpty()


def test_retention_archives_first_is_idempotent_and_merges_late_rows(spark, folder):
    activities_df = activities(spark, {}, {"timestamp_hour": NOON - 8 * DAY_MS})
    storage = TieredStorage(folder / "first")
    with crashing_at(MasterDataset, "conform"):
        storage.expire(activities_df, NOON)
    assert storage.archive.read().count() == 1

    storage.expire(activities_df, NOON)
    files_before_rerun = list_data_files(storage.folder.path)
    storage.expire(activities_df, NOON)
    assert list_data_files(storage.folder.path) == files_before_rerun
    assert row_multiset(storage.history(), "tier", "row_count") == multiset_of(
        ("archive", 1), ("raw", 1)
    )

    next_storage = TieredStorage(folder / "second")
    next_storage.expire(activities_df, NOON, earlier_archive=storage.archive.read())
    assert row_multiset(next_storage.archive.read(), "row_count") == multiset_of((2,))


def test_later_retention_run_expires_more_days_without_rewriting_other_partitions(
    spark, folder
):
    day_offsets = (-8, -3, 0)
    activities_df = activities(
        spark, *({"timestamp_hour": NOON + day * DAY_MS} for day in day_offsets)
    )
    storage = TieredStorage(folder)
    storage.expire(activities_df, NOON)
    latest_partition_files = {
        file
        for file in list_data_files(storage.master.folder.path)
        if str(NOON) in file
    }
    storage.master.append(activities_df.limit(1))

    with crashing_at(Folder, "mark_complete"):
        storage.expire(activities_df, NOON + 5 * DAY_MS)
    storage.expire(activities_df, NOON + 6 * DAY_MS)
    history = (
        storage.history().orderBy("timestamp_day").select("tier", "row_count").collect()
    )
    assert list(map(tuple, history)) == [("archive", 2), ("archive", 1), ("raw", 1)]
    assert list_data_files(storage.master.folder.path) == latest_partition_files


def test_incremental_working_copy_repair_rewrites_only_changed_partitions(
    spark, feed, folder
):
    activities_df = activities(
        spark, {"timestamp_hour": NOON - DAY_MS}, {"until_offset": "3"}
    )
    feed.send(make_hit(), make_hit())
    working_copy = folder / "copy"
    repair_working_copy(
        activities_df, spark.read.parquet(str(feed.inbox)), working_copy
    )
    unaffected_files = {
        file
        for file in list_data_files(working_copy.path)
        if str(NOON - DAY_MS) in file
    }

    feed.send(make_hit())
    report_df = repair_working_copy(
        activities_df, spark.read.parquet(str(feed.inbox)), working_copy
    )
    assert row_multiset(
        report_df, "removed_rows", "inserted_rows", "rows_after"
    ) == multiset_of((1, 2, 2))
    assert unaffected_files and unaffected_files < list_data_files(working_copy.path)


def test_repair_is_idempotent(spark, feed, folder):
    end_offsets = ["1", "2", "2", "4"]
    master = MasterDataset.from_rows(
        folder / "master",
        activities(spark, *({"until_offset": offset} for offset in end_offsets)),
    )
    feed.send(
        make_hit(), make_hit(), make_hit(minutes_after_noon(60)), make_hit(), make_hit()
    )
    messages_df = spark.read.parquet(str(feed.inbox))
    for _ in range(2):
        ReplayRepair(master.read(), messages_df).apply_in_place(master)
        assert row_multiset(
            master.read(), "timestamp_hour", "from_offset", "until_offset"
        ) == {
            (NOON, None, "1"): 1,
            (NOON, "1", "4"): 2,
            (minutes_after_noon(60), "1", "4"): 1,
        }


def test_migration_that_loses_rows_is_not_published(spark, folder):
    versions = VersionedOutput(folder)
    lossy_upgrade = patch.object(
        schema_upgrade, "upgraded_rows", lambda df: df.distinct()
    )
    with lossy_upgrade, pytest.raises(schema_upgrade.RowCountMismatch):
        schema_upgrade.upgrade_master(activities(spark, {}, {}), versions)
    with pytest.raises(FileNotFoundError):
        versions.current()


def test_purge_recomputes_only_affected_keys(spark):
    df = spark.range(3000).selectExpr(
        "nullif(string(id % 1000), '0') AS product", "0L AS timestamp_hour", "id"
    )
    affected_df = prefilter_by_keys(df, df.filter("id < 2"))
    assert row_multiset(affected_df, "product") == {(None,): 3, ("1",): 3}


def test_corrected_views_apply_updates_and_delete_dropped_keys(spark, folder):
    activities_df = activities(spark, {}, {"product": None}, {"product": "gone"})
    views = rebuild_views(activities_df, VersionedOutput(folder / "views"))
    corrected_views = BatchViews(folder / "copy")
    changes_df = views.read().filter(f"NOT product <=> '{TEA}'")
    changes_df = changes_df.drop("page_view_count", "unique_visitors").selectExpr(
        "*",
        "0L AS page_view_count",
        "0L AS unique_visitors",
        "product <=> 'gone' AS dropped",
    )
    views.write_corrected(corrected_views, changes_df)
    assert row_multiset(corrected_views.read()) == multiset_of(
        (TEA, NOON, 0, 0, 1, 1), (None, NOON, 0, 0, 0, 0)
    )
