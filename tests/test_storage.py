"""Tests for storage idempotency and crash recovery."""

import shutil
from concurrent.futures import ThreadPoolExecutor, wait
from pathlib import Path
from unittest.mock import Mock, patch

import pytest
from pyspark.sql import functions as F

from clicktide.functions.clock import now_ms
from clicktide.storage.batch_views import VersionedOutput
from clicktide.storage.folders import Folder, glob_integers_from
from clicktide.storage.lock import LEASE_TTL_MS, ConcurrentWriteError, sole_writer
from clicktide.storage.master import MasterDataset, saved_offsets
from clicktide.storage.partitioned import PartitionedTable
from clicktide.storage.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    scratch_scope,
    get_shared_root,
)
from clicktide.storage.stream_table import RETENTION_SETTING, StreamTable
from tests.support import (
    Crash,
    activities,
    row_multiset,
    multiset_of,
    crashing_at,
    list_data_files,
    make_df,
)

SCHEMA = "value bigint, key string"


@pytest.fixture
def rows(spark):
    return lambda *tuples: make_df(spark, SCHEMA, tuples)


@pytest.fixture
def table(folder):
    return PartitionedTable(folder / "table", SCHEMA, ["key"])


def add_up(rows):
    return rows.groupBy("key").agg(F.sum("value").alias("value")).select("value", "key")


def test_replace_overwrites_only_affected_partitions(table, rows):
    assert table.read().isEmpty()
    table.create(rows((1, "a"), (2, "b")))
    table.replace(rows((3, "b")))
    assert row_multiset(table.read()) == multiset_of((1, "a"), (3, "b"))


def test_append_missing_completes_partial_append_and_keeps_source_duplicates(
    table, rows
):
    table.append(rows((1, "a")))
    for _ in range(2):
        table.append_missing(rows((1, "a"), (1, "a"), (None, "b")), origin=["key"])
    assert row_multiset(table.read()) == multiset_of((1, "a"), (1, "a"), (None, "b"))


def test_append_does_not_commit_pending_files_from_failed_job(table, rows):
    table.create(rows((1, "a")))
    root = Path(table.folder.path)
    pending_dir = root / "_temporary" / "0" / "task_20250317_0001_m_000000"
    shutil.copytree(root / "key=a", pending_dir / "key=dead")
    table.append(rows((2, "b")))
    assert row_multiset(table.read()) == multiset_of((1, "a"), (2, "b"))


def test_rewrite_interrupted_between_partitions_loses_no_data(table, rows):
    table.create(rows((1, "a"), (2, "b"), (3, "c")))
    original_rows = row_multiset(table.read())
    with crashing_at(PartitionedTable, "_write"):
        table.rewrite(table.read().filter("key < 'c'"), table.scan())
    shutil.rmtree(Path(table.folder.path, "key=a"))
    assert row_multiset(table.read()) == original_rows

    table.append(rows((4, "a")))
    table.recover()
    assert row_multiset(table.scan()) == original_rows + multiset_of((4, "a"))


def test_rewrite_preserves_rows_appended_before_or_during_swap(table, rows):
    table.create(rows((1, "a")))
    source_df = table.scan()
    original_apply = table._apply
    table.append(rows((2, "a")))
    with ThreadPoolExecutor(1) as pool:

        def append_and_swap(*args):
            append_future = pool.submit(table.append, rows((3, "a")))
            assert wait([append_future], timeout=1).not_done
            original_apply(*args)

        with patch.object(table, "_apply", append_and_swap):
            table.rewrite(source_df, source_df)
    assert row_multiset(table.read()) == multiset_of((1, "a"), (2, "a"), (3, "a"))
    assert len(list_data_files(table.folder.path)) == 2


def test_writer_is_blocked_by_active_lease_but_not_expired_lease(folder):
    (folder / "_writers").fresh(f"dead_{now_ms() - LEASE_TTL_MS - 1}").make()
    with sole_writer(folder, patience_ms=0):
        (folder / "_writers").fresh(f"other_{now_ms()}").make()
    with pytest.raises(ConcurrentWriteError), sole_writer(folder, patience_ms=0):
        pass


@pytest.mark.parametrize("least", [1, 9, 10, 89, 190, 999])
def test_integer_glob_matches_values_at_or_above_minimum(folder, tmp_path, least):
    for number in (
        -least,
        0,
        least // 10,
        least - 1,
        least,
        least + 1,
        least + 10,
        least * 10,
    ):
        (tmp_path / f"{number}_only" / str(number)).mkdir(parents=True, exist_ok=True)
        assert (folder / f"{number}_only").has_match(glob_integers_from(least)) == (
            number >= least
        )


def test_master_round_trips_unusual_topics_nulls_and_empty_strings(spark, folder):
    input_df = activities(
        spark,
        {"topic": "007", "visitor": None},
        {"topic": "a b/ü=%", "visitor": "", "timestamp_hour": -3_600_000},
        {"topic": ""},
    )
    MasterDataset.from_rows(folder / "master", input_df)
    reopened = MasterDataset.existing(folder / "master")
    assert reopened.offset_type == "string"
    assert row_multiset(reopened.read(), *input_df.columns) == row_multiset(input_df)


def test_missing_master_is_empty_for_ingest_but_raises_for_readers(folder):
    assert MasterDataset(folder / "nothing").read().isEmpty()
    with pytest.raises(FileNotFoundError):
        MasterDataset.existing(folder / "nothing")


def test_saved_offsets_compare_as_numbers(spark):
    activity_df = activities(
        spark,
        *({"until_offset": offset} for offset in ("9", "10", "99.0", " 99")),
        {"kafka_partition": 1, "until_offset": "x"},
    )
    assert row_multiset(saved_offsets(activity_df)) == multiset_of(
        ("site", 0, 10), ("site", 1, None)
    )


def test_version_is_published_only_after_build_succeeds(folder):
    versions = VersionedOutput(folder)
    with versions.build() as first, pytest.raises(FileNotFoundError):
        versions.current()
    with pytest.raises(Crash), versions.build() as second:
        second.make()
        raise Crash
    assert versions.current().path == first.path
    with versions.build() as third:
        assert versions.current().path == first.path
    assert versions.current().path == third.path


def test_stream_table_applies_each_batch_once(spark, folder, rows):
    table = StreamTable(folder, SCHEMA, add_up).publish("totals")
    table.load(rows((100, "a")))
    table.write(rows((1, "a"), (1, "b")), 0)
    table.write(rows((1, "a"), (1, "b")), 0)
    table.write(rows(), 1)
    with crashing_at(Folder, "mark_complete"):
        table.write(rows((5, "b")), 2)
    assert row_multiset(table.read()) == multiset_of((101, "a"), (1, "b"))

    table.write(rows((5, "b")), 2)
    assert row_multiset(spark.table("totals")) == multiset_of((101, "a"), (6, "b"))
    assert row_multiset(table.read(before=2)) == multiset_of((101, "a"), (1, "b"))


def test_compaction_bounds_file_count_and_keeps_files_from_previous_run(
    spark, tmp_path, rows
):
    zero_retention_session = spark.newSession()
    zero_retention_session.conf.set(RETENTION_SETTING, 0)
    folder = Folder(zero_retention_session, tmp_path)
    StreamTable(folder, SCHEMA, add_up).write(rows((1, "a")), 0)
    previous_run_files = list_data_files(folder.path)
    table = StreamTable(folder, SCHEMA, add_up, batches_per_fold=2)
    for batch_id in range(1, 9):
        table.write(rows((1, "a")), batch_id)
    for reader in (table, StreamTable(folder, SCHEMA, add_up)):
        assert row_multiset(reader.read()) == multiset_of((9, "a"))
        assert len(reader.read().inputFiles()) <= 3
    assert previous_run_files <= list_data_files(folder.path)
    assert len(list_data_files(folder.path)) <= 4


def test_repeated_compaction_keeps_old_snapshots_readable_and_skips_idle_partitions(
    spark, folder
):
    def sum_by_hour(changes_df):
        return changes_df.groupBy("hour").agg(F.sum("value").alias("value"))

    def list_first_hour_files():
        return {file for file in list_data_files(folder.path) if "/hour=0/" in file}

    schema = "hour bigint, value bigint"
    table = StreamTable(folder, schema, sum_by_hour, split_by="hour")
    for batch_id in range(101):
        table.write(make_df(spark, schema, [(int(batch_id >= 10), 1)]), batch_id)
        if batch_id == 5:
            snapshot_df = table.read()
        if batch_id == 24:
            compacted_files = list_first_hour_files()
    assert row_multiset(snapshot_df) == multiset_of((0, 6))
    assert row_multiset(table.read()) == multiset_of((0, 10), (1, 91))
    assert compacted_files and list_first_hour_files() == compacted_files

    # Corrupt the hour=0 files to verify partition pruning: reading hour=1 must not open them.
    for file in compacted_files:
        Path(folder.path, file).write_bytes(b"not Parquet")
    assert row_multiset(table.read().filter("hour = 1")) == multiset_of((1, 91))


def test_key_lookup_reads_only_matching_buckets(folder, rows):
    table = StreamTable(folder, SCHEMA, add_up, bucket_by=["key"])
    table.load(rows((1, "stale")))
    table.load(rows(*((number, str(number)) for number in range(60))))
    result_df = table.read(keys=rows((0, "7")).select("key"))
    assert row_multiset(result_df) == multiset_of((7, "7"))
    assert len(result_df.inputFiles()) == 1 < len(table.read().inputFiles())
    assert StreamTable(folder, SCHEMA).read().count() == 60


def test_scratch_data_is_written_to_shared_folder_and_deleted_on_scope_exit(spark):
    with scratch_scope():
        file = Path(
            materialize(spark.range(3), "rows").inputFiles()[0].removeprefix("file://")
        )
        assert file.exists() and file.is_relative_to(
            spark.conf.get(SHARED_FOLDER_SETTING)
        )
    assert not file.exists()


def test_shared_folder_setting_is_required_on_cluster():
    cluster_session = Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_root(cluster_session)
