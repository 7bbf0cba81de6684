"""A merge-on-read streaming sink with idempotent upserts on plain Parquet.

Each micro-batch writes only its own rows to a separate folder, and readers merge rows by key.
Batches are periodically compacted into the table's partitions (hours or hash buckets of the key).
A compaction writes one segment ("fold") to each partition those batches affect, and readers open
only the partitions they request.
"""

import json
from collections import deque
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clicktide.frames import Transform, as_is, empty_frame, union_by_name
from clicktide.functions.clock import MINUTE_MS, now_ms
from clicktide.operators.joins import collect_bounded
from clicktide.session import default_settings, listing_settings
from clicktide.storage.folders import Folder, OwnFolder
from clicktide.storage.partitioned import write_partitioned

INITIAL_LOAD_BATCH_ID = -1
BATCHES_PER_COMPACTION = 24
BUCKETS_PER_CORE = 4
MAX_PARTS = 1_000_000
MANIFEST_FILE = "_parts.json"

# Append-only data does not benefit from compaction into segments larger than this.
SETTLED_BYTES = 256 * 1024 * 1024

# How long files replaced by a compaction are retained for readers that started before it.
RETENTION_SETTING = "spark.clicktide.keepReplacedMinutes"
DEFAULT_RETENTION_MINUTES = 60


class TableSnapshot(NamedTuple):
    """Each partition's segments as of batch `folded_through`, plus the uncompacted batches."""

    buckets: int
    folded_through: int
    parts: dict[str, list[str]]
    folded_rows: list[DataFrame]
    batches: dict[int, Folder]


class StreamTable:
    """A table written by a single streaming query.

    `merge` reduces rows from different batches to one row per key, and must give the same result
    when applied incrementally. Without it the table is append-only. The table is partitioned by
    the bigint column `split_by`, or else by hash buckets of the `bucket_by` columns. Either way,
    rows that `merge` combines must be in the same partition. If `last_parts` is set, compaction
    retains only that many partitions, those with the highest values.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType | str,
        merge: Transform = as_is,
        split_by: str | None = None,
        bucket_by: Sequence[str] = (),
        last_parts: int | None = None,
        batches_per_fold: int = BATCHES_PER_COMPACTION,
    ):
        self.folder = folder
        self.spark = folder.spark
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.merge = merge
        self.split_by = split_by
        self.bucket_by = bucket_by
        self.last_parts = last_parts
        self.batches_per_fold = batches_per_fold
        self._batches = folder / "batches"
        self._folds = folder / "folds"
        self._views: dict[str, Transform] = {}
        # The writer keeps its snapshot in memory; other instances reload it on every access.
        self._written: TableSnapshot | None = None
        self._own: dict[str, OwnFolder] = {}
        self._replaced: deque[tuple[int, Callable[[], None]]] = deque()

    def publish(self, name: str, transform: Transform = as_is) -> "StreamTable":
        """Register `transform(table)` as the temp view `name`, refreshed after every batch."""
        self._views[name] = transform
        self.view(name).createOrReplaceTempView(name)
        return self

    def view(self, name: str) -> DataFrame:
        """Return the current contents of a published view."""
        return self._views[name](self.read())

    def read(
        self, before: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the table, optionally as it was `before` the current batch or filtered to `keys`."""
        snapshot = self._contents()
        compacted_scans = snapshot.folded_rows
        if keys is not None and compacted_scans:
            matching_partitions = snapshot.parts.keys() & self._parts_of(keys, snapshot)
            compacted_scans = self._scan_parts(
                {
                    partition: snapshot.parts[partition]
                    for partition in matching_partitions
                }
            )
        batches = [
            folder
            for batch_id, folder in snapshot.batches.items()
            if before is None or batch_id < before
        ]
        scans = compacted_scans + self._scan(batches)
        df = union_by_name(*scans) if scans else empty_frame(self.spark, self.schema)
        return self.merge(
            df if keys is None else df.join(keys, keys.columns, "left_semi")
        )

    def written_by(self, batch_id: int) -> DataFrame:
        """Read back the rows written by the current batch to avoid recomputing them."""
        return union_by_name(*self._scan([self._contents().batches[batch_id]]))

    def holds(self, batch_id: int = INITIAL_LOAD_BATCH_ID) -> bool:
        """Return whether the table has committed through `batch_id` (default: the initial load)."""
        snapshot = self._contents()
        return max(snapshot.batches, default=snapshot.folded_through) >= batch_id

    def load(self, df: DataFrame) -> None:
        """Write the initial load that precedes the first batch, replacing any previous one."""
        self._written = self._write_fold(
            df, INITIAL_LOAD_BATCH_ID, self._contents()._replace(parts={})
        )
        self._renew_views()

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Upsert or append a batch's rows. Replaying a batch leaves the table unchanged."""
        self._written = self._contents()
        if self.holds(batch_id):
            # Stateful operators commit their state only when their output is consumed.
            df.write.format("noop").mode("append").save()
        else:
            if len(self._written.batches) >= self.batches_per_fold:
                self._fold(self._written)
            folder = self._fresh(self._batches, f"batch_{batch_id}")
            df.write.parquet(folder.path)
            folder.mark_complete()
            batches = self._written.batches | {batch_id: folder}
            self._written = self._written._replace(batches=batches)
        self._renew_views()

    def _renew_views(self) -> None:
        if self._views:
            df = self.read()
            for name, transform in self._views.items():
                transform(df).createOrReplaceTempView(name)

    def _contents(self) -> TableSnapshot:
        if self._written:
            return self._written
        num_buckets = BUCKETS_PER_CORE * self.spark.sparkContext.defaultParallelism
        compacted_through, partitions = INITIAL_LOAD_BATCH_ID - 1, {}
        if latest_compaction := next(
            filter(Folder.is_complete, reversed(self._folds.children())), None
        ):
            num_buckets, compacted_through, partitions = json.loads(
                (latest_compaction / MANIFEST_FILE).read_bytes()
            )
        all_batches = (
            (int(folder.name.split("_")[1]), folder)
            for folder in self._batches.children()
        )
        batches = {
            batch_id: folder
            for batch_id, folder in all_batches
            if batch_id > compacted_through and folder.is_complete()
        }
        return TableSnapshot(
            num_buckets,
            compacted_through,
            partitions,
            self._scan_parts(partitions),
            batches,
        )

    def _scan(self, folders: Sequence[Folder], **options: str) -> list[DataFrame]:
        """Return a list with a single scan of `folders`, or an empty list if there are none."""
        if not folders:
            return []
        reader = self.spark.read.schema(self.schema).options(**options)
        return [reader.parquet(*(folder.path for folder in folders))]

    def _scan_parts(self, partitions: dict[str, list[str]]) -> list[DataFrame]:
        folders = [
            self._folds / segment / partition
            for partition, segments in partitions.items()
            for segment in segments
        ]
        with default_settings(
            self.spark, listing_settings(self.spark) if folders else {}
        ):
            scans = self._scan(folders, basePath=self._folds.path)
        return [scan.select(*self.schema.names) for scan in scans]

    def _part(self, snapshot: TableSnapshot) -> tuple[str, Column]:
        if self.split_by:
            return self.split_by, F.col(self.split_by)
        return "bucket", F.pmod(
            F.xxhash64(*self.bucket_by or [F.lit(0)]), F.lit(snapshot.buckets)
        )

    def _parts_of(self, df: DataFrame, snapshot: TableSnapshot) -> list[str]:
        column, partition_expr = self._part(snapshot)
        partition_rows = collect_bounded(
            df.select(partition_expr).distinct(), MAX_PARTS, "parts"
        )
        return [f"{column}={row[0]}" for row in partition_rows]

    def _fold(self, snapshot: TableSnapshot) -> None:
        """Compact pending batches together with the smaller segments of the affected partitions."""
        df = union_by_name(*self._scan(list(snapshot.batches.values())))
        affected_partitions = snapshot.parts.keys() & self._parts_of(df, snapshot)
        merged_segments = {
            partition: self._outgrown(partition, snapshot.parts[partition])
            for partition in affected_partitions
        }
        retained_segments = {
            partition: [
                segment
                for segment in segments
                if segment not in merged_segments.get(partition, ())
            ]
            for partition, segments in snapshot.parts.items()
        }
        df = self.merge(union_by_name(df, *self._scan_parts(merged_segments)))
        compacted_through = max(snapshot.batches)
        self._written = self._write_fold(
            df, compacted_through, snapshot._replace(parts=retained_segments)
        )
        self._retire(merged_segments)

    def _outgrown(self, partition: str, segments: list[str]) -> list[str]:
        """Select segments to compact, starting at the first no larger than later ones combined."""
        sizes = [(self._folds / segment / partition).size() for segment in segments]
        for index, size in enumerate(sizes):
            at_target_size = self.merge is as_is and max(sizes[index:]) >= SETTLED_BYTES
            if size <= sum(sizes[index + 1 :]) and not at_target_size:
                return segments[index:]
        return []

    def _write_fold(
        self, df: DataFrame, compacted_through: int, base_snapshot: TableSnapshot
    ) -> TableSnapshot:
        column, partition_expr = self._part(base_snapshot)
        folder = self._fresh(
            self._folds, f"fold={compacted_through - INITIAL_LOAD_BATCH_ID:012d}"
        )
        write_partitioned(
            df.withColumn(column, partition_expr).hint("rebalance", column),
            folder,
            [column],
        )
        partitions = {
            partition: segments
            for partition, segments in base_snapshot.parts.items()
            if segments
        }
        for entry in folder.entries():
            partitions[entry.name] = [*partitions.get(entry.name, ()), folder.name]
        if self.last_parts:
            sorted_partitions = sorted(
                partitions, key=lambda name: int(name.partition("=")[2])
            )
            partitions = {
                name: partitions[name] for name in sorted_partitions[-self.last_parts :]
            }
        (folder / MANIFEST_FILE).write_bytes(
            json.dumps([base_snapshot.buckets, compacted_through, partitions]).encode()
        )
        folder.mark_complete()
        return TableSnapshot(
            base_snapshot.buckets,
            compacted_through,
            partitions,
            self._scan_parts(partitions),
            {},
        )

    def _fresh(self, parent: Folder, label: str) -> OwnFolder:
        folder = parent.fresh(label)
        self._own[folder.name] = folder
        return folder

    def _retire(self, merged_segments: dict[str, list[str]]) -> None:
        """Queue replaced files written by this run for deletion and delete those past retention."""
        latest_compaction = next(reversed(self._own))
        in_use = {
            latest_compaction,
            *(
                segment
                for segments in self._written.parts.values()
                for segment in segments
            ),
        }
        for name in self._own.keys() - in_use:
            self._replaced.append((now_ms(), self._own.pop(name).discard))
        for partition, segments in merged_segments.items():
            for segment in self._own.keys() & segments:
                self._replaced.append(
                    (now_ms(), partial(self._own[segment].discard_entry, partition))
                )

        retention_ms = (
            float(
                self.spark.conf.get(RETENTION_SETTING, str(DEFAULT_RETENTION_MINUTES))
            )
            * MINUTE_MS
        )
        while self._replaced and self._replaced[0][0] + retention_ms <= now_ms():
            _, delete = self._replaced.popleft()
            delete()
