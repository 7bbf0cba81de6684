"""Management of a streaming application's queries, checkpoints and output tables."""

import logging
import math
import time
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager, nullcontext, suppress
from itertools import cycle
from threading import Thread

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress
from pyspark.sql.types import StructType

from clicktide.frames import Transform, as_is, empty_frame, union_by_name
from clicktide.functions.clock import MINUTE_MS, SECOND_MS, format_duration
from clicktide.schemas import MESSAGE_SCHEMA
from clicktide.session import default_settings, local_shuffle_settings
from clicktide.storage.folders import Folder, unique_name
from clicktide.storage.scratch import cached
from clicktide.storage.stream_table import StreamTable
from clicktide.streaming.lagging import LateMessageSink, Sink

log = logging.getLogger(__name__)

BATCH_INTERVAL_MS = 4 * SECOND_MS
ARRIVAL_TOLERANCE_MS = 10 * MINUTE_MS

STATE_SETTINGS = {
    # Store state on executor disks instead of the heap, and checkpoint only each batch's changes.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would cost a lookup for every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Keep sketch aggregation hash-based; by default Spark falls back to sorting after 128 keys.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "32768",
    # Merge a hot key's hits into sessions before the shuffle.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}
# The local file system already provides atomic renames and checksums, so skip Spark's own.
LOCAL_CHECKPOINT_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
}


@contextmanager
def computed_once(batch: DataFrame) -> Iterator[None]:
    """Materialize a stateful query's batch and cache it for the duration of the context.

    Evaluating a batch updates the state store, so it must be evaluated in full and exactly once.
    """
    with cached(batch):
        batch.write.format("noop").mode("append").save()
        yield


def _is_caught_up(batch: StreamingQueryProgress | None) -> bool:
    """Return whether a batch reached the broker's latest offsets, as a busy topic is never idle."""
    sources = batch.sources if batch else []
    return {source.metrics.get("maxOffsetsBehindLatest") for source in sources} == {"0"}


def find_latest_table(output: Folder, name: str) -> Folder:
    """Return the named table's folder in `output` for the latest checkpoint generation."""
    matches = [
        folder for folder in output.children() if folder.name.rpartition("-")[0] == name
    ]
    if not matches:
        raise FileNotFoundError(f"no table {name} in {output.path}")
    return matches[-1]


class StreamJob:
    """Starts and stops streaming queries, resuming from `checkpoint` if it exists.

    `slack_ms` is the allowed lag between partitions, in broker time. Jobs that evict state by
    broker time delay eviction by this amount and record any later messages in `lagging`. Use the
    job as a context manager to ensure that its queries are stopped.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        checkpoint: str,
        interval_ms: int = BATCH_INTERVAL_MS,
        slack_ms: int = ARRIVAL_TOLERANCE_MS,
        settings: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.output = Folder(spark, output)
        self.checkpoint = Folder(spark, checkpoint)
        self.interval_ms = interval_ms
        self.slack_ms = slack_ms
        self.queries: dict[str, StreamingQuery] = {}
        self.lagging: dict[str, LateMessageSink] = {}
        self.generation = self._generation()
        self._settings = {**STATE_SETTINGS, **(settings or {})}
        if self.checkpoint.is_on_local_disk():
            self._settings |= LOCAL_CHECKPOINT_SETTINGS
        self._settings |= local_shuffle_settings(spark)
        self._on_exit = ExitStack()

    def __enter__(self) -> "StreamJob":
        # Sinks read their stored tables in this session, not in the query's cloned session.
        shuffle_settings = default_settings(
            self.spark, local_shuffle_settings(self.spark)
        )
        self._on_exit.enter_context(shuffle_settings)
        return self

    def __exit__(self, *exc_info) -> None:
        with self._on_exit:
            self.stop()

    def _generation(self) -> str:
        """Get or create the checkpoint's generation ID. Batch IDs are unique only within it."""
        folder = self.checkpoint / "generation"
        if not folder.children():
            (folder / unique_name()).touch()
        return folder.children()[0].name

    def table(
        self, name: str, schema: StructType | str, merge: Transform = as_is, **layout
    ) -> StreamTable:
        """Return an output table. Each checkpoint generation gets its own, alongside older ones."""
        return StreamTable(
            self.output / f"{name}-{self.generation}", schema, merge, **layout
        )

    def pinned(self, name: str, compute: Callable[[], DataFrame]) -> Folder:
        """Return a Parquet snapshot folder, computed on first start and stored in the checkpoint."""
        attempts = self.checkpoint / name
        for attempt in attempts.children():
            if attempt.is_complete():
                return attempt
        attempt = attempts.fresh("attempt")
        compute().write.parquet(attempt.path)
        attempt.mark_complete()
        return attempt

    def on_broker_clock(self, messages: DataFrame) -> DataFrame:
        """Add a watermark on broker arrival time, which is unaffected by producer clock skew."""
        return messages.withWatermark("broker_ts", format_duration(self.slack_ms))

    def start(
        self,
        name: str,
        df: DataFrame,
        sink: Sink,
        mode: str = "append",
        deadlines: DataFrame | None = None,
    ) -> None:
        """Start a query that passes each micro-batch of `df` and its batch ID to `sink`.

        For a watermarked query, pass its input from `with_deadline` as `deadlines`. Late messages
        are then logged and published as `<name>_lagging`.
        """
        checkpoint = self.checkpoint / name
        if deadlines is not None:
            late_table = self.table(f"{name}_lagging", MESSAGE_SCHEMA).publish(
                f"{name}_lagging"
            )
            self.lagging[name] = LateMessageSink(checkpoint, late_table, sink)
            df = union_by_name(df, deadlines)
            sink = self.lagging[name]
        writer = (
            df.writeStream.queryName(f"{name}_{self.generation}")
            .outputMode(mode)
            .trigger(processingTime=format_duration(self.interval_ms))
            .option("checkpointLocation", checkpoint.path)
            .foreachBatch(sink)
        )
        with default_settings(self.spark, self._settings):
            self.queries[name] = writer.start()

    def append_to(
        self,
        name: str,
        df: DataFrame,
        mode: str = "append",
        per_batch: Transform = as_is,
        deadlines: DataFrame | None = None,
    ) -> StreamTable:
        """Start a query that appends each row of `df` exactly once to a table published as `name`.

        `per_batch` transforms each micro-batch before the write and may use any batch operation.
        """
        schema = per_batch(empty_frame(self.spark, df.schema)).schema
        partition_column = (
            "timestamp_hour" if "timestamp_hour" in schema.names else None
        )
        table = self.table(name, schema, split_by=partition_column).publish(name)
        needs_cache = per_batch is not as_is and deadlines is None

        def append_batch(batch: DataFrame, batch_id: int) -> None:
            with computed_once(batch) if needs_cache else nullcontext():
                table.write(per_batch(batch), batch_id)

        self.start(name, df, append_batch, mode, deadlines)
        return table

    def next_batch_id(self, name: str) -> int:
        """Return the named query's last committed batch ID plus one, or 0 if it has no commits."""
        commits = (self.checkpoint / name / "commits").children()
        return max(
            (int(commit.name) + 1 for commit in commits if commit.name.isdigit()),
            default=0,
        )

    def interrupted_batch(self, name: str) -> int | None:
        """Return the ID of the uncommitted batch that the named query will rerun, if any."""
        batch_id = self.next_batch_id(name)
        return (
            batch_id
            if (self.checkpoint / name / "offsets" / str(batch_id)).exists()
            else None
        )

    def drain(self) -> None:
        """Block until all currently available source data has been processed."""
        for query in self.queries.values():
            query.processAllAvailable()

    def catch_up(self, name: str, poll_seconds: float = 1) -> None:
        """Block until the named query finds no new data or reaches its topics' latest offsets."""
        query = self.queries[name]

        def drain() -> None:
            with suppress(StreamingQueryException):
                query.processAllAvailable()

        drain_thread = Thread(target=drain, daemon=True)
        drain_thread.start()
        while drain_thread.is_alive() and not _is_caught_up(query.lastProgress):
            drain_thread.join(poll_seconds)
        if error := query.exception():
            raise error

    def wait(self, poll_seconds: float = 10, limit_seconds: float = math.inf) -> bool:
        """Log batch progress until a query terminates, and raise its exception if it failed.

        Return True if `limit_seconds` elapsed with all queries still running, otherwise False.
        """
        last_logged_ids = dict.fromkeys(self.queries, -1)
        deadline = time.monotonic() + limit_seconds
        for name, query in cycle(self.queries.items()):
            if time.monotonic() >= deadline:
                return True
            if query.awaitTermination(poll_seconds):
                break
            for progress in query.recentProgress:
                if progress.numInputRows and progress.batchId > last_logged_ids[name]:
                    self._log_batch(name, progress)
                    last_logged_ids[name] = progress.batchId
        return False

    def stop(self) -> None:
        for query in self.queries.values():
            query.stop()

    def _log_batch(self, name: str, batch: StreamingQueryProgress) -> None:
        label = f"{name}, batch {batch.batchId}"
        log.info("%s: %d rows in %d ms", label, batch.numInputRows, batch.batchDuration)
        if 0 < self.interval_ms < batch.batchDuration:
            log.warning("%s took longer than the interval", label)
