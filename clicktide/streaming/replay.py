"""Replay of an archived table through a streaming job to simulate live input."""

import math
from collections.abc import Callable, Sequence
from typing import TypeVar

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.functions.clock import floor_to_unit
from clicktide.operators.joins import collect_bounded
from clicktide.session import default_settings
from clicktide.sources.messages import MessageSource
from clicktide.storage.folders import Folder
from clicktide.storage.partitioned import write_partitioned
from clicktide.storage.scratch import create_scratch_folder
from clicktide.streaming.job import StreamJob

Output = TypeVar("Output")

MIN_BATCHES = 3
MAX_BATCHES = 1000
MAX_PERIODS = 100_000
MIN_ROWS_PER_TASK = 10_000
MAX_ROWS_PER_TASK = 2_000_000

# Archives are roughly ordered by time, so each task can write its few batches without sorting.
BATCH_SPLIT_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": 8}


class LateRowsError(RuntimeError):
    """Raised when replayed rows fall behind the watermark, which would leave results incomplete."""


class Replay:
    """Splits a table into batches by its `clock` column and feeds them to a file stream in order.

    Spark stages all batches in one pass. Each is moved into the stream's input directory once the
    previous one is processed, so it forms one micro-batch regardless of its file count. Batches are
    roughly equal in size, with an extra boundary at each timestamp in `pauses_ms`. If results depend
    on batch boundaries, set `batch_ms` to get one batch per period regardless of cluster size.
    """

    def __init__(
        self,
        df: DataFrame,
        clock: str = "broker_ts",
        pauses_ms: Sequence[int] = (),
        batch_ms: int | None = None,
    ):
        self.spark = df.sparkSession
        self.schema = df.schema
        self.folder = create_scratch_folder(self.spark, "replay")
        self._inbox = self.folder.fresh("inbox")
        self._inbox.make()

        parallelism = self.spark.sparkContext.defaultParallelism
        row_count, quantiles_ms = _count_and_quantiles(df, clock)
        if batch_ms:
            periods = df.select(
                floor_to_unit(F.unix_millis(clock), batch_ms)
            ).distinct()
            boundaries_ms = [
                row[0] for row in collect_bounded(periods, MAX_PERIODS, "periods")
            ]
            num_batches = max(len(boundaries_ms), 1)
        else:
            required_batches = math.ceil(row_count / (parallelism * MAX_ROWS_PER_TASK))
            num_batches = min(
                max(required_batches, MIN_BATCHES - len(pauses_ms), 1), MAX_BATCHES
            )
            boundaries_ms = [
                quantiles_ms[MAX_BATCHES * i // num_batches]
                for i in range(1, num_batches)
                if row_count
            ]
        self._cuts_ms = sorted({*boundaries_ms, *pauses_ms})
        self._waiting = self._cut(
            df, clock, max(row_count // (num_batches * parallelism), MIN_ROWS_PER_TASK)
        )

    def __enter__(self) -> "Replay":
        return self

    def __exit__(self, *exc_info) -> None:
        """Delete the replayed copy of the table, keeping the job outputs."""
        self._inbox.discard()

    @property
    def source(self) -> MessageSource:
        """The input directory as a `MessageSource`, for replaying messages."""
        return MessageSource(self._inbox.path)

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(self._inbox.path)

    def job(self) -> StreamJob:
        """Create a job with a zero trigger interval. Later jobs resume from the same checkpoint."""
        return StreamJob(
            self.spark,
            (self.folder / "output").path,
            (self.folder / "checkpoint").path,
            interval_ms=0,
            settings={"spark.sql.streaming.noDataMicroBatches.enabled": "false"},
        )

    def play(self, job: StreamJob, until_ms: int | None = None) -> None:
        """Feed `job` the remaining batches, or only those before the pause at `until_ms`."""
        last_index = (
            len(self._cuts_ms) if until_ms is None else self._cuts_ms.index(until_ms)
        )
        for batch_index in [
            index for index in sorted(self._waiting) if index <= last_index
        ]:
            self._waiting.pop(batch_index).move_to(self._inbox / str(batch_index))
            job.drain()
            for name, late_sink in job.lagging.items():
                if late_sink.count:
                    raise LateRowsError(
                        f"{late_sink.count} rows lay behind the watermark of {name}"
                    )

    def _cut(self, df: DataFrame, clock: str, rows_per_file: int) -> dict[int, Folder]:
        """Stage batches and return their folders by index. Empty input yields one empty batch."""
        staging_dir = self.folder / "waiting"
        batched = df.withColumn(
            "batch", _bisect_boundaries(F.unix_millis(clock), self._cuts_ms)
        )
        with default_settings(self.spark, BATCH_SPLIT_SETTINGS):
            write_partitioned(
                batched, staging_dir, ["batch"], maxRecordsPerFile=rows_per_file
            )
        if not staging_dir.children():
            df.write.parquet((staging_dir / "batch=0").path)
        return {
            int(folder.name.removeprefix("batch=")): folder
            for folder in staging_dir.children()
        }


def replay(
    df: DataFrame,
    start: Callable[..., Output],
    clock: str = "broker_ts",
    batch_ms: int | None = None,
    **options,
) -> Output:
    """Replay `df` through `start(stream, job, **options)`, stop the job and return the result."""
    with Replay(df, clock, batch_ms=batch_ms) as replayer, replayer.job() as job:
        output = start(replayer.stream(), job, **options)
        replayer.play(job)
    return output


def _count_and_quantiles(df: DataFrame, clock: str) -> tuple[int, list[int]]:
    probabilities = tuple(i / MAX_BATCHES for i in range(MAX_BATCHES))
    quantiles = F.expr(
        f"percentile_approx(unix_millis({clock}), array{probabilities}, {MAX_BATCHES})"
    )
    return df.agg(F.count("*"), quantiles).first()


def _bisect_boundaries(
    timestamp_ms: Column, boundaries_ms: Sequence[int], offset: int = 0
) -> Column:
    """Count the sorted boundaries at or before `timestamp_ms` using binary search."""
    if not boundaries_ms:
        return F.lit(offset)
    mid = len(boundaries_ms) // 2
    left = _bisect_boundaries(timestamp_ms, boundaries_ms[:mid], offset)
    right = _bisect_boundaries(timestamp_ms, boundaries_ms[mid + 1 :], offset + mid + 1)
    return F.when(timestamp_ms < boundaries_ms[mid], left).otherwise(right)
