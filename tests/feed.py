"""Test harness that feeds synthetic messages to a streaming job one batch at a time."""

from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from clicktide.sources.messages import MessageSource
from clicktide.streaming.job import StreamJob
from tests.odd_tables import NUMBER, TEXT, TIME
from tests.support import NOON, TEA

MESSAGE_COLUMNS = {
    "topic": TEXT,
    "kafka_partition": NUMBER,
    "msg_offset": NUMBER,
    "broker_ts": TIME,
    "msg_key": TEXT,
    "msg_value": TEXT,
}


def make_hit(
    event_ms=NOON, action="page_view", visitor="Visitor-1", product=TEA, **overrides
) -> dict:
    """Build a message with one log line. `broker_ts` defaults to the event time."""
    line = f"{event_ms}\tSearch\t{action}\t\t{visitor}\tPage-1\t{product}\n"
    return {"broker_ts": event_ms, "msg_value": line} | overrides


class StreamHarness:
    """Manages the source, output and checkpoint directories of a streaming job under test."""

    def __init__(self, spark: SparkSession, root: Path):
        self.spark = spark
        self.root = root
        self.inbox = root / "inbox"
        self.inbox.mkdir()
        self.source = MessageSource(str(self.inbox))
        self._offsets, self._files = count(), count()

    def stream(self) -> DataFrame:
        return self.source.stream(self.spark)

    def job(
        self, checkpoint: str = "checkpoint", idle_batches: bool = False
    ) -> StreamJob:
        """Create a job that runs one micro-batch per `send`.

        With `idle_batches`, an extra no-data micro-batch runs to evict state.
        """
        output = str(self.root / "output")
        checkpoint = str(self.root / checkpoint)
        settings = {"spark.sql.streaming.noDataMicroBatches.enabled": str(idle_batches)}
        return StreamJob(
            self.spark, output, checkpoint, interval_ms=50, settings=settings
        )

    def send(self, *messages: dict, to: StreamJob | None = None) -> None:
        """Write one batch, assigning any missing offsets, then drain the job `to` if given."""
        defaults = (
            {"topic": "site", "kafka_partition": 0, "msg_offset": n}
            for n in self._offsets
        )
        self.add_file(
            [next(defaults) | message for message in messages], MESSAGE_COLUMNS
        )
        if to:
            to.drain()

    def add_file(self, rows: list[dict], columns: dict) -> None:
        staging_path = self.inbox / ".unfinished"
        table = pa.Table.from_pylist(rows, pa.schema(columns))
        pq.write_table(table, staging_path, coerce_timestamps="us")
        staging_path.rename(self.inbox / f"{next(self._files)}.parquet")

    def lose_last_commits(self) -> None:
        """Delete each stopped query's last commit to simulate a crash between write and commit."""
        for commits_dir in self.root.glob("checkpoint/*/commits"):
            last_commit = max(
                commits_dir.glob("[0-9]*"), key=lambda commit: int(commit.name)
            )
            last_commit.unlink()
            last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)

    def state_rows(self, query_name: str) -> int:
        """Return the number of rows in a query's committed state."""
        checkpoint = self.root / "checkpoint" / query_name
        return self.spark.read.format("statestore").load(str(checkpoint)).count()
