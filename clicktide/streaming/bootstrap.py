"""Backfill a stream table from historical data and start the stream where that data ends."""

from pyspark.sql import DataFrame

from clicktide.frames import Transform
from clicktide.sources.messages import filter_unread_messages
from clicktide.storage.master import SAVED_OFFSETS_SCHEMA, saved_offsets
from clicktide.storage.stream_table import StreamTable
from clicktide.streaming.job import StreamJob


def bootstrap_from_master(
    messages: DataFrame,
    job: StreamJob,
    master: DataFrame,
    table: StreamTable,
    transform: Transform,
) -> DataFrame:
    """Backfill `table` with `transform(master)` and return the messages not yet in `master`.

    The backfill runs only on the job's first start. Offsets are persisted last, so a partial
    failure repeats the backfill and the table and offsets always reflect the same master snapshot.
    """

    def backfill() -> DataFrame:
        table.load(transform(master))
        return saved_offsets(master)

    offsets_folder = job.pinned(f"offsets_of_{table.folder.name}", backfill)
    return filter_unread_messages(
        messages,
        job.spark.read.schema(SAVED_OFFSETS_SCHEMA).parquet(offsets_folder.path),
    )
