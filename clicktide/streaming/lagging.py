"""Capture of late messages, which arrive after their state has been evicted.

Spark drops late rows from a watermarked aggregation and reports only their count. To capture them,
the job's input is unioned with its results, with each message tagged with its state expiry time.
The sink then selects the messages that expired at or before the batch's watermark.
"""

import json
import logging
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.schemas import OFFSET_KEY
from clicktide.storage.folders import Folder
from clicktide.storage.scratch import cached
from clicktide.storage.stream_table import StreamTable

log = logging.getLogger(__name__)

Sink = Callable[[DataFrame, int], None]


def with_deadline(messages: DataFrame, window_end_ms: Column) -> DataFrame:
    """Pair each input message with the end time of the earliest window that contains it."""
    message = F.struct(*OFFSET_KEY, "broker_ts", "msg_key", "msg_value")
    return messages.select(message.alias("_message"), window_end_ms.alias("_closes_ms"))


class LateMessageSink:
    """A sink that appends late messages to `table` and forwards the job's results to `sink`."""

    def __init__(self, checkpoint: Folder, table: StreamTable, sink: Sink):
        self.table = table
        self.count = 0
        self._checkpoint = checkpoint
        self._sink = sink

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        is_result = F.col("_closes_ms").isNull()
        is_late = F.col("_closes_ms") <= self._watermark_ms(batch_id)
        with cached(batch.filter(is_result | is_late)) as df:
            late_messages = df.filter(is_late).select("_message.*")
            # The count evaluates the whole batch, which commits the job's state.
            if count := late_messages.count():
                self.table.write(late_messages, batch_id)
                self.count += count
                label = f"{self._checkpoint.name}, batch {batch_id}"
                log.warning(
                    "%s: %d lagging rows kept in %s",
                    label,
                    count,
                    self.table.folder.path,
                )
            self._sink(df.filter(is_result).drop("_message", "_closes_ms"), batch_id)

    def _watermark_ms(self, batch_id: int) -> int:
        """Return the previous batch's logged watermark, which Spark uses to drop late rows."""
        if batch_id == 0:
            return 0
        offset_log_entry = (
            self._checkpoint / "offsets" / str(batch_id - 1)
        ).read_bytes()
        return json.loads(offset_log_entry.splitlines()[1])["batchWatermarkMs"]
