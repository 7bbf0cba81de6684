"""Windowed aggregations that emit each group once, after it is finalized."""

from pyspark.sql import DataFrame

from clicktide.frames import Transform, as_is, empty_frame
from clicktide.storage.scratch import materialize
from clicktide.streaming.job import StreamJob
from clicktide.streaming.state import read_state


class WatermarkedAggregation:
    """Runs a watermarked aggregation, appending each finalized group to the table `name`.

    `aggregated_df` has the window column first, then the other grouping keys, then count, min or
    max aggregates. The window column is dropped and `finalize` is applied before writing; it gets
    all groups of a window at once. `deadlines` is the aggregation's input, in the form that
    `StreamJob.start` expects.
    """

    def __init__(
        self,
        job: StreamJob,
        name: str,
        aggregated_df: DataFrame,
        deadlines: DataFrame,
        finalize: Transform = as_is,
    ):
        self.job = job
        self.name = name
        self._window = aggregated_df.columns[0]
        self._schema = aggregated_df.schema
        self._finish = finalize
        output_df = aggregated_df.drop(self._window)
        self.table = job.append_to(
            name, output_df, per_batch=finalize, deadlines=deadlines
        )

    def still_open(self) -> DataFrame:
        """Return provisional results for the open windows, as of the last committed batch."""
        if self.job.next_batch_id(self.name) == 0:
            return empty_frame(self.job.spark, self.table.schema)
        state_df = read_state(self.job.checkpoint / self.name, self._schema).drop(
            self._window
        )
        return (
            state_df
            if self._finish is as_is
            else self._finish(materialize(state_df, "open"))
        )

    def close(self) -> DataFrame:
        """Stop the job permanently, flush the open windows and return the full table."""
        self.job.stop()
        self.table.write(self.still_open(), self.job.next_batch_id(self.name))
        return self.table.read()
