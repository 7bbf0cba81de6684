"""Running counts and a visitor sketch per active key, with a processing-time idle timeout.

Each batch writes new totals for the keys it updates to the partition for the current wall-clock
period. The period length equals the idle timeout, so the last two partitions contain every active
key and older ones are dropped.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clicktide.frames import union_by_name
from clicktide.functions.clock import now_ms, integer_divide
from clicktide.functions.measures import (
    COUNT_COLUMNS,
    action_counts,
    merge_visitor_sketches,
    sums,
    visitor_sketch,
)
from clicktide.schemas import PRODUCT_HOUR_KEY
from clicktide.storage.folders import Folder
from clicktide.storage.stream_table import INITIAL_LOAD_BATCH_ID, StreamTable
from clicktide.streaming.running_views import (
    IDLE_MS,
    KEY,
    SPEED_ACTIVITY,
    SPEED_VISITORS,
    VALUES,
)

TOTALS_SCHEMA = f"{KEY}, {VALUES}, period bigint, batch_id bigint"


class LiveTotals:
    """Speed layer state, stored under `checkpoint`. An expired key restarts from zero."""

    def __init__(self, checkpoint: Folder, idle_ms: int = IDLE_MS):
        self.idle_ms = idle_ms
        self.table = StreamTable(
            checkpoint / "live_totals",
            TOTALS_SCHEMA,
            _get_latest_per_period,
            "period",
            last_parts=2,
        )

    def publish(self) -> "LiveTotals":
        """Publish `speed_activity` and `speed_visitors` as views of the keys active at read time."""
        read_time_ms = F.unix_millis(F.current_timestamp())
        unique_visitors = F.hll_sketch_estimate("visitor_sketch").alias(
            "unique_visitors"
        )
        for name, values in (
            (SPEED_ACTIVITY, COUNT_COLUMNS),
            (SPEED_VISITORS, [unique_visitors]),
        ):
            self.table.publish(
                name, partial(self._live, at_ms=read_time_ms, values=values)
            )
        return self

    def restore(self, activities: DataFrame) -> None:
        """Initialize the totals from stored `activities`, using the current time as update time."""
        self.table.load(
            self._stamped(
                _aggregate_totals(activities), INITIAL_LOAD_BATCH_ID, now_ms()
            )
        )

    def add(
        self, activities: DataFrame, batch_id: int, at_ms: int | None = None
    ) -> None:
        """Merge a batch into the totals idempotently, as of `at_ms` (default: now).

        The batch is pre-aggregated, so a hot key contributes only one row to the join with state.
        """
        at_ms = at_ms or now_ms()
        batch_totals = _aggregate_totals(activities)
        matched_state = self.table.read(before=batch_id).join(
            batch_totals, list(PRODUCT_HOUR_KEY), "left_semi"
        )
        active_state = self._live(
            matched_state, F.lit(at_ms), [*COUNT_COLUMNS, "visitor_sketch"]
        )
        totals = (
            union_by_name(active_state, batch_totals)
            .groupBy(*PRODUCT_HOUR_KEY)
            .agg(*sums(), merge_visitor_sketches())
        )
        self.table.write(self._stamped(totals, batch_id, at_ms), batch_id)

    def _live(
        self, state: DataFrame, at_ms: Column, values: Sequence[Column | str]
    ) -> DataFrame:
        cutoff_ms = at_ms - self.idle_ms
        recent_state = state.filter(
            F.col("period") >= integer_divide(cutoff_ms, self.idle_ms)
        )
        active_state = _get_latest_records(recent_state, *PRODUCT_HOUR_KEY).filter(
            F.col("updated_ms") > cutoff_ms
        )
        return active_state.select(*PRODUCT_HOUR_KEY, *values)

    def _stamped(self, totals: DataFrame, batch_id: int, at_ms: int) -> DataFrame:
        metadata = {
            "updated_ms": at_ms,
            "period": at_ms // self.idle_ms,
            "batch_id": batch_id,
        }
        return totals.withColumns(
            {name: F.lit(metadata[name]).cast("bigint") for name in metadata}
        )


def _aggregate_totals(activities: DataFrame) -> DataFrame:
    return activities.groupBy(*PRODUCT_HOUR_KEY).agg(*action_counts(), visitor_sketch())


def _get_latest_records(rows: DataFrame, *keys: str) -> DataFrame:
    values = F.struct(*(name for name in rows.columns if name not in keys))
    latest = rows.groupBy(*keys).agg(F.max_by(values, "batch_id").alias("values"))
    return latest.select(*keys, "values.*")


def _get_latest_per_period(rows: DataFrame) -> DataFrame:
    return _get_latest_records(rows, *PRODUCT_HOUR_KEY, "period")
