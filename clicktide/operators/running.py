"""Skew-resistant running aggregates over ordered rows.

A window partitioned by key sorts all of a key's rows in one task. These operators split the ordered
rows into blocks instead. Each block is aggregated, a window over the few block totals computes each
block's carry-in value, and the blocks are then scanned in parallel.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clicktide.frames import record, union_by_name
from clicktide.functions.clock import saturating_add, slot
from clicktide.storage.scratch import materialize

POSITIONS_PER_BLOCK = 2**16

HOT_KEY_SETTING = "spark.clicktide.hotKeyRows"
HOT_KEY_ROWS = 100_000
MAX_LISTED_KEYS = 10_000


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate of `value` per key, using `combine` (`F.sum`, `F.min` or `F.max`).

    The frame runs from the key's first row, or its last if `backward` is true, to the current row.
    If `inclusive` is false, the current row is excluded. The result is null if no row contributes.
    """

    combine: Callable[[Column | str], Column]
    value: Column
    backward: bool = False
    inclusive: bool = True


def with_running(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregate `columns`, ordered by `order`, which must be unique within each key.

    Rows are first counted per key to detect skew. Regular keys use a plain window. Hot keys are
    range-partitioned into evenly sized blocks, even if their timestamps are tightly clustered.
    """
    is_hot = _build_hot_key_predicate(rows, keys)
    regular_rows = rows if is_hot is None else rows.filter(~is_hot)
    scanned = _scan(
        _with_values_and_key_hash(regular_rows, keys, columns), keys, order, columns
    ).drop("_hash")
    if is_hot is None:
        return scanned
    return union_by_name(
        scanned,
        with_running_range_partitioned(rows.filter(is_hot), keys, order, **columns),
    )


def with_running_range_partitioned(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates using range partitioning, for when all keys are hot or there are none.

    Spark resamples range boundaries for every plan, so the partitioned rows are materialized to
    give all downstream reads the same boundaries.
    """
    partitioned = rows.repartitionByRange(*keys, *order).withColumn(
        "_range", F.spark_partition_id()
    )
    materialized = materialize(partitioned, "ranges")
    return running_in_blocks(
        materialized, keys, order, F.col("_range"), **columns
    ).drop("_range")


def running_in_blocks(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates by `block`, which must be size-bounded and non-decreasing in `order`."""
    rows = _with_values_and_key_hash(rows.withColumn("_block", block), keys, columns)
    agg_exprs = (agg.combine(name).alias(name) for name, agg in columns.items())
    block_totals = rows.groupBy("_hash", *keys, "_block").agg(*agg_exprs)
    exclusive_aggs = {
        name: replace(agg, inclusive=False) for name, agg in columns.items()
    }
    carry_in = _scan(block_totals, keys, ["_block"], exclusive_aggs)

    # Sort each block's carry-in row before its data rows, regardless of scan direction.
    combined = union_by_name(rows.withColumn("_own", F.lit(True)), carry_in)
    scanned = _scan(
        combined, [*keys, "_block"], order, columns, ahead=[F.asc_nulls_first("_own")]
    )
    return scanned.filter("_own").drop("_hash", "_block", "_own")


def with_row_number(
    rows: DataFrame, order: Sequence[str], output_col: str
) -> DataFrame:
    """Add a global row number starting at 1, ordered by `order`, which must be unique."""
    return with_running_range_partitioned(
        rows, [], order, **{output_col: RunningAggregate(F.sum, F.lit(1))}
    )


def count_in_ranges(
    ranges: DataFrame,
    points: DataFrame,
    keys: Sequence[str],
    position: str,
    start: str,
    end: str,
) -> DataFrame:
    """Add a `points` column counting the points with matching keys and `start <= position < end`.

    `ranges` must be distinct. Each count is the difference of two running counts, so overlapping
    or very wide ranges add no cost.
    """
    boundaries = F.array(
        record(_at=F.col(start), _sign=-1), record(_at=F.greatest(start, end), _sign=1)
    )
    sweep_events = union_by_name(
        ranges.select("*", F.inline(boundaries), F.lit(0).alias("_point")),
        points.select(*keys, F.col(position).alias("_at"), F.lit(1).alias("_point")),
    )
    block = slot("_at", POSITIONS_PER_BLOCK)
    running_count = RunningAggregate(F.sum, F.col("_point"))
    return (
        running_in_blocks(
            sweep_events, keys, ["_at", "_point"], block, _below=running_count
        )
        .filter(F.col("_point") == 0)
        .groupBy(*ranges.columns)
        .agg(F.sum(F.col("_sign") * F.col("_below")).alias("points"))
    )


def look_back(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    window_ms: int,
    tie_break: str,
) -> DataFrame:
    """Aggregate the events with matching keys in the `window_ms` before each distinct probe row.

    Rows are ordered by `event_ms` and then `tie_break`. Both bounds are inclusive: an event tied
    with the probe counts, as does one exactly `window_ms` older. Adds the count `events`, plus
    `first_event` and `last_event`, structs of the non-key event columns that are null for an empty
    window. Probes are never joined to events, so the work is linear even for hot keys.
    """
    event_ms = F.col("event_ms")
    payload_cols = (
        name for name in events.columns if name not in (*keys, "event_ms", tie_break)
    )
    event = F.struct(event_ms, tie_break, *payload_cols).alias("_event")
    event_marker = record(_at=event_ms, _inside=True, _probe=False)
    window_start = record(
        _at=saturating_add(event_ms, -window_ms), _inside=False, _probe=True
    )
    window_end = record(_at=event_ms, _inside=True, _probe=True)
    scanned = with_running(
        union_by_name(
            probes.select("*", F.inline(F.array(window_start, window_end))),
            events.select(*keys, tie_break, event, F.inline(F.array(event_marker))),
        ),
        keys,
        ["_at", "_inside", tie_break, "_probe"],
        _seen=RunningAggregate(F.sum, (~F.col("_probe")).cast("bigint")),
        _next=RunningAggregate(F.min, F.col("_event"), backward=True),
        _previous=RunningAggregate(F.max, F.col("_event")),
    )
    event_count = F.max("_seen") - F.min("_seen")
    return (
        scanned.filter("_probe")
        .groupBy(*probes.columns)
        .agg(
            event_count.alias("events"),
            F.when(event_count > 0, F.min("_next")).alias("first_event"),
            F.when(event_count > 0, F.max("_previous")).alias("last_event"),
        )
    )


def _key_hash(keys: Sequence[str]) -> str:
    columns = ", ".join(f"`{key}`" for key in keys)
    return f"xxhash64({columns or 0})"


def _build_hot_key_predicate(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching all keys too large for one task, or None if there are none."""
    threshold = int(rows.sparkSession.conf.get(HOT_KEY_SETTING, str(HOT_KEY_ROWS)))
    hot_keys = (
        rows.groupBy(F.expr(_key_hash(keys))).count().filter(F.col("count") > threshold)
    )
    hot_hashes = [f"{row[0]}L" for row in hot_keys.limit(MAX_LISTED_KEYS + 1).collect()]
    if len(hot_hashes) > MAX_LISTED_KEYS:
        return F.lit(True)
    return (
        F.expr(f"{_key_hash(keys)} IN ({', '.join(hot_hashes)})")
        if hot_hashes
        else None
    )


def _with_values_and_key_hash(
    rows: DataFrame, keys: Sequence[str], columns: Mapping[str, RunningAggregate]
) -> DataFrame:
    # Hash the keys: Spark sorts fastest when the first eight bytes differ, which is rare for IDs.
    values = {name: agg.value for name, agg in columns.items()}
    return rows.withColumns(values | {"_hash": F.expr(_key_hash(keys))})


def _scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Mapping[str, RunningAggregate],
    ahead: Sequence[Column] = (),
) -> DataFrame:
    """Replace the values in `columns` with their running aggregates, using a plain window."""
    key_window = Window.partitionBy("_hash", *keys)

    def build_window_expr(name: str, agg: RunningAggregate) -> Column:
        ordered_window = key_window.orderBy(
            *ahead, *map(F.desc if agg.backward else F.asc, order)
        )
        frame = ordered_window.rowsBetween(
            Window.unboundedPreceding, 0 if agg.inclusive else -1
        )
        return agg.combine(name).over(frame)

    return rows.withColumns(
        {name: build_window_expr(name, agg) for name, agg in columns.items()}
    )
