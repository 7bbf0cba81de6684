"""Helpers for lookup, broadcast and range joins."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from clicktide.frames import Transform
from clicktide.functions.clock import saturating_subtract
from clicktide.session import shuffle_partitions

MAX_BROADCAST_ROWS = 100_000
MAX_NARROW_BROADCAST_ROWS = 500_000
MAX_BROADCAST_BYTES = 16 * 1024 * 1024

# `join_ranges` uses cells of 2**4 positions, then 2**12, 2**20 and so on.
FINEST_CELL_BITS = 4
CELL_STEP_BITS = 8


def join_lookup(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `df` to `lookup` on `join_keys` using null-safe equality.

    Adaptive query execution (AQE) splits a skewed key across tasks only if both sides have their
    own shuffle, which the null-safe comparison ensures. Plain equality would reuse the partitioning
    of an aggregated lookup and leave the skewed key in a single task.
    """
    aliases = {key: f"_lookup_{key}" for key in join_keys}
    condition = F.expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return df.join(lookup.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def join_lookup_salted(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join like `join_lookup`, using salting to spread skewed keys across tasks even without AQE.

    The salt is a hash of the `spread_by` columns. Lookup rows are replicated only for the salts
    that occur, so a rare key needs just one copy. `df` is read twice.
    """
    num_salts = F.lit(shuffle_partitions(df.sparkSession))
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*spread_by), num_salts))
    salted_lookup = join_lookup(
        salted.select(*join_keys, "_salt").distinct(), lookup, join_keys, "inner"
    )
    return join_lookup(salted, salted_lookup, [*join_keys, "_salt"], how).drop("_salt")


def broadcast_if_few_rows(
    df: DataFrame, max_rows: int = MAX_NARROW_BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint if `df` has at most `max_rows` rows.

    Runs a count and ignores byte size, so `df` should be materialized with narrow, fixed-width rows.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Collect `df` once and add a broadcast hint, or return it unchanged if it is too large."""
    arrow_table = df.limit(max_rows + 1).toArrow()
    if arrow_table.num_rows > max_rows or arrow_table.nbytes > MAX_BROADCAST_BYTES:
        return df
    return F.broadcast(df.sparkSession.createDataFrame(arrow_table, df.schema))


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small result to the driver, raising ValueError if it exceeds `max_rows` rows."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"more than {max_rows} {description}")
    return rows


def build_hours_filter(
    affected_rows: DataFrame, max_in_list_size: int = 10_000
) -> Transform:
    """Build a transform that keeps the rows whose `timestamp_hour` occurs in `affected_rows`.

    A short list of hours becomes an IN predicate for partition pruning; a long one uses a semi join.
    """
    hours = affected_rows.select("timestamp_hour").distinct()
    hour_values = [
        row.timestamp_hour for row in hours.limit(max_in_list_size + 1).collect()
    ]
    if len(hour_values) > max_in_list_size:
        return lambda df: join_lookup(df, hours, ["timestamp_hour"], "left_semi")
    return lambda df: df.filter(F.col("timestamp_hour").isin(hour_values))


def join_ranges(
    points: DataFrame,
    ranges: DataFrame,
    join_keys: Sequence[str],
    position_col: str,
    start_col: str,
    end_col: str,
) -> DataFrame:
    """Join points to ranges on `join_keys` where `start_col <= position_col < end_col`.

    This is an equi-join on grid cells, so a key's points are spread across tasks and compared only
    with nearby ranges. Each range uses the finest grid on which it covers at most 257 cells, and
    each point is looked up once per grid in use.
    """
    ranges = ranges.filter(F.col(start_col) < F.col(end_col))
    length_bits = F.length(F.bin(saturating_subtract(end_col, start_col)))
    grid_level = F.greatest(
        F.ceil((length_bits - FINEST_CELL_BITS) / CELL_STEP_BITS) - 1, F.lit(0)
    )
    ranges = ranges.withColumn(
        "_grid", (FINEST_CELL_BITS + grid_level * CELL_STEP_BITS).cast("int")
    )
    grids = [
        row[0]
        for row in collect_bounded(ranges.select("_grid").distinct(), 64, "grids")
    ]

    def to_cell_index(position):
        return F.call_function("shiftright", position, F.col("_grid"))

    covered_cells = F.sequence(
        to_cell_index(F.col(start_col)), to_cell_index(F.col(end_col) - 1)
    )
    points_by_grid = points.withColumn(
        "_grid", F.explode(F.lit(grids).cast("array<int>"))
    )
    return (
        points_by_grid.withColumn("_cell", to_cell_index(F.col(position_col)))
        .join(
            ranges.withColumn("_cell", F.explode(covered_cells)),
            [*join_keys, "_grid", "_cell"],
        )
        .filter(
            (F.col(start_col) <= F.col(position_col))
            & (F.col(position_col) < F.col(end_col))
        )
        .drop("_grid", "_cell")
    )
