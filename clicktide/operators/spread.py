"""Shuffle helpers that keep partition sizes constant as the input grows.

Adaptive query execution (AQE) sizes partitions by compressed bytes. Rows that repeat a long key
compress so well that a seemingly small partition can exhaust executor memory, so these helpers
size partitions by row count instead.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK_SETTING = "spark.clicktide.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000
# A key is salted if its row count exceeds this fraction of the target rows per task.
SKEWED_KEY_SHARE = 0.2
MAX_SKEWED_KEYS = 10_000


def estimate_task_count(df: DataFrame, fanout: int = 1) -> int:
    """Estimate the tasks needed if each row expands to `fanout` rows, with at least one per core."""
    num_tasks = math.ceil(df.count() * fanout / _get_rows_per_task(df))
    return max(num_tasks, df.sparkSession.sparkContext.defaultParallelism)


def join_lookup_balanced(
    df: DataFrame,
    lookup: DataFrame,
    join_key: str,
    salt_cols: Sequence[str],
    num_partitions: int,
    how: str = "left",
) -> DataFrame:
    """Join like `join_lookup`, using `num_partitions` partitions of roughly equal size.

    The most skewed keys are salted with a hash of `salt_cols`, and only their lookup rows are
    replicated. `df` is read twice.
    """
    key_hash = F.xxhash64(join_key)
    key_counts = (
        df.groupBy(key_hash)
        .count()
        .filter(F.col("count") > SKEWED_KEY_SHARE * _get_rows_per_task(df))
    )
    skewed_keys = key_counts.orderBy(F.desc("count")).limit(MAX_SKEWED_KEYS).collect()
    num_salts = F.when(
        key_hash.isin([row[0] for row in skewed_keys]), 4 * num_partitions
    ).otherwise(1)

    def repartition_salted(salted: DataFrame) -> DataFrame:
        # Struct equality is null-safe for fields and, unlike `<=>`, lets the join reuse this shuffle.
        partition_cols = {
            "_place": key_hash.bitwiseXOR(F.col("_salt")),
            "_key": F.struct(join_key),
        }
        return (
            salted.withColumns(partition_cols)
            .drop("_salt", join_key)
            .repartition(num_partitions, *partition_cols)
        )

    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*salt_cols), num_salts))
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    joined = repartition_salted(salted).join(
        repartition_salted(replicated).hint("merge"), ["_place", "_key"], how
    )
    return joined.withColumn(join_key, F.col("_key")[join_key]).drop("_place", "_key")


def _get_rows_per_task(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK))
    )
