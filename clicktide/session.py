"""Helpers for creating a Spark session and configuring an existing one."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer a shuffled hash join to a sort-merge join when every partition is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Capturing the Python call site of every column expression slows planning for each batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming jobs run the same plans repeatedly, so keep all of their generated code cached.
    "spark.sql.codegen.cache.maxEntries": "1000",
}

# Without its native library, Hadoop spawns a process for each local file; VFORK makes that cheap.
LOCAL_JVM_OPTIONS = (
    "-Djdk.lang.Process.launchMechanism=VFORK -XX:+UseParallelGC -XX:+UseTransparentHugePages "
    "-XX:MetaspaceSize=512m"
)


def build_session(
    app_name: str = "clicktide", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. Master and resources come from `spark-submit`."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


def local_settings(cores: int, memory: str = "4g") -> dict[str, str]:
    """Return `build_session` settings for running Spark in local mode on Linux."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": LOCAL_JVM_OPTIONS,
        "spark.buffer.pageSize": "4m",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def local_shuffle_settings(spark: SparkSession) -> dict[str, int]:
    """Return settings for one shuffle partition per core in local mode; empty on a cluster."""
    cores = spark.sparkContext.defaultParallelism
    return {"spark.sql.shuffle.partitions": cores} if is_local(spark) else {}


def listing_settings(spark: SparkSession) -> dict[str, int]:
    """Return settings that run partition discovery with a task per core, not per directory."""
    parallelism = spark.sparkContext.defaultParallelism
    return {"spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism}


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Temporarily apply `settings`, skipping any keys that are already explicitly configured."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, str(settings[key]))
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
