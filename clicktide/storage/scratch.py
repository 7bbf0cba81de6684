"""Scratch storage for intermediate results that must survive executor loss."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from clicktide.frames import write_table
from clicktide.session import is_local
from clicktide.storage.folders import Folder, OwnFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[list[OwnFolder]] = ContextVar("scratch_scope")


@cache
def _local_root() -> str:
    return tempfile.mkdtemp(prefix="clicktide-")


def get_shared_root(spark: SparkSession) -> Folder:
    """Return the shared folder configured in `spark.checkpoint.dir` or on the SparkContext.

    Falls back to a temporary folder only if neither is set and the session is local.
    """
    root = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root and not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return Folder(spark, root or _local_root())


def create_scratch_folder(spark: SparkSession, label: str) -> OwnFolder:
    """Return a new scratch folder under the shared root."""
    folder = get_shared_root(spark).fresh(label)
    _scope.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside the block on exit.

    DataFrames are lazy and may read from these folders, so they must be consumed inside the block.
    """
    scratch_folders = []
    token = _scope.set(scratch_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in scratch_folders:
            folder.discard()


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write `df` to a scratch table to truncate its lineage and get accurate size statistics."""
    return write_table(df, create_scratch_folder(df.sparkSession, label).path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
