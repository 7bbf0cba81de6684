"""Distribute this package to executors so their Python workers can import it."""

import io
import zipfile
from functools import cache
from importlib.resources import files
from importlib.resources.abc import Traversable
from threading import Lock

from pyspark import SparkFiles
from pyspark.sql import SparkSession

from clicktide.session import is_local
from clicktide.storage.folders import Folder
from clicktide.storage.scratch import get_shared_root

_shipped_app_ids: set[str] = set()
_lock = Lock()


def ship_package(spark: SparkSession) -> None:
    """Ship the package's modules to all current and future executors, once per application."""
    context = spark.sparkContext
    with _lock:
        if context.applicationId not in _shipped_app_ids:
            folder = _get_archive_folder(spark).fresh("package")
            archive = folder / f"{folder.name}.zip"
            archive.write_bytes(_zip_modules())
            context.addPyFile(archive.path)
            _shipped_app_ids.add(context.applicationId)


def _get_archive_folder(spark: SparkSession) -> Folder:
    """Return a folder from which Spark can refetch the archive at any time.

    Local sessions use the SparkFiles root, which Spark cleans up itself.
    """
    if is_local(spark):
        return Folder(spark, f"file://{SparkFiles.getRootDirectory()}")
    return get_shared_root(spark)


@cache
def _zip_modules() -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        _add_modules(archive, files("clicktide"), "clicktide")
    return buffer.getvalue()


def _add_modules(archive: zipfile.ZipFile, folder: Traversable, prefix: str) -> None:
    for entry in folder.iterdir():
        if entry.is_dir():
            _add_modules(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
