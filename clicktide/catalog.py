"""Catalog of built-in queries: public functions whose first parameters are `(spark, data_dir)`.

Each query runs one job end to end on a directory of the shop's tables and returns the result.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

QUERY_PACKAGES = (
    "plans",
    "ingest",
    "streaming",
    "maintenance",
    "reports",
    "journeys",
    "models",
)


def discover_queries() -> dict[str, Query]:
    """Scan `QUERY_PACKAGES` and return the query functions keyed by name."""
    queries = {}
    for package_name in QUERY_PACKAGES:
        package = importlib.import_module(f"clicktide.{package_name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            queries.update(
                inspect.getmembers(importlib.import_module(module.name), _is_query)
            )
    return queries


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    return list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
