"""Predefined queries over a directory of Parquet tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

The input directory is never modified; all writes go to a temporary warehouse in scratch storage. Each module has a
companion ``_sql`` module with independent DuckDB SQL reference queries that the tests compare results against.
"""

from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    "loading",
    "quality",
    "marts",
    "statistics",
    "scoring",
    "anomaly_reports",
    "training",
    "streams",
)


def all_queries() -> dict[str, Query]:
    """Return all predefined queries, keyed by name."""
    modules = (
        import_module(f"{__name__}.{module_name}") for module_name in _QUERY_MODULES
    )
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
