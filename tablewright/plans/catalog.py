"""Discovery of the built-in queries by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tablewright import plans

Query = Callable[[SparkSession, str], DataFrame]


def find_queries() -> dict[str, Query]:
    """Return this package's public ``(spark, data_dir)`` functions by name, excluding loaders."""
    queries = {}
    for module in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        functions = inspect.getmembers(
            importlib.import_module(module.name), inspect.isfunction
        )
        for name, function in functions:
            has_query_signature = list(inspect.signature(function).parameters)[:2] == [
                "spark",
                "data_dir",
            ]
            if has_query_signature and not name.startswith(("_", "load_")):
                queries[name] = function
    return queries
