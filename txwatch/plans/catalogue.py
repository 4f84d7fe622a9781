"""Discovery of built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from txwatch.plans import (
    detection,
    health,
    live,
    modelling,
    monitoring,
    privacy,
    quality,
    refining,
    reporting,
    storage,
)

_QUERY_MODULES = (
    monitoring,
    live,
    detection,
    refining,
    storage,
    privacy,
    reporting,
    modelling,
    quality,
    health,
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and "sf_dir" in inspect.signature(function).parameters
    }
