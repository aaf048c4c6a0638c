"""Registry for looking up snapshot queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from farehouse.queries import (
    files,
    loads,
    marts,
    models,
    quality,
    reconciliation,
    reports,
    streams,
    tables,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    files,
    tables,
    loads,
    marts,
    streams,
    reconciliation,
    quality,
    reports,
    models,
)


def get_all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
