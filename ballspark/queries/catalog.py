"""Registry of built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ballspark.queries import (
    assignment,
    clustering,
    evaluation,
    files,
    incremental,
    models,
    neighborhoods,
    retail,
    streams,
)

QUERY_MODULES = (
    retail,
    files,
    assignment,
    evaluation,
    neighborhoods,
    clustering,
    models,
    incremental,
    streams,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
