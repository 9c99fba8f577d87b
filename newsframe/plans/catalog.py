"""Look up the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from newsframe.plans import (
    collection,
    estimates,
    ingestion,
    questions,
    search,
    similarity,
    streams,
    trends,
    watchlist,
)

QUERY_MODULES = (
    ingestion,
    trends,
    watchlist,
    estimates,
    collection,
    search,
    similarity,
    questions,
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
