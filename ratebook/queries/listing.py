"""Query discovery for the CLI."""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from ratebook.queries import (
    catalog,
    history,
    loading,
    mapping,
    pending,
    publishing,
    staging,
    upkeep,
)

_MODULES = (staging, pending, loading, publishing, catalog, mapping, history, upkeep)


def get_all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: query
        for module in _MODULES
        for name, query in getmembers(module, isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }
