"""Registry for looking up queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from eventkeep.queries import (
    activity,
    archival,
    audit,
    consumers,
    event_store,
    objects,
    relay,
    retention,
    users,
)

_MODULES = (
    event_store,
    retention,
    activity,
    relay,
    consumers,
    archival,
    audit,
    users,
    objects,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
