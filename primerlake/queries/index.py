"""Registry for looking up queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from primerlake.queries import (
    attainment,
    estimates,
    layers,
    learning,
    profiling,
    quality,
    snapshots,
    streams,
    trends,
    upkeep,
)

QUERY_MODULES = (
    layers,
    upkeep,
    snapshots,
    streams,
    quality,
    profiling,
    attainment,
    trends,
    estimates,
    learning,
)


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in `QUERY_MODULES`, keyed by name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
