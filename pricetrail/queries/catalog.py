"""Registry of built-in queries: every public function in the query modules, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from pricetrail.queries import (
    dashboard,
    history,
    ingest,
    learning,
    lookups,
    moves,
    quality,
    streams,
    trends,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    ingest,
    warehouse,
    history,
    quality,
    moves,
    dashboard,
    lookups,
    trends,
    learning,
    streams,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
