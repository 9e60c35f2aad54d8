"""Registry of all queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skyledger.queries import (
    checks,
    dimensions,
    estimates,
    facts,
    lookups,
    operations,
    reports,
    rules,
    silver,
    steps,
    streams,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    silver,
    dimensions,
    facts,
    operations,
    upkeep,
    lookups,
    checks,
    reports,
    streams,
    estimates,
    steps,
    rules,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
