"""Looking up the built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from touchline.queries import (
    clusters,
    leagues,
    maps,
    matches,
    names,
    quality,
    stages,
    streams,
    styles,
    teams,
)

MODULES = (
    stages,
    quality,
    names,
    matches,
    teams,
    clusters,
    maps,
    styles,
    leagues,
    streams,
)


def get_all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
