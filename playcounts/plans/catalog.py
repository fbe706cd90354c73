"""Lookup of jobs and reports by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from playcounts.plans import (
    counting,
    genres,
    intake,
    learning,
    listeners,
    live,
    tracks,
    upkeep,
)

Plan = Callable[[SparkSession, str], DataFrame]


def discover_plans() -> dict[str, Plan]:
    """Return the public functions defined in this package's plan modules, keyed by name."""
    return {
        name: function
        for module in (
            counting,
            intake,
            upkeep,
            live,
            genres,
            tracks,
            listeners,
            learning,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
