"""Predefined queries: functions of ``(spark, data_dir)`` that run operators on a data directory."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from epitally.plans import analysis, corrections, exports, models, quality, reporting


def get_query_catalogue() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions, keyed by name."""
    return {
        name: function
        for module in (reporting, exports, analysis, quality, corrections, models)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
