"""Predefined queries over a data directory. Each takes `(spark, data_dir)` and returns a DataFrame.

A data directory contains the tables in `dinecast.schemas.INPUT_TABLES`: three typed archive tables and
three tables of raw lines from a later delivery. Cohort queries also accept a `study`. Queries that write
output also accept an `output_dir`, which defaults to a new directory in the shared workspace.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from dinecast.queries import (
    cohorts,
    estimates,
    insights,
    places,
    predictions,
    quality,
    reading,
    series,
    stages,
    steps,
    streams,
    updates,
)

_QUERY_MODULES = (
    stages,
    steps,
    reading,
    cohorts,
    series,
    places,
    quality,
    insights,
    estimates,
    predictions,
    updates,
    streams,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
