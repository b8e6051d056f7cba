"""Predefined queries over a directory of the standard tables.

Each query takes a SparkSession and that directory, and returns a DataFrame. Intermediate output is
written to a new directory under `spark.checkpoint.dir`; to choose those paths, call the jobs
in `cofilter.plans` and `cofilter.streaming` instead.

Each module has a companion `_sql` module with reference implementations in plain DuckDB SQL. The
tests compare the results of the two.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cofilter.queries import (
    loading,
    models,
    neighborhood,
    ratings,
    similarity,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def get_all_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    modules = (loading, ratings, similarity, neighborhood, models, streams)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
