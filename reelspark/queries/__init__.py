"""Jobs and reports exposed as functions that take a SparkSession and a dataset folder and return a flat DataFrame.

Queries never modify the dataset; job output is written to a new store in the shared folder.
Each ``*_sql`` module defines the expected results of its sibling module in DuckDB SQL, for use in tests.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelspark.queries import ingest, models, realtime, similarity, statistics, streams

Query = Callable[[SparkSession, str], DataFrame]


def get_named_queries() -> dict[str, Query]:
    """Return all public query functions, keyed by name."""
    return {
        name: function
        for module in (ingest, statistics, models, similarity, realtime, streams)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
