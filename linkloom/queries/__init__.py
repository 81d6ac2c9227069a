"""Built-in analytical queries over a crawl.

Each query takes a session and the directory containing the crawl's tables, and returns a DataFrame.
Any tables that a query writes go to a new directory under `spark.checkpoint.dir`.

Each module has a companion `<module>_sql` with DuckDB reference SQL for its queries. The library
never runs that SQL; the tests compare its results with Spark's.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from linkloom.queries import (
    preparation,
    profiling,
    ranks,
    reports,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all public query functions, keyed by name."""
    modules = (
        ranks,
        reports,
        preparation,
        profiling,
        streams,
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
