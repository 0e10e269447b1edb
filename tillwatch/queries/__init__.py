"""Named queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Each module has a companion ``<module>_sql`` with equivalent DuckDB SQL for every query that can
be expressed in SQL, stored under the query's uppercase name. The tests compare the two.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillwatch.queries import (
    features,
    investigation,
    leakage,
    loading,
    modelling,
    monitoring,
    profile,
    reconciliation,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    loading,
    streams,
    features,
    profile,
    leakage,
    modelling,
    reconciliation,
    monitoring,
    investigation,
)


def all_queries() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def run_query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a named query over a directory of Parquet tables."""
    queries = all_queries()
    if name not in queries:
        raise LookupError(f"there is no query named {name}")
    return queries[name](spark, data_dir)
