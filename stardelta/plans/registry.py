"""Registry of built-in queries, by module and by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from stardelta.plans import (
    batch_runs,
    evaluation,
    experiments,
    exploration,
    loading,
    maintenance,
    recommendations,
    rivals,
    streams,
    training,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    batch_runs,
    loading,
    exploration,
    training,
    recommendations,
    evaluation,
    experiments,
    rivals,
    maintenance,
    streams,
)


def get_module_queries(module: ModuleType) -> dict[str, Query]:
    """Return the public functions defined in a module, in definition order."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def all_queries() -> dict[str, Query]:
    """Return all queries, keyed by name."""
    return {
        name: query
        for module in QUERY_MODULES
        for name, query in get_module_queries(module).items()
    }


def get_query_sql(query: Query) -> str | None:
    """Return a query's reference SQL, or None if it has no exact SQL equivalent."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
