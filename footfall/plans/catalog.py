"""Discovery of the named queries and their reference SQL."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from footfall.plans import (
    clients,
    estimates,
    exports,
    files,
    lines,
    loads,
    navigation,
    resources,
    sizes,
    streams,
    timeline,
    traffic,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    files,
    lines,
    loads,
    exports,
    traffic,
    sizes,
    timeline,
    resources,
    clients,
    navigation,
    estimates,
    streams,
)


def discover_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the equivalent DuckDB SQL for a query, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
