"""Look up queries and their reference SQL by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fjordtally.plans import (
    exports,
    inventories,
    labels,
    loads,
    models,
    quality,
    streams,
    variables,
    workbooks,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    workbooks,
    loads,
    exports,
    variables,
    labels,
    quality,
    inventories,
    streams,
    models,
)


def discover_queries() -> dict[str, Query]:
    """Return all public ``(spark, data_dir)`` functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if inspect.getmodule(function) is module
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def get_reference_sql(query: Query) -> str | None:
    """Return a query's DuckDB reference SQL, or ``None`` if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
