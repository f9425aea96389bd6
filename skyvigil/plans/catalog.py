"""Catalog of predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skyvigil.plans import (
    exports,
    feed,
    flights,
    history,
    incursions,
    live,
    models,
    registry,
    silences,
    store,
    zones,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    incursions,
    zones,
    silences,
    registry,
    history,
    flights,
    feed,
    exports,
    store,
    live,
    models,
)


def get_all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }
