"""Entry points for every job and report: ``query(spark, data)`` returns a DataFrame.

``data`` is a directory of Parquet tables or a ``Warehouse``. Queries that depend on the date or
rules take them from the ``run`` keyword. Queries that write use a new store under
``spark.checkpoint.dir``, so they are dry runs that leave the inputs and live tables unchanged.

Where a result can be expressed in SQL, a ``*_SQL`` constant next to the query provides a simple
DuckDB reference implementation for the default run. The tests check that both results match.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from listwright.queries import (
    audits,
    daily,
    entitlement,
    estimates,
    history,
    identity,
    predictions,
    preferences,
    previews,
    publishing,
    quality,
    suppression,
)

_QUERY_MODULES = (
    daily,
    suppression,
    entitlement,
    preferences,
    publishing,
    audits,
    previews,
    quality,
    history,
    identity,
    estimates,
    predictions,
)


def get_queries_by_name() -> dict[str, Callable[..., DataFrame]]:
    """Return all public query functions keyed by name, in module order."""
    return {
        name: query
        for module in _QUERY_MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and name[0] != "_"
    }
