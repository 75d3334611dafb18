"""Registry of all predefined queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from subtally.plans import (
    checks,
    customers,
    employees,
    predictions,
    revenue,
    rollups,
    runs,
    sheets,
    streams,
    subscribers,
    transfers,
)

_MODULES = (
    sheets,
    rollups,
    runs,
    employees,
    customers,
    transfers,
    checks,
    subscribers,
    revenue,
    predictions,
    streams,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
