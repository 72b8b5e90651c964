"""Look up the built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from claimloom.queries import (
    changes,
    dashboard,
    exports,
    fraud,
    loads,
    predictions,
    quality,
    refreshes,
    reports,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    loads,
    refreshes,
    changes,
    quality,
    exports,
    fraud,
    dashboard,
    reports,
    streams,
    predictions,
)


def discover_queries() -> dict[str, Query]:
    """Return every public function defined in a query module, keyed by name."""
    return {
        name: query
        for module in MODULES
        for name, query in _get_module_queries(module).items()
    }


def describe_queries() -> str:
    """Return the name and summary of every query, grouped by module."""
    lines = []
    for module in MODULES:
        lines.append(f"\n{_first_line(module.__doc__)}")
        lines += (
            f"  {name:<28} {_first_line(query.__doc__)}"
            for name, query in _get_module_queries(module).items()
        )
    return "\n".join(lines)


def _get_module_queries(module: ModuleType) -> dict[str, Query]:
    return {
        name: value
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and not name.startswith("_")
    }


def _first_line(docstring: str) -> str:
    return docstring.splitlines()[0]
