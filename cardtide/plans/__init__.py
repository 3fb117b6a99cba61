"""Predefined queries. Each takes a session and the location of the tables, and returns a DataFrame.

A location is a path to a store or to a directory of table files, or tables that are already open.
Each module has a companion ``*_sql`` module with equivalent DuckDB SQL, used by the tests.
"""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

_QUERY_MODULES = (
    "prices history demand listings cards models feeds loads dashboard streams".split()
)


def get_queries_by_name() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries (the public functions of this package's modules), keyed by name."""
    modules = [
        importlib.import_module(f"{__name__}.{module_name}")
        for module_name in _QUERY_MODULES
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
