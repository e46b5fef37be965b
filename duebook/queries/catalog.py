"""Discovery of the built-in queries by name."""

from __future__ import annotations

from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, isfunction
from pkgutil import iter_modules

from pyspark.sql import DataFrame, SparkSession

from duebook import queries


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query subpackages, keyed by name."""
    subpackages = [info.name for info in iter_modules(queries.__path__) if info.ispkg]
    modules = [
        import_module(f"{queries.__name__}.{subpackage}") for subpackage in subpackages
    ]
    return {
        name: function
        for module in modules
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
