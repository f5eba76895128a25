"""Query discovery for the CLI and for checks that cover every named query."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from vitrine import queries

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return every public function defined in the query packages, keyed by name."""
    packages = (
        info.name for info in pkgutil.iter_modules(queries.__path__) if info.ispkg
    )
    modules = (
        importlib.import_module(f"{queries.__name__}.{name}") for name in packages
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
