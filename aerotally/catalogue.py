"""Discovery of the queries that can be run by name against a data directory."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

PACKAGES = (
    "reports",
    "drilldowns",
    "plans",
    "quality",
    "maintenance",
    "operations",
    "network",
    "estimates",
    "models",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the ``queries`` modules' public functions by name. Each takes (spark, data_dir)."""
    modules = [
        importlib.import_module(f"aerotally.{package}.queries") for package in PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
