"""Discover the built-in queries: each package's public functions taking ``(spark, data_dir)``."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "plans",
    "reports",
    "quality",
    "demand",
    "stations",
    "fleet",
    "streaming",
    "network",
    "sketches",
    "models",
)


def get_package_queries(package: str) -> dict[str, Query]:
    """Return a package's built-in queries, keyed by name."""
    module = importlib.import_module(f"spokelake.{package}.queries")
    return {
        name: function
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }


def get_all_queries() -> dict[str, Query]:
    """Return all built-in queries, keyed by name."""
    return {
        name: query
        for package in PACKAGES
        for name, query in get_package_queries(package).items()
    }
