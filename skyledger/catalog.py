"""Discover built-in queries: public functions that take (spark, data_dir) and return a DataFrame."""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "plans",
    "etl",
    "reports",
    "analytics",
    "operations",
    "streaming",
    "mining",
)


def find_queries() -> dict[str, Query]:
    """Return all queries keyed by name, with packages in pipeline order."""
    queries = {}
    for package in _PACKAGES:
        prefix = f"{__package__}.{package}"
        for module in pkgutil.iter_modules(
            import_module(prefix).__path__, f"{prefix}."
        ):
            for name, member in vars(import_module(module.name)).items():
                is_public_function = (
                    inspect.isfunction(member)
                    and member.__module__ == module.name
                    and not name.startswith("_")
                )
                if is_public_function and list(inspect.signature(member).parameters)[
                    :2
                ] == ["spark", "data_dir"]:
                    queries[name] = member
    return queries
