"""Look up the library's queries by name."""

from __future__ import annotations

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = ("ingest", "plans", "quality", "analytics", "models", "streaming")


def discover_queries() -> dict[str, Query]:
    """Return the public functions of every ``queries`` module by name. Each takes a session and a directory."""
    modules = [
        importlib.import_module(f"roomnights.{package}.queries") for package in PACKAGES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
