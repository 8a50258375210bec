"""Registry of the named queries that run against a data folder."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_PACKAGES = (
    "plans.collection",
    "plans.ingestion",
    "plans.enrichment",
    "plans.reports",
    "plans.monitoring",
    "streaming",
    "plans.learning",
)


def discover_queries() -> dict[str, Query]:
    """Return each ``queries`` module's public functions, keyed by name, in pipeline stage order."""
    modules = [
        import_module(f"textwarden.{package}.queries") for package in _QUERY_PACKAGES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member) and member.__module__ == module.__name__
        if not name.startswith("_")
    }
