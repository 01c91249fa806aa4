"""Registry of named queries, discovered from the public functions in each package's ``queries`` module."""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

PACKAGES = ("cleaning", "quality", "reports", "jobs", "loads", "streaming", "models")


def get_package_queries(package: str) -> dict[str, Callable[..., DataFrame]]:
    """Return a package's queries, keyed by name. Each takes a session and a data directory."""
    module = importlib.import_module(f"ordersieve.{package}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the queries from all packages, keyed by name."""
    return {
        name: query
        for package in PACKAGES
        for name, query in get_package_queries(package).items()
    }
