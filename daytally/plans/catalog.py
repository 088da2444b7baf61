"""Discover the predefined queries so the CLI can look them up by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from daytally import plans


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return every public function defined in the ``daytally.plans`` subpackages, keyed by name."""
    packages = [
        module.name
        for module in pkgutil.iter_modules(plans.__path__, "daytally.plans.")
        if module.ispkg
    ]
    return {
        name: query
        for package in packages
        for name, query in inspect.getmembers(
            import_module(package), inspect.isfunction
        )
        if query.__module__ == package and not name.startswith("_")
    }
