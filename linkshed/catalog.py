"""Catalog of all queries, jobs and streams, keyed by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from linkshed import plans, streaming


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``plans`` and ``streaming`` with the signature ``(spark, data_dir, ...)``."""
    modules = [
        import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        )
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
