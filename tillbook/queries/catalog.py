"""Discover dataset jobs by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillbook import queries


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return this package's public ``(spark, data_dir) -> DataFrame`` functions, keyed by name."""
    jobs = {}
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            signature = inspect.signature(function)
            if (
                function.__module__ == module.__name__
                and not name.startswith("_")
                and list(signature.parameters)[:2] == ["spark", "data_dir"]
                and signature.return_annotation is DataFrame
            ):
                jobs[name] = function
    return dict(sorted(jobs.items()))
