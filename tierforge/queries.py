"""Query discovery. A query is a public function that takes ``(spark, data_dir)``."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from tierforge import plans, streaming


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all batch and streaming queries, keyed by name."""
    queries = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            queries.update(inspect.getmembers(import_module(module.name), _is_query))
    return dict(sorted(queries.items()))


def _is_query(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    return list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
