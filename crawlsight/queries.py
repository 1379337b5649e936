"""Query discovery. A query is a public function whose first parameters are ``spark, data_dir``."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache
from types import ModuleType

from pyspark.sql import DataFrame

from crawlsight import models, plans, streaming


@cache
def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries keyed by name, in module order."""
    queries = {}
    for package in (plans, streaming, models):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            queries |= discover_queries(importlib.import_module(module_info.name))
    return queries


def discover_queries(module: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the queries defined in a module, keyed by name."""
    members = vars(module).items()
    return {
        name: member for name, member in members if _is_query(member, module.__name__)
    }


def _is_query(member: object, module_name: str) -> bool:
    return (
        inspect.isfunction(member)
        and member.__module__ == module_name
        and not member.__name__.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    )
