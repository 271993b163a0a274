"""Discovery of commands and named queries."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from tenderflow import plans


def get_public_functions(module: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in ``module``, keyed by name, in definition order."""
    return {
        name: value
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }


def get_named_queries() -> dict[str, Callable]:
    """Return all queries in ``tenderflow.plans``, keyed by name."""
    queries = {}
    for module in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        queries |= get_public_functions(importlib.import_module(module.name))
    return queries
