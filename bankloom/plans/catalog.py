"""Discover plans and index them by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

from bankloom import plans


def all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions defined in plan modules that take ``(spark, data_dir)``, keyed by name."""
    module_names = (module.name for module in pkgutil.iter_modules(plans.__path__))
    modules = [
        importlib.import_module(f"{plans.__name__}.{name}")
        for name in module_names
        if name != "support"
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
