"""Discover jobs and index them by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from wardlake import plans


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return this package's public functions whose first parameters are `spark` and `data_dir`, keyed by name."""
    modules = (
        import_module(f"{plans.__name__}.{info.name}")
        for info in pkgutil.iter_modules(plans.__path__)
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
