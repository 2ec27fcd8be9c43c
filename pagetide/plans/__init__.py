"""Named queries. Each takes a session and a folder of input tables, and returns a DataFrame.

A query that runs a job does so on a copy in scratch space and returns what the job stored, so the folder is never
changed. To run a job for real, use `pagetide.jobs`, `pagetide.streaming` or the command line.
"""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession


def named_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Every public function of this package's modules, by name."""
    modules = [
        import_module(f"{__name__}.{found.name}")
        for found in pkgutil.iter_modules(__path__)
        if not found.ispkg
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
