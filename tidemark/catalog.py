"""Job discovery and lookup by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache
from types import ModuleType

from pyspark.sql import DataFrame

from tidemark import plans, streaming

Job = Callable[..., DataFrame]


def _is_job(name: str, function: Callable) -> bool:
    """Check for a ``(spark, data_dir, ...)`` signature, excluding private and ``load_`` helpers."""
    leading_params = list(inspect.signature(function).parameters)[:2]
    return leading_params == ["spark", "data_dir"] and not name.startswith(
        ("_", "load_")
    )


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the jobs defined in ``module``, keyed by name."""
    members = inspect.getmembers(module, inspect.isfunction)
    return {
        n: f for n, f in members if f.__module__ == module.__name__ and _is_job(n, f)
    }


@cache
def jobs() -> dict[str, Job]:
    """Return all batch and streaming jobs for financial and economic series, keyed by name."""
    jobs_by_name = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            jobs_by_name |= get_module_jobs(importlib.import_module(module_info.name))
    return jobs_by_name
