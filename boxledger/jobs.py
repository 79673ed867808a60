"""Registry of runnable jobs.

A job is a function of ``(spark, data_dir)`` that reads its tables from one directory and returns a
DataFrame. Additional parameters, such as ``run_date`` or ``target``, all have defaults.
"""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_PACKAGES = (
    "audits",
    "feeds",
    "generic",
    "identity",
    "loading",
    "membership",
    "mileage",
    "models",
    "plans",
    "steps",
    "streaming",
)
_JOBS: dict[str, Job] = {}


def job(function: Job) -> Job:
    """Register ``function`` as a CLI job under its own name."""
    _JOBS[function.__name__] = function
    return function


def all_jobs() -> dict[str, Job]:
    """Discover and return all telemetry jobs, keyed by name."""
    for name in _PACKAGES:
        package = importlib.import_module(f"boxledger.{name}")
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            importlib.import_module(module.name)
    return dict(sorted(_JOBS.items()))
