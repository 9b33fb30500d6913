"""Registry of jobs that can be run by name."""

import importlib
import pkgutil
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]
JobFunction = TypeVar("JobFunction", bound=Job)

JOB_PACKAGES = ("orderloom.plans", "orderloom.prediction", "orderloom.streaming")

_job_registry: dict[str, Job] = {}


def job(function: JobFunction) -> JobFunction:
    """Register a function as a job. It must take a SparkSession and a data directory, and return a DataFrame."""
    _job_registry[function.__name__] = function
    return function


def get_all_jobs() -> dict[str, Job]:
    """Import all job modules and return the registered jobs, keyed by name and sorted by module."""
    for package in JOB_PACKAGES:
        for module in pkgutil.walk_packages(
            importlib.import_module(package).__path__, f"{package}."
        ):
            importlib.import_module(module.name)
    return dict(sorted(_job_registry.items(), key=lambda item: item[1].__module__))
