"""Discovery of built-in jobs: the library's ``run_<name>(spark, data_dir)`` functions."""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

JOB_PACKAGES = ["plans", "streaming", "models"]

Job = Callable[[SparkSession, str], DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the jobs defined in ``JOB_PACKAGES``, keyed by name."""
    jobs = {}
    for package_name in JOB_PACKAGES:
        package = importlib.import_module(f"orderloom.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if name.startswith("run_") and member.__module__ == module_info.name:
                    jobs[name.removeprefix("run_")] = member
    return jobs
