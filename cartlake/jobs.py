"""Job discovery for the CLI. Each job takes a SparkSession and a data directory and returns a DataFrame."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

JOB_PACKAGES = ("plans", "quality", "reports", "models", "shops", "extracts")


def discover_jobs() -> dict[str, Job]:
    """Find all public functions in ``JOB_PACKAGES`` whose first two parameters are ``spark`` and ``data_dir``."""
    jobs = {}
    for package in (
        importlib.import_module(f"cartlake.{name}") for name in JOB_PACKAGES
    ):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, function in inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            ):
                parameters = list(inspect.signature(function).parameters)
                if parameters[:2] == ["spark", "data_dir"] and not name.startswith("_"):
                    jobs[name] = function
    return jobs
