"""Batch job discovery.

A job is any public function whose required parameters are ``(spark, source)`` and that returns a
DataFrame, so new jobs are available from the command line without registration.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

JOB_PACKAGES = (
    "plans",
    "loads",
    "reports",
    "timelines",
    "quality",
    "estimates",
    "steps",
)


@cache
def batch_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all batch jobs keyed by name, in ``JOB_PACKAGES`` order."""
    jobs = {}
    for package_name in JOB_PACKAGES:
        package = importlib.import_module(f"gridledger.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if _is_job(member) and member.__module__ == module_info.name:
                    jobs[name] = member
    return jobs


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    signature = inspect.signature(member)
    required_params = [
        name
        for name, param in signature.parameters.items()
        if param.default is param.empty
    ]
    return (
        required_params == ["spark", "source"]
        and signature.return_annotation is DataFrame
    )
