"""Job discovery by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_PACKAGES = ("plans", "streaming", "quality", "reports", "analytics", "previews")

_JOB_SIGNATURES = (["spark", "source_dir"], ["spark", "location"])


def find_jobs(*packages: str) -> dict[str, Job]:
    """Find public functions taking a session and an input location in `packages` (default: all)."""
    jobs = {}
    for package_name in packages or JOB_PACKAGES:
        package = importlib.import_module(f"starwright.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            members = vars(importlib.import_module(module_info.name))
            jobs.update(
                {
                    name: job
                    for name, job in members.items()
                    if _is_job(job, module_info.name)
                }
            )
    return jobs


def _is_job(member: object, module_name: str) -> bool:
    return (
        inspect.isfunction(member)
        and member.__module__ == module_name
        and not member.__name__.startswith("_")
        and list(inspect.signature(member).parameters)[:2] in _JOB_SIGNATURES
    )
