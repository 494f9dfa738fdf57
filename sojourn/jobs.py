"""Job discovery. A job is a public function whose first two parameters are ``spark`` and ``data_dir``."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

_PACKAGES = ("plans", "analytics", "graphs", "models", "streaming", "steps")


def all_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in module order."""
    jobs = {}
    for package in (importlib.import_module(f"sojourn.{name}") for name in _PACKAGES):
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                is_public_function = (
                    inspect.isfunction(member)
                    and member.__module__ == module_info.name
                    and not name.startswith("_")
                )
                if is_public_function and list(inspect.signature(member).parameters)[
                    :2
                ] == ["spark", "data_dir"]:
                    jobs[name] = member
    return jobs
