"""Query discovery and lookup by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = ("plans", "streaming", "monitoring", "quality", "analytics", "models")


def queries() -> dict[str, Query]:
    """Return the public functions in ``PACKAGES`` whose first parameters are ``spark`` and ``data_dir``, by name."""
    registry = {}
    for package in (importlib.import_module(f"caudal.{name}") for name in PACKAGES):
        for module in pkgutil.iter_modules(
            package.__path__, prefix=f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module.name)).items():
                is_public = (
                    inspect.isfunction(member)
                    and member.__module__ == module.name
                    and not name.startswith("_")
                )
                if is_public and list(inspect.signature(member).parameters)[:2] == [
                    "spark",
                    "data_dir",
                ]:
                    registry[name] = member
    return registry
