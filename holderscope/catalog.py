"""Registry of jobs runnable by name: public functions requiring only ``spark`` and ``folder``."""

import inspect
from collections.abc import Callable
from functools import cache
from importlib import import_module
from pkgutil import iter_modules

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]
PACKAGES = (
    "analytics",
    "audits",
    "jobs",
    "models",
    "networks",
    "plans",
    "sources",
    "steps",
)


@cache
def jobs() -> dict[str, Job]:
    """Discover all jobs and return them keyed by function name, in package order."""
    packages = [import_module(f"holderscope.{name}") for name in PACKAGES]
    modules = [m for p in packages for m in iter_modules(p.__path__, f"{p.__name__}.")]
    return {
        name: function
        for module in modules
        for name, function in vars(import_module(module.name)).items()
        if inspect.isfunction(function)
        and function.__module__ == module.name
        and _is_job(function)
    }


def _is_job(function: Callable) -> bool:
    signature = inspect.signature(function)
    required_params = [
        name for name, p in signature.parameters.items() if p.default is p.empty
    ]
    is_public = not function.__name__.startswith("_")
    return (
        is_public
        and required_params == ["spark", "folder"]
        and signature.return_annotation is DataFrame
    )


def accepts_parameter(job: Job, parameter: str) -> bool:
    """Return whether a job accepts the named parameter, such as ``period`` or ``output``."""
    return parameter in inspect.signature(job).parameters
