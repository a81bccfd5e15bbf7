"""Job registry. Each job is also exposed as a module attribute: ``jobs.ingest_flow_runs(spark, data_dir)``.

A job is a public function in one of the ``JOB_PACKAGES`` whose only required parameters are ``spark`` and ``data_dir``,
in that order. A store report follows the same convention with ``store_dir`` instead of ``data_dir``.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from types import ModuleType

from pyspark.sql import DataFrame

JOB_PACKAGES = (
    "activity",
    "capacities",
    "gateways",
    "inventory",
    "lineage",
    "plans",
    "quality",
    "runs",
    "sessions",
    "streaming",
    "uploads",
    "workspaces",
)


def _iter_job_modules() -> Iterator[ModuleType]:
    for package_name in JOB_PACKAGES:
        package = importlib.import_module(f"signalyard.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            yield importlib.import_module(module_info.name)


def _discover_jobs(dir_param: str) -> dict[str, Callable[..., DataFrame]]:
    jobs = {}
    for module in _iter_job_modules():
        for name, function in inspect.getmembers(module, inspect.isfunction):
            parameters = inspect.signature(function).parameters.values()
            required = [
                parameter.name
                for parameter in parameters
                if parameter.default is parameter.empty
            ]
            if required == ["spark", dir_param] and not name.startswith("_"):
                jobs[name] = function
    return dict(sorted(jobs.items()))


JOBS = _discover_jobs("data_dir")
STORE_REPORTS = _discover_jobs("store_dir")
__all__ = list(JOBS)


def __getattr__(name: str) -> Callable[..., DataFrame]:
    if job := JOBS.get(name) or STORE_REPORTS.get(name):
        return job
    raise AttributeError(f"there is no job {name!r}")
