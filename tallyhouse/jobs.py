"""Job discovery for the CLI and tests."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from tallyhouse import plans, streaming

Job = Callable[..., DataFrame]


def discover_jobs() -> dict[str, Job]:
    """Return the public functions that require exactly ``(spark, data_dir)``, keyed by name."""
    jobs = {}
    for package in (plans, streaming):
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            jobs.update(inspect.getmembers(module, _is_job))
    return dict(sorted(jobs.items()))


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    params = inspect.signature(member).parameters.values()
    return [param.name for param in params if param.default is param.empty] == [
        "spark",
        "data_dir",
    ]


def get_reference_sql(job: Job) -> str | None:
    """Return the job's equivalent DuckDB query over the input tables, or None if it has none."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
