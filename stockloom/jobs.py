"""Registry of runnable jobs, by subject area and name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from stockloom.plans import (
    dashboard_set,
    dashboards,
    exploration,
    forecasting,
    ledger,
    promotions,
    quality,
    refresh,
    replenishment,
    reports,
    star,
    stock,
    streams,
    suppliers,
    uploads,
    warehouse,
)

Job = Callable[..., DataFrame]

# Ordered from upstream to downstream.
AREAS = (
    quality,
    uploads,
    warehouse,
    star,
    reports,
    dashboards,
    stock,
    suppliers,
    promotions,
    ledger,
    exploration,
    forecasting,
    replenishment,
    streams,
    dashboard_set,
    refresh,
)


def discover_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the jobs a module defines: public functions whose first parameters are ``spark`` and ``data_dir``."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


def accepts(job: Job, parameter: str) -> bool:
    """Return whether a job accepts the named parameter, such as ``output_dir`` or ``limits``."""
    return parameter in inspect.signature(job).parameters


JOBS = {name: job for area in AREAS for name, job in discover_jobs(area).items()}
