"""Registry of built-in jobs."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tablegate.plans import (
    changes,
    checks,
    deliveries,
    estimates,
    loads,
    patterns,
    reports,
    streams,
)

Job = Callable[[SparkSession, str], DataFrame]


def all_jobs() -> dict[str, Job]:
    """Return all public functions defined in the job modules, keyed by name."""
    return {
        name: function
        for module in (
            loads,
            deliveries,
            checks,
            changes,
            reports,
            estimates,
            patterns,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_job_summary(job: Job) -> str:
    return inspect.getdoc(job).splitlines()[0]
