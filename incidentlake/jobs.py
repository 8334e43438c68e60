"""Registry of the ready-to-run jobs, by name, for the command line."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from incidentlake.plans import (
    alert_reports, cache_jobs, document_jobs, feed_jobs, log_jobs, page_jobs, stream_jobs,
)

Job = Callable[[SparkSession, str], DataFrame]


def all_jobs() -> dict[str, Job]:
    """Every job taking ``(spark, root)``, keyed by its name."""
    modules = [alert_reports, document_jobs, feed_jobs, cache_jobs, log_jobs, page_jobs, stream_jobs]
    jobs: dict[str, Job] = {}
    for module in modules:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                jobs[name] = fn
    return jobs
