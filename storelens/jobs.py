"""Job registry. A job is a public function in a job module whose first parameters are `(spark, input_dir)`."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from storelens.plans.ingestion import (
    behavior,
    daily_run,
    expiry,
    feeds,
    rebuilding,
    warehouse,
)
from storelens.plans.insights import marketing, models, orders, search
from storelens.plans.monitoring import collection, ledger, privacy, responses
from storelens.plans.reporting import coverage, documents, friction, kpis
from storelens.streaming import behavior as behavior_streams
from storelens.streaming import feeds as feed_streams

Job = Callable[..., DataFrame]


def _discover_jobs(*modules: ModuleType) -> dict[str, Job]:
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "input_dir"]
    }


GROUPS = {
    "loading": _discover_jobs(
        daily_run, feeds, behavior, warehouse, expiry, rebuilding
    ),
    "reporting": _discover_jobs(documents, kpis, coverage, friction),
    "monitoring": _discover_jobs(collection, responses, ledger, privacy),
    "insights": _discover_jobs(orders, marketing, search, models),
    "streaming": _discover_jobs(feed_streams, behavior_streams),
}
JOBS = {name: job for group in GROUPS.values() for name, job in group.items()}


def summary(job: Job) -> str:
    """Return the first line of a job's docstring."""
    return inspect.getdoc(job).splitlines()[0]
