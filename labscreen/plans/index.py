"""Registry of the predefined queries, keyed by name."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from labscreen.plans import (
    audits,
    databases,
    loads,
    models,
    reports,
    sql_files,
    statistics,
    steps,
    streams,
    timelines,
    workbooks,
)

_MODULES = (
    *(reports, loads, workbooks, sql_files, databases),
    *(audits, timelines, statistics, models, streams, steps),
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the plan modules, keyed by name."""
    return {
        name: member
        for module in _MODULES
        for name, member in vars(module).items()
        if getattr(member, "__module__", None) == module.__name__
        and not name.startswith("_")
    }
