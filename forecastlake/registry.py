"""Registry of built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from forecastlake.jobs import queries as jobs
from forecastlake.models import queries as models
from forecastlake.plans import queries as reports
from forecastlake.streaming import queries as streams

Query = Callable[[SparkSession, str], DataFrame]

GROUPS = {"jobs": jobs, "streams": streams, "reports": reports, "models": models}


def get_group_queries(group: str) -> dict[str, Query]:
    """Return the public functions of a module in `GROUPS`. Each takes ``(spark, data_dir)``."""
    module = GROUPS[group]
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def get_all_queries() -> dict[str, Query]:
    """Return the queries from all groups, keyed by name."""
    return {
        name: query
        for group in GROUPS
        for name, query in get_group_queries(group).items()
    }
