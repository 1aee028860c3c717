"""Built-in jobs for a single source database, whose tables are described in `rowtide.jobs.ledger`.

Every job takes a SparkSession and the data directory, and returns a DataFrame. All other parameters are
optional. Jobs that persist output write it to `out`, which defaults to a new path under `spark.checkpoint.dir`.

`sql/` contains a reference query for each job that can be expressed in SQL. The queries use the
DuckDB dialect and share no logic with the jobs; the tests compare their results.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame

from rowtide.jobs import (
    feeds,
    history,
    landing,
    live_tables,
    monitoring,
    planning,
    replicas,
    streams,
)


def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs, keyed by name."""
    return {
        name: function
        for module in (
            feeds,
            streams,
            live_tables,
            planning,
            landing,
            replicas,
            history,
            monitoring,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def expected_sql() -> dict[str, str]:
    """Return the reference queries, keyed by job name. Each gives the expected result for default parameters."""
    files = sorted(
        resources.files(__name__).joinpath("sql").iterdir(), key=lambda file: file.name
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in files
    }
