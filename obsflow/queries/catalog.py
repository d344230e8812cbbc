"""Look up the predefined queries and their reference SQL by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from obsflow.queries import (
    climate,
    curation,
    estimates,
    jobs,
    modelling,
    network,
    quality,
    runs,
    steps,
    streams,
    yearly,
)

Query = Callable[[SparkSession, str], DataFrame]

TOPICS = (
    jobs,
    yearly,
    runs,
    curation,
    quality,
    climate,
    network,
    estimates,
    modelling,
    streams,
    steps,
)

_SQL_FOLDER = resources.files("obsflow.queries") / "sql"


def get_all_queries() -> dict[str, Query]:
    """Return all public functions of the ``TOPICS`` modules, keyed by name in definition order."""
    return {
        name: member
        for module in TOPICS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def has_sql(name: str) -> bool:
    """Return whether the query has reference SQL. Estimates and ML models have no fixed result, so they have none."""
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def with_shared_terms(select_sql: str) -> str:
    """Build a DuckDB statement from a ``SELECT`` that may reference the tables defined in ``shared_terms.sql``."""
    return f"{(_SQL_FOLDER / 'shared_terms.sql').read_text()}\nSELECT * FROM (\n{select_sql}\n)"


def get_sql(name: str) -> str:
    """Return the query's DuckDB SQL over views of the data folder's tables. It is written for clarity, not speed."""
    return with_shared_terms((_SQL_FOLDER / f"{name}.sql").read_text())
