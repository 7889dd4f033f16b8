"""Registry of queries and their reference SQL, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tastewatch.queries import (
    latencies,
    latencies_sql,
    models,
    models_sql,
    ratings,
    ratings_sql,
    recommendations,
    recommendations_sql,
    streams,
    streams_sql,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (ratings, models, recommendations, latencies, streams)
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}

SQL: dict[str, str] = {
    name.lower(): statement
    for module in (
        ratings_sql,
        models_sql,
        recommendations_sql,
        latencies_sql,
        streams_sql,
    )
    for name, statement in vars(module).items()
    if name.lower() in QUERIES
}
