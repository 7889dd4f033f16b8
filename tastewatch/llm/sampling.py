"""Deterministic, size-limited sampling for model fitting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastewatch.functions.hashing import assign_shard


def draw(df: DataFrame, limit: int, *key_cols: Column | str) -> DataFrame:
    """Sample up to ``limit`` rows by a hash of ``key_cols``, so the result is independent of partitioning.

    The rows are downsampled first. Otherwise every partition would send ``limit`` rows to a single task.
    """
    downsampled = df.filter(
        assign_shard(max(1, df.count() // (2 * limit)), *key_cols) == 0
    )
    return downsampled.orderBy(F.xxhash64(*key_cols)).limit(limit)
