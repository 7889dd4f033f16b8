"""Key hashes and reproducible random draws."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tastewatch.functions.columns import as_column


def string_hash(key: Column | str) -> Column:
    """Return the JVM's 32-bit string hash (a base-31 polynomial over UTF-16 code units), or 0 for null."""
    return F.reflect(
        F.lit("java.util.Objects"), F.lit("hashCode"), as_column(key)
    ).cast("int")


def uniform_draw(row_id: Column | str, seed: int, salt: str) -> Column:
    """Return a deterministic uniform value in [0, 1) that is stable across task retries and repartitioning.

    Different salts give independent draws, so fold assignment is not correlated with the train/test split.
    """
    hash_value = F.xxhash64(F.lit(salt), F.lit(seed), as_column(row_id))
    return F.shiftrightunsigned(hash_value, 11) / float(1 << 53)


def assign_shard(n_shards: Column | int, *cols: Column | str) -> Column:
    """Hash ``cols`` to a shard from 0 to ``n_shards - 1``. A recomputed task assigns the same shard."""
    return F.pmod(F.xxhash64(*cols), F.lit(n_shards)).cast("int")


def explode_shards(n_shards: Column | int) -> Column:
    """Replicate a row for each shard that :func:`assign_shard` can return."""
    return F.explode(F.sequence(F.lit(0), F.lit(n_shards).cast("int") - 1))
