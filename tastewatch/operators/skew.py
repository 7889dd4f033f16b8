"""Skew handling for joins and ordered windows: distributes hot keys across tasks.

Hot keys are detected from a small sample. The sample only affects partitioning: every row is processed, and
results do not depend on which rows are sampled.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastewatch.functions.hashing import explode_shards, assign_shard
from tastewatch.workspace import (
    cached,
    estimate_size_bytes,
    is_broadcastable,
    get_shuffle_partitions,
    get_max_rows_per_task,
)

SLICE_COLUMN = "_slice"

SAMPLES_PER_SLICE = 20
SLICES_PER_PARTITION = 16
# Assumed row size. Inputs estimated to fit in one slice of such rows are too small to be worth sampling.
BYTES_PER_ROW = 32
# Limits on collected and broadcast data. Any key outside the top 1,000 accounts for under 0.1% of the rows.
MAX_SALTED_KEYS = 1_000
MAX_SLICES = 50_000


class SlicedRows(NamedTuple):
    """All ``rows`` with ``SLICE_COLUMN`` added, and the ``hot_rows`` of split groups (None if no group was split)."""

    rows: DataFrame
    hot_rows: DataFrame | None


def skew_join(
    facts: DataFrame,
    *dimensions: tuple[DataFrame, str | Sequence[str]],
    how: str = "left",
) -> DataFrame:
    """Join ``facts`` to each ``(dimension, join_keys)`` in order. Dimensions should have few rows per key.

    Spark broadcasts small dimensions automatically. If the facts are small, as in a micro-batch, a semi-join prefilters
    large dimensions to reduce the shuffle. If both are large, hot keys (including null) are salted, because adaptive
    query execution does not handle skew when a dimension is an aggregate or the join feeds one. The salt is a hash of
    the fact row, so include an id in the facts or merge duplicate rows first.
    """
    joins = [
        (dimension, [keys] if isinstance(keys, str) else list(keys))
        for dimension, keys in dimensions
    ]
    hot_hashes: list[list[int]] = [[] for _ in joins]
    if not all(is_broadcastable(dimension) for dimension, _ in joins):
        if is_broadcastable(facts):
            joins = [
                (dimension.join(facts.select(*keys), keys, "left_semi"), keys)
                for dimension, keys in joins
            ]
        elif _is_large(facts):
            hot_hashes = _hot_key_hashes(facts, [keys for _, keys in joins])

    joined = facts
    for (dimension, keys), hashes in zip(joins, hot_hashes):
        if hashes:
            joined = _salted_join(
                joined, dimension, keys, how, hashes, salt_from=facts.columns
            )
        else:
            joined = joined.join(dimension, keys, how)
    return joined


def slice_hot_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> SlicedRows:
    """Split each hot group into contiguous ``order_by`` ranges with ascending slice ids. Other groups get slice 0.

    Boundaries are based on row counts rather than time intervals, so a one-second burst is split as evenly as a
    year of traffic. The keys must not be null.
    """
    sort_key = F.struct(*order_by)
    unsliced = df.withColumn(SLICE_COLUMN, F.lit(0))
    boundaries = _collect_slice_boundaries(
        df.select(*keys, sort_key.alias("_at")), keys
    )
    if boundaries is None:
        return SlicedRows(unsliced, None)

    # Unroll the binary search so Spark can compile and run it without copying the boundary array.
    sliced = unsliced.join(
        F.broadcast(df.sparkSession.createDataFrame(boundaries)), list(keys), "left"
    )
    for exponent in reversed(range(max(map(len, boundaries["_cuts"])).bit_length())):
        sliced = sliced.withColumn(
            SLICE_COLUMN,
            _binary_search_step(F.col(SLICE_COLUMN), 2**exponent, sort_key),
        )
    return SlicedRows(
        sliced.drop("_cuts"), sliced.filter("_cuts IS NOT NULL").drop("_cuts")
    )


def _salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: list[str],
    how: str,
    hot_hashes: list[int],
    salt_from: Sequence[str],
) -> DataFrame:
    """Join after salting the fact rows of hot keys and replicating their dimension rows for each salt value."""
    n_salts = 2 * get_shuffle_partitions(facts.sparkSession)
    is_hot = F.xxhash64(*keys).isin(hot_hashes)
    salted = facts.withColumn(
        "_salt", F.when(is_hot, assign_shard(n_salts, *salt_from)).otherwise(0)
    )
    # Align the join key types, because equal numbers of different types hash differently.
    dimension = dimension.withColumns(
        {name: F.col(name).cast(facts.schema[name].dataType) for name in keys}
    )
    replicated = dimension.withColumn(
        "_salt", explode_shards(F.when(is_hot, n_salts).otherwise(1))
    )
    return salted.join(replicated, [*keys, "_salt"], how).drop("_salt")


def _binary_search_step(slice_id: Column, step: int, sort_key: Column) -> Column:
    return slice_id + F.when(
        F.get("_cuts", slice_id + (step - 1)) <= sort_key, step
    ).otherwise(0)


def _is_large(df: DataFrame) -> bool:
    return (
        estimate_size_bytes(df) > get_max_rows_per_task(df.sparkSession) * BYTES_PER_ROW
    )


def _sample(df: DataFrame) -> DataFrame:
    """Sample about ``SAMPLES_PER_SLICE`` rows per slice of input."""
    return df.sample(
        fraction=min(1.0, SAMPLES_PER_SLICE / get_max_rows_per_task(df.sparkSession)),
        seed=0,
    )


def _hot_key_hashes(
    facts: DataFrame, key_sets: Sequence[Sequence[str]]
) -> list[list[int]]:
    """For each set of join keys, return the hashes of values estimated to have more rows than fit in one slice."""
    hashes = F.posexplode(F.array(*(F.xxhash64(*keys) for keys in key_sets))).alias(
        "key", "hash"
    )
    counts = _sample(facts).select(hashes).groupBy("key", "hash").count()
    hot_keys = (
        counts.filter(F.col("count") > SAMPLES_PER_SLICE)
        .orderBy(F.desc("count"))
        .limit(MAX_SALTED_KEYS)
        .collect()
    )
    return [
        [row.hash for row in hot_keys if row.key == index]
        for index in range(len(key_sets))
    ]


def _collect_slice_boundaries(df: DataFrame, keys: Sequence[str]) -> pa.Table | None:
    """Return each hot group's sorted boundaries as ``_cuts``, collected once so all tasks use the same values."""
    if not _is_large(df):
        return None
    target_samples = SAMPLES_PER_SLICE * min(
        MAX_SLICES, SLICES_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    )
    with cached(_sample(df)) as sample:
        n_sampled = sample.count()
        if n_sampled <= SAMPLES_PER_SLICE:
            return None
        boundaries = (
            sample.sample(fraction=min(1.0, target_samples / n_sampled), seed=1)
            .withColumn(
                "_place", F.row_number().over(Window.partitionBy(*keys).orderBy("_at"))
            )
            .filter(F.col("_place") % SAMPLES_PER_SLICE == 0)
            .groupBy(*keys)
            .agg(F.sort_array(F.collect_set("_at")).alias("_cuts"))
            .toArrow()
        )
    return boundaries if boundaries.num_rows else None
