"""Approximate nearest neighbour search by inner product, using a forest of random-projection trees.

The trees are built from a bounded sample and broadcast. Each vector is assigned to one leaf per tree, and each query
is routed to the leaves selected by a priority queue over all trees. Spark cogroups vectors and queries, tasks compute
exact scores, and the top results are merged per query. The number of leaves to search is tuned to reach the target
recall on a sample of queries, using brute-force results as ground truth.

Both tables need ``vec_id`` and ``embedding``; other columns are ignored. Rows are excluded if the id is null, or if the
vector is null, zero, not of the most common dimension, or has a null or non-finite component. For duplicate ids, the
minimum vector is kept. Ties are broken by the smaller id, and a query never matches its own id. Empty input returns
an empty result.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastewatch.functions.hashing import explode_shards, assign_shard
from tastewatch.kernels.arrays import to_matrix, values
from tastewatch.llm.kernels import broadcast
from tastewatch.llm.kernels.forest import Forest
from tastewatch.llm.kernels.reranking import (
    PartitionLayout,
    place_vectors,
    rerank_cell,
    route_queries,
    scan_all,
)
from tastewatch.llm.sampling import draw
from tastewatch.llm.steps import stored
from tastewatch.operators.ordered import top_k
from tastewatch.workspace import get_default_parallelism, create_literal_df, materialize

log = logging.getLogger(__name__)

RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
PARTIAL_SCHEMA = "query_id long, vec_ids array<long>, scores array<double>"
MIN_SAMPLES_PER_LEAF = 16


@dataclass(frozen=True)
class ForestSettings:
    """Forest parameters and per-process memory limits.

    ``sample_numbers`` is the total number of components in the training sample: by default, 65,536 vectors of 64
    dimensions. It also caps the forest size, so leaves exceed ``leaf_size`` for very large tables. ``n_probes`` queries
    are used to tune for the target ``recall``. Each task scores about ``task_numbers`` components of indexed vectors
    against the same number of query components.
    """

    n_trees: int = 16
    leaf_size: int = 256
    recall: float = 0.97
    n_probes: int = 256
    sample_numbers: int = 2**22
    task_numbers: int = 2**21
    seed: int = 0


@stored
def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's approximate top ``k``, or all vectors if fewer."""
    if k < 1:
        raise ValueError("k must be positive")
    length_counts = (
        _select_valid_vectors(vectors).groupBy(F.size("vector").alias("length")).count()
    )
    most_common = length_counts.orderBy(F.desc("count"), "length").first()
    n_dimensions = most_common.length if most_common else 0
    valid_queries = materialize(_deduplicate_vectors(queries, n_dimensions))
    if valid_queries.isEmpty():
        return create_literal_df(vectors.sparkSession, [], RESULT_SCHEMA)
    # Identical vectors tie, so only the first k can appear in a result. Keep one extra in case one is the query itself.
    index_vectors = materialize(
        top_k(
            _deduplicate_vectors(vectors, n_dimensions), ["vector"], ["id"], k + 1
        ).drop("position")
    )
    layout = _build_index(index_vectors, n_dimensions, settings)
    n_leaves = _tune_search_leaves(
        layout.forest, valid_queries, index_vectors, k, settings
    )
    log.info(
        "searching %d of %d leaves for a recall of %g",
        n_leaves,
        len(layout.n_cells),
        settings.recall,
    )
    return _merge_top_k(
        _search_cells(
            layout,
            valid_queries,
            index_vectors,
            k,
            n_leaves,
            max(1, settings.task_numbers // n_dimensions),
        ),
        k,
    )


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    vector = F.col("embedding")
    # NaN is greater than infinity in Spark.
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < math.inf, F.lit(False))
    )
    valid_rows = df.filter(
        F.col("vec_id").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    )
    return valid_rows.select(
        F.col("vec_id").cast("long").alias("id"), vector.alias("vector")
    )


def _deduplicate_vectors(df: DataFrame, n_dimensions: int) -> DataFrame:
    return (
        _select_valid_vectors(df)
        .filter(F.size("vector") == n_dimensions)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


def _norm(vector_col: str) -> Column:
    return F.aggregate(vector_col, F.lit(0.0), lambda acc, x: F.hypot(acc, x))


def _build_index(
    vectors: DataFrame, n_dimensions: int, settings: ForestSettings
) -> PartitionLayout:
    n_rows, max_norm = vectors.agg(F.count("*"), F.max(_norm("vector"))).first()
    sample_size = max(MIN_SAMPLES_PER_LEAF, settings.sample_numbers // n_dimensions)
    sample = to_matrix(
        draw(vectors, sample_size, "id", F.lit(settings.seed))
        .select("vector")
        .toArrow()["vector"]
    )
    n_leaves = min(2 * n_rows / settings.leaf_size, len(sample) / MIN_SAMPLES_PER_LEAF)
    forest = Forest.grow(
        sample,
        max_norm,
        settings.n_trees,
        int(math.log2(max(1, n_leaves))),
        settings.seed,
    )
    return PartitionLayout.of(
        forest, settings.task_numbers / n_dimensions * len(sample) / n_rows
    )


def _tune_search_leaves(
    forest: Forest,
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    settings: ForestSettings,
) -> int:
    """Return the number of leaves to search to reach the target recall on the probe queries."""
    probes = draw(queries, settings.n_probes, "id", F.lit(settings.seed + 1)).toArrow()
    exact_top_k = _merge_top_k(
        vectors.mapInArrow(partial(scan_all, k, probes), PARTIAL_SCHEMA), k
    )
    ground_truth = (
        vectors.join(F.broadcast(exact_top_k), F.col("id") == F.col("vec_id"))
        .select("query_id", "vector")
        .toArrow()
    )
    if not ground_truth.num_rows:
        return forest.n_trees
    query_ids = values(ground_truth["query_id"])
    neighbours = to_matrix(ground_truth["vector"])
    probe_pairs = zip(values(probes["id"]), to_matrix(probes["vector"]))
    leaves_needed = [
        n
        for query_id, query in probe_pairs
        for n in forest.leaves_until(query, neighbours[query_ids == query_id])
    ]
    return max(
        forest.n_trees,
        int(np.quantile(leaves_needed, settings.recall, method="higher")),
    )


def _search_cells(
    layout: PartitionLayout,
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    n_leaves: int,
    rows_per_task: int,
) -> DataFrame:
    """Return each query's top ``k`` per cell. In skewed cells, queries are salted and vectors replicated per salt."""
    spark = vectors.sparkSession
    broadcast_layout = broadcast(spark, layout)
    assigned_schema = (
        f"cell long, leaf long, id long, vector {dict(vectors.dtypes)['vector']}"
    )
    routed_schema = f"cell long, leaves array<long>, id long, vector {dict(queries.dtypes)['vector']}"
    assigned_vectors = vectors.withColumn("salt", F.xxhash64("id")).mapInArrow(
        partial(place_vectors, broadcast_layout), assigned_schema
    )
    repartitioned_queries = queries.repartition(
        max(get_default_parallelism(spark), math.ceil(queries.count() / rows_per_task))
    )
    routed_queries = materialize(
        repartitioned_queries.mapInArrow(
            partial(route_queries, broadcast_layout, n_leaves, k), routed_schema
        )
    )

    salt_counts = routed_queries.groupBy("cell").agg(
        F.ceil(F.count("*") / rows_per_task).alias("n_turns")
    )
    skewed_cells = materialize(salt_counts.filter("n_turns > 1"))
    n_salts = F.coalesce("n_turns", F.lit(1))
    replicated_vectors = (
        assigned_vectors.join(skewed_cells, "cell", "left")
        .withColumn("turn", explode_shards(n_salts))
        .drop("n_turns")
    )
    salted_queries = (
        routed_queries.join(skewed_cells, "cell", "left")
        .withColumn("turn", assign_shard(n_salts, "id"))
        .drop("n_turns")
    )
    cogrouped = replicated_vectors.groupBy("cell", "turn").cogroup(
        salted_queries.groupBy("cell", "turn")
    )
    return cogrouped.applyInArrow(
        lambda vectors, queries: rerank_cell(k, vectors, queries), PARTIAL_SCHEMA
    )


def _merge_top_k(partial_results: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` candidates. A candidate found by several trees ties with itself and is kept once."""
    candidates = partial_results.select(
        "query_id", F.inline(F.arrays_zip("vec_ids", "scores")).alias("vec_id", "score")
    )
    rank = F.dense_rank().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return (
        candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(F.col("rank") <= k)
        .distinct()
    )
