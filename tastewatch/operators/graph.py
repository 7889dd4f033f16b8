"""Connected components and k-core of the bipartite user-item rating graph."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastewatch.functions.hashing import assign_shard
from tastewatch.kernels.graphs import label_components, peel_low_degree_nodes
from tastewatch.operators.ratings import (
    ENTITY_KEYS,
    PAIR_KEYS,
    SIDES,
    explode_by_side,
    select_side,
    filter_usable,
)
from tastewatch.operators.skew import skew_join
from tastewatch.workspace import materialize, get_max_rows_per_task

# Nodes with a degree below this multiple of the minimum are candidates for cascading removal within a task.
LOW_DEGREE_FACTOR = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, label)`` for the nodes of edges ``(a, b)``. The label is an arbitrary node of the component.

    Each iteration contracts every node into the neighbour with the smallest hash, which shrinks any graph, including
    long paths, by a constant factor on average (Bögeholz, Brand and Todor, "In-database connected component
    analysis"). Once the remaining edges fit in a single task, they are labelled in memory.
    """
    edges = materialize(edges.select("a", "b"))
    contractions: list[DataFrame] = []
    while edges.count() > get_max_rows_per_task(edges.sparkSession):
        # Include both edge directions and a self-loop for every node.
        adjacency = edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, near)")
        representative = F.min_by("near", F.xxhash64(F.lit(len(contractions)), "near"))
        contraction = materialize(
            adjacency.groupBy("node").agg(representative.alias("merged"))
        )
        relabelled = skew_join(
            edges,
            (contraction.toDF("a", "new_a"), "a"),
            (contraction.toDF("b", "new_b"), "b"),
        )
        remaining_edges = relabelled.filter("new_a != new_b").selectExpr(
            "least(new_a, new_b) AS a", "greatest(new_a, new_b) AS b"
        )
        edges = materialize(remaining_edges.distinct())
        contractions.append(contraction)

    node_type = edges.schema["a"].dataType.simpleString()
    labels = edges.groupBy().applyInArrow(
        label_components, f"node {node_type}, label {node_type}"
    )
    for contraction in reversed(contractions):
        joined = skew_join(contraction, (labels.toDF("merged", "label"), "merged"))
        labels = joined.select("node", F.coalesce("label", "merged").alias("label"))
    return materialize(labels)


def build_rating_edges(ratings: DataFrame) -> DataFrame:
    """Return the distinct ``(user_key, item_key)`` pairs of the usable ratings, materialized for reuse."""
    return materialize(filter_usable(ratings).select(*PAIR_KEYS).distinct())


def find_rating_components(ratings: DataFrame) -> DataFrame:
    """Return each connected user and item with its component id (the smallest user key) and component size."""
    edges = build_rating_edges(ratings)
    # Contract each item into one of its raters first, which leaves a smaller user-only graph.
    representatives = materialize(
        edges.groupBy("item_key").agg(F.min("user_key").alias("node"))
    )
    user_edges = (
        skew_join(edges, (representatives, "item_key"))
        .selectExpr("user_key AS a", "node AS b")
        .distinct()
    )
    labels = connected_components(user_edges)
    users = labels.selectExpr("'user' AS side", "node AS entity_key", "label")
    items = skew_join(representatives, (labels, "node")).selectExpr(
        "'item' AS side", "item_key AS entity_key", "label"
    )
    members = users.union(items)
    is_user = F.col("side") == "user"
    components = members.groupBy("label").agg(
        F.min(F.when(is_user, F.col("entity_key"))).alias("component"),
        F.count_if(is_user).alias("n_users"),
        F.count_if(~is_user).alias("n_items"),
    )
    return skew_join(members, (components, "label")).drop("label")


def find_k_core(ratings: DataFrame, min_degree: int = 10) -> DataFrame:
    """Find the largest subgraph of users and items in which every node has at least ``min_degree`` edges.

    Returns ``(side, entity_key, n_core, n_links)``. Each pass removes nodes below the minimum and decrements their
    neighbours' degrees. Tasks also peel low-degree nodes locally, so long removal cascades take few passes.
    """
    degree = F.col("n_core")
    is_below_min = degree < min_degree
    is_low_degree = degree < LOW_DEGREE_FACTOR * min_degree
    edges = build_rating_edges(ratings)
    core = materialize(
        explode_by_side(edges)
        .groupBy(*ENTITY_KEYS)
        .agg(F.count("*").alias("n_core"), F.count("*").alias("n_links"))
    )
    while True:
        n_below_min, low_degree_sum = core.agg(
            F.count_if(is_below_min), F.sum(F.when(is_low_degree, degree))
        ).first()
        if not n_below_min:
            return core
        n_tasks = (
            math.ceil(low_degree_sum / 2 / get_max_rows_per_task(edges.sparkSession))
            or 1
        )
        peeled = _peel_locally(edges, core.filter(is_low_degree), min_degree, n_tasks)
        removed_nodes = materialize(
            core.filter(is_below_min).select(*ENTITY_KEYS).union(peeled)
        )
        remaining = core.join(removed_nodes, list(ENTITY_KEYS), "left_anti").join(
            _count_removed_edges(edges, removed_nodes), list(ENTITY_KEYS), "left"
        )
        core = materialize(
            remaining.withColumn("n_core", degree - F.zeroifnull("n_lost")).drop(
                "n_lost"
            )
        )


def _count_removed_edges(edges: DataFrame, removed_nodes: DataFrame) -> DataFrame:
    """Count each node's edges to ``removed_nodes``, returning ``(side, entity_key, n_lost)``."""
    bidirectional_expr = """stack(2, 'user', user_key, 'item', item_key,
                            'item', item_key, 'user', user_key) AS (side, entity_key, other_side, other_key)"""
    removed_edges = skew_join(
        edges.selectExpr(bidirectional_expr),
        (removed_nodes, ENTITY_KEYS),
        how="left_semi",
    )
    return (
        removed_edges.groupBy("other_side", "other_key")
        .count()
        .toDF(*ENTITY_KEYS, "n_lost")
    )


def _peel_locally(
    edges: DataFrame, low_degree_nodes: DataFrame, min_degree: int, n_tasks: int
) -> DataFrame:
    """Return the low-degree nodes that each task can rule out of the k-core using only its shard of their edges."""
    degree_lookups = (
        (
            select_side(
                low_degree_nodes, side, F.col("n_core").alias(f"{side}_degree")
            ),
            f"{side}_key",
        )
        for side in SIDES
    )
    shards = (
        skew_join(edges, *degree_lookups, how="inner")
        .withColumn("task", assign_shard(n_tasks, "user_key"))
        .groupBy("task")
    )
    return shards.applyInArrow(
        lambda shard: peel_low_degree_nodes(min_degree, shard),
        "side string, entity_key string",
    )
