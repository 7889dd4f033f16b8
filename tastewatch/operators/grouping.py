"""Single-linkage grouping of vectors by cosine similarity, without generating a row for every similar pair.

Every vector starts in its own component (the ``family`` column). Tasks compare nearby vectors and emit just enough
edges to span the linked components, which a connected components pass then merges.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastewatch.kernels.routing import blocks_that_could_link, starting_blocks
from tastewatch.kernels.scoring import link_families
from tastewatch.operators.graph import connected_components
from tastewatch.operators.ordered import with_global_row_number
from tastewatch.operators.skew import skew_join
from tastewatch.operators.vector_index import (
    Probes,
    VectorIndex,
    Vectors,
    as_single_block,
)
from tastewatch.workspace import materialize


def find_similarity_groups(vectors: Vectors, threshold: float) -> DataFrame:
    """Return ``(key, group_id, group_size)``, linking vectors whose cosine similarity is at least ``threshold``.

    ``group_id`` is the smallest id in the group. Zero vectors are never linked.
    """
    if not -1 <= threshold <= 1:
        raise ValueError(f"a cosine lies between -1 and 1, got {threshold}")
    unit_vectors = vectors.directions().rows
    deduplicated = materialize(
        unit_vectors.groupBy("vector").agg(F.min("id").alias("id"))
    )
    singletons = Vectors(
        deduplicated.selectExpr("id", "vector", "id AS family", "0L AS tier"),
        vectors.rank,
        deduplicated.count(),
    )
    components = _find_similarity_components(singletons, threshold).rows.select(
        "vector", "family"
    )

    assignments = skew_join(unit_vectors, (components, "vector")).select("id", "family")
    labelled = vectors.rows.join(assignments, "id", "left").select(
        "id", "key", F.coalesce("family", "id").alias("family")
    )
    labelled = materialize(labelled)
    groups = labelled.groupBy("family").agg(
        F.min("id").alias("group_id"), F.count("*").alias("group_size")
    )
    return skew_join(labelled, (groups, "family")).select(
        "key", "group_id", "group_size"
    )


def _find_similarity_components(vectors: Vectors, threshold: float) -> Vectors:
    """Label components. With multiple blocks, a cheap pass finds large ones so the full pass can skip pairs within them."""
    if vectors.fit_one_block:
        return _merge_components(
            vectors,
            Probes.to_single_block(vectors),
            as_single_block(vectors),
            threshold,
        )
    index = VectorIndex.build(vectors)
    initial_probes = index.route(vectors, partial(starting_blocks, 2))
    vectors = _with_component_tiers(
        _merge_components(vectors, initial_probes, index.members, threshold)
    )
    index = VectorIndex.build(vectors)
    candidate_probes = index.route(vectors, partial(blocks_that_could_link, threshold))
    return _merge_components(vectors, candidate_probes, index.members, threshold)


def _merge_components(
    vectors: Vectors, probes: Probes, members: DataFrame, threshold: float
) -> Vectors:
    edges = probes.visit(
        members, partial(link_families, threshold), "a bigint, b bigint"
    )
    labels = connected_components(edges).withColumnRenamed("node", "family")
    merged = skew_join(vectors.rows, (labels, "family")).withColumn(
        "family", F.coalesce("label", "family")
    )
    return vectors.with_rows(merged.drop("label"))


def _with_component_tiers(vectors: Vectors) -> Vectors:
    """Assign each component larger than ``shard_rows`` its own tier, numbered from 1. All others get tier 0."""
    rows = vectors.rows.drop("tier")
    large_components = (
        rows.groupBy("family")
        .count()
        .filter(F.col("count") > vectors.shard_rows)
        .select("family")
    )
    tiered = skew_join(
        rows, (with_global_row_number(large_components, ["family"], "tier"), "family")
    ).fillna({"tier": 0})
    return vectors.with_rows(materialize(tiered))
