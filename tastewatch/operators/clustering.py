"""K-means clustering of user or item vectors."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastewatch.functions.vectors import distance, mean_vector
from tastewatch.operators.splits import SEED
from tastewatch.operators.vector_index import Vectors
from tastewatch.workspace import cached, materialize

N_CLUSTERS = 8
MAX_ITERATIONS = 20
VECTORS_PER_PARTITION = 25_000


@dataclass(frozen=True)
class Clustering:
    """Clustering result: ``members`` is ``(key, cluster, distance)``; ``centres`` is ``(cluster, size, centre)``."""

    members: DataFrame
    centres: DataFrame


def cluster_vectors(
    vectors: Vectors, n_clusters: int = N_CLUSTERS, seed: int = SEED
) -> Clustering:
    """Assign vectors to ``n_clusters`` non-empty clusters, or one per distinct vector if there are fewer.

    K-means may leave clusters empty. Each one is reseeded with the vector farthest from its assigned centroid.
    """
    if n_clusters < 2:
        raise ValueError(f"clustering needs at least 2 clusters, got {n_clusters}")
    assignments = _assign_kmeans_labels(vectors, n_clusters, seed)
    while True:
        centroids = _collect_centroids(assignments, vectors.rank)
        members = assignments.join(F.broadcast(centroids), "label")
        members = members.withColumn("distance", distance("vector", "centre"))
        centroid_rows = centroids.collect()
        if len(centroid_rows) == n_clusters or not any(
            centroid.is_mixed for centroid in centroid_rows
        ):
            return Clustering(
                members.select("key", "cluster", "distance"),
                centroids.select("cluster", "size", "centre"),
            )
        outlier = (
            members.filter("is_mixed").orderBy(F.desc("distance"), "id").first().vector
        )
        new_label = max(centroid.label for centroid in centroid_rows) + 1
        is_outlier = F.col("vector") == F.lit(outlier)
        assignments = assignments.withColumn(
            "label", F.when(is_outlier, new_label).otherwise(F.col("label"))
        )


def _assign_kmeans_labels(vectors: Vectors, n_clusters: int, seed: int) -> DataFrame:
    """Add ``label``. Points are partitioned and sorted by id, so the result is independent of the input layout."""
    n_partitions = max(1, math.ceil(vectors.count / VECTORS_PER_PARTITION))
    # The block solver, which MLlib would pick, fails if there are fewer distinct vectors than clusters.
    k_means = KMeans(
        k=n_clusters,
        seed=seed,
        maxIter=MAX_ITERATIONS,
        solver="row",
        predictionCol="label",
    )
    partitioned = vectors.rows.repartition(n_partitions, "id").sortWithinPartitions(
        "id"
    )
    with cached(
        partitioned.withColumn("features", array_to_vector("vector"))
    ) as points:
        if points.isEmpty():
            return points.withColumn("label", F.lit(0))
        return materialize(k_means.fit(points).transform(points).drop("features"))


def _collect_centroids(assignments: DataFrame, rank: int) -> DataFrame:
    """Collect one centroid per used label, with consecutive ``cluster`` ids. ``is_mixed`` means its vectors differ."""
    vector_hash = F.xxhash64("vector")
    summaries = assignments.groupBy("label").agg(
        F.count("*").alias("size"),
        mean_vector("vector", rank).alias("centre"),
        (F.min(vector_hash) < F.max(vector_hash)).alias("is_mixed"),
    )
    summary_table = summaries.toArrow()
    labels = F.lit(sorted(summary_table["label"].to_pylist())).cast("array<int>")
    cluster = (F.array_position(labels, F.col("label")) - 1).cast("int")
    return assignments.sparkSession.createDataFrame(summary_table).withColumn(
        "cluster", cluster
    )
