"""Test vector search, grouping and clustering against brute-force NumPy references."""

import numpy as np
import pytest
from tastewatch.queries import recommendations
from tastewatch.queries.inputs_sql import USABLE_RATINGS
from tastewatch.sources.tables import load_table
from tests.compare import assert_same_rows, rows_of, run_sql

RATINGS_PER_USER = f"SELECT user_key, count(*) FROM {USABLE_RATINGS} GROUP BY user_key"


def load_factor_matrix(spark, dataset_dir, side):
    _, keys, features = zip(
        *sorted(rows_of(load_table(spark, dataset_dir, f"{side}_factors")))
    )
    return list(keys), np.array(features)


def make_discrete_vectors(seed, count):
    """Generate discrete vectors so scores often tie; about a third duplicate one high-norm vector and some are zero."""
    rng = np.random.default_rng(seed)
    matrix = rng.integers(-4, 5, size=(count, 4)) / 2
    matrix[rng.random(count) < 1 / 3] = [3, 3, -3, 0]
    matrix[::29] = 0
    return matrix


def assert_high_recall(top_k_df, keys, match_keys, scores):
    row_index, column_index = (
        {key: n for n, key in enumerate(axis_keys)} for axis_keys in (keys, match_keys)
    )
    top_k_scores = np.full((len(keys), 10), np.nan)
    rows = rows_of(top_k_df)
    for key, position, match_key, score in rows:
        assert abs(score - scores[row_index[key], column_index[match_key]]) < 1e-12
        top_k_scores[row_index[key], position - 1] = score
    assert len({(row[0], row[2]) for row in rows}) == len(rows) == top_k_scores.size
    assert (np.diff(top_k_scores) <= 0).all()
    assert (top_k_scores >= np.sort(scores)[:, [-10]] - 1e-9).mean() >= 0.93


def test_approx_recommendations_have_high_recall(spark, folder):
    (user_keys, user_factors), (item_keys, item_factors) = (
        load_factor_matrix(spark, folder, side) for side in ("user", "item")
    )
    assert_high_recall(
        recommendations.approx_recommendations(spark, folder),
        user_keys,
        item_keys,
        user_factors @ item_factors.T,
    )


def test_approx_neighbours_have_high_recall(spark, folder):
    keys, user_factors = load_factor_matrix(spark, folder, "user")
    keys, user_factors = [
        key for key, vector in zip(keys, user_factors) if vector.any()
    ], user_factors[user_factors.any(axis=1)]
    unit_vectors = user_factors / np.linalg.norm(user_factors, axis=1, keepdims=True)
    cosine_similarities = np.where(
        np.eye(len(keys)), -np.inf, unit_vectors @ unit_vectors.T
    )
    assert_high_recall(
        recommendations.approx_similar_users(spark, folder),
        keys,
        keys,
        cosine_similarities,
    )


def assert_cluster_quality(matrix, labels, most_left):
    assert set(labels) == set(range(8))
    centroids = np.array(
        [matrix[labels == cluster].mean(axis=0) for cluster in range(8)]
    )
    distances = np.linalg.norm(matrix[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(matrix)), labels]
    assert (assigned_distances <= distances.min(axis=1)).mean() >= 0.95
    assert (
        np.square(assigned_distances).sum()
        <= most_left * np.square(matrix - matrix.mean(axis=0)).sum()
    )
    return assigned_distances


def test_item_clusters_have_low_inertia(spark, data_dir):
    dataset_dir = str(data_dir / "sf0.01")
    keys, item_factors = load_factor_matrix(spark, dataset_dir, "item")
    assignments = {
        row.item_key: row
        for row in recommendations.cluster_items(spark, dataset_dir).collect()
    }
    distances = assert_cluster_quality(
        item_factors,
        np.array([assignments[key].cluster for key in keys]),
        most_left=0.6,
    )
    assert [assignments[key].distance for key in keys] == pytest.approx(distances)


def test_user_clusters_have_low_inertia(spark, data_dir):
    _, _, features, labels = zip(
        *rows_of(recommendations.cluster_users(spark, str(data_dir / "sf0.01")))
    )
    assert_cluster_quality(np.array(features), np.array(labels), most_left=0.8)


def test_edge_case_items_and_users_are_assigned_to_nearest_centroid(spark, awkward_dir):
    keys, item_factors = load_factor_matrix(spark, awkward_dir, "item")
    assignments = {
        row.item_key: row.cluster
        for row in recommendations.cluster_items(spark, awkward_dir).collect()
    }
    assert_cluster_quality(
        item_factors, np.array([assignments[key] for key in keys]), most_left=0.6
    )

    user_keys, rating_counts, features, labels = zip(
        *rows_of(recommendations.cluster_users(spark, awkward_dir))
    )
    assert_cluster_quality(np.array(features), np.array(labels), most_left=0.8)
    assert_same_rows(
        zip(user_keys, rating_counts), run_sql(awkward_dir, RATINGS_PER_USER)
    )
