"""Recommendation, nearest-neighbour and clustering queries."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tastewatch.operators import evaluation, recommend
from tastewatch.operators.co_rating import find_jaccard_neighbours
from tastewatch.operators.grouping import find_similarity_groups
from tastewatch.operators.matching import APPROXIMATE
from tastewatch.operators.training import TrainingSet
from tastewatch.operators.vector_index import Vectors
from tastewatch.plans.end_to_end import recommend_from_text
from tastewatch.plans.recommender import (
    RecommendationLists,
    export,
    export_for_serving,
    segment,
)
from tastewatch.queries.inputs import (
    load_rated_pairs,
    restore_rating_files,
    load_stored_model,
    load_stored_vectors,
)
from tastewatch.sources.external import CATALOG_FORMAT, Connector
from tastewatch.sources.tables import load_table
from tastewatch.workspace import create_scratch_folder

# Cosine similarity at or above which two items are nearly indistinguishable to the model.
NEAR_DUPLICATE_THRESHOLD = 0.99


def text_to_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Import the rating text files, tune a model and publish each user's top 10 recommendations."""
    recs_table = recommend_from_text(
        spark,
        restore_rating_files(spark, sf_dir),
        create_scratch_folder(spark, "product"),
    )
    return recs_table.read().drop("revision")


def publish_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish each user's top 10 items from the stored model and return the serving table."""
    recommendations = RecommendationLists(spark, create_scratch_folder(spark, "lists"))
    recommendations.publish(load_stored_model(spark, sf_dir))
    return recommendations.table.read().drop("revision")


def export_serving_tables(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the stored model and its recommendations twice to a new catalog database, then read them back via SQL."""
    database = f"serving_{uuid4().hex}"
    folder = create_scratch_folder(spark, "serving")
    spark.sql(f"CREATE DATABASE {database} LOCATION {{folder}}", folder=folder)
    model = load_stored_model(spark, sf_dir)
    for _ in range(2):
        export_for_serving(model, Connector(CATALOG_FORMAT, {"path": folder}), database)
    return spark.sql(
        f"""SELECT 'user' AS side, user_key AS entity_key, user_id AS entity_id, features, top_items
            FROM {database}.user_vectors FULL JOIN {database}.top_items USING (user_key)
            UNION ALL
            SELECT 'item', item_key, item_id, features, NULL FROM {database}.item_vectors"""
    )


def unseen_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each user's top 10 items, excluding those they have already rated."""
    return recommend.top_items(
        load_stored_model(spark, sf_dir), seen=load_table(spark, sf_dir, "ratings")
    )


def approx_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each user's approximate top 10 items by scoring a pruned candidate set."""
    return recommend.top_items(load_stored_model(spark, sf_dir), pruning=APPROXIMATE)


def item_audiences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each item's top 10 users by predicted rating."""
    return recommend.top_users(load_stored_model(spark, sf_dir))


def cold_user_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Recommend the 10 highest-rated unseen items to cold-start users, who have no factor vector."""
    rated_pairs = load_rated_pairs(spark, sf_dir)
    users = rated_pairs.select("user_key").dropna().distinct()
    cold_users = users.join(
        load_table(spark, sf_dir, "user_factors"), "user_key", "left_anti"
    )
    return recommend.popular_unseen_items(
        cold_users, load_table(spark, sf_dir, "ratings"), rated_pairs
    )


def refresh_recommendations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Refresh the published unseen-item recommendations from the feed. Only stale lists get a new revision."""
    model = load_stored_model(spark, sf_dir)
    ratings = load_table(spark, sf_dir, "ratings")
    recommendations = RecommendationLists(spark, create_scratch_folder(spark, "lists"))
    recommendations.publish(model, seen=ratings)
    recommendations.refresh(model, ratings, load_table(spark, sf_dir, "new_ratings"))
    return recommendations.table.read()


def ranking_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute ranking metrics for each user's top 10 against the items they later liked."""
    liked_items = evaluation.liked_items(load_table(spark, sf_dir, "new_ratings"))
    model = load_stored_model(spark, sf_dir).for_users(liked_items)
    metrics = evaluation.list_quality(
        recommend.top_items(model), liked_items, recommend.LIST_LENGTH
    )
    return metrics.join(
        load_table(spark, sf_dir, "user_factors"), "user_key", "left_semi"
    )


def recommendation_exposure(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the number of recommendation lists each item appears in, alongside its rating count."""
    model = load_stored_model(spark, sf_dir)
    return recommend.exposure(
        recommend.top_items(model), model, load_table(spark, sf_dir, "ratings")
    )


def similar_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each item's 10 nearest neighbours by cosine similarity."""
    return recommend.most_similar(
        load_stored_vectors(spark, sf_dir, "item"), "item_key"
    )


def approx_similar_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each user's 10 approximate nearest neighbours, comparing only vectors with a similar direction."""
    return recommend.most_similar(
        load_stored_vectors(spark, sf_dir, "user"), "user_key", pruning=APPROXIMATE
    )


def co_rated_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each item's 10 nearest neighbours by Jaccard similarity of their raters. No model is required."""
    return find_jaccard_neighbours(load_table(spark, sf_dir, "ratings"))


def similar_item_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate items so that recommendation lists can be deduplicated."""
    groups = find_similarity_groups(
        load_stored_vectors(spark, sf_dir, "item"), NEAR_DUPLICATE_THRESHOLD
    )
    return groups.withColumnRenamed("key", "item_key")


def cluster_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign the stored model's items to eight clusters and report each item's distance to its centroid."""
    assignments = segment(
        load_stored_vectors(spark, sf_dir, "item"),
        create_scratch_folder(spark, "clusters"),
    )
    return assignments.read().withColumnRenamed("key", "item_key")


def cluster_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Train a model on the ratings and cluster the user vectors into eight segments."""
    output_dir = create_scratch_folder(spark, "segments")
    model = export(
        TrainingSet.of(load_table(spark, sf_dir, "ratings")), f"{output_dir}/model"
    ).load()
    assignments = (
        segment(Vectors.of(model, "user"), output_dir)
        .read()
        .withColumnRenamed("key", "user_key")
    )
    return model.users.join(assignments, "user_key").select(
        "user_key", "n_ratings", "features", "cluster"
    )
