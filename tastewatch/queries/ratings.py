"""Queries that load, profile and prepare the ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastewatch.operators import graph, ids, profile, splits
from tastewatch.operators.histogram import HistogramBuckets, histogram
from tastewatch.operators.ratings import (
    ENTITY_KEYS,
    PAIR_KEYS,
    SIDES,
    RatingColumns,
    filter_usable,
)
from tastewatch.operators.skew import skew_join
from tastewatch.plans import ratings as plans
from tastewatch.queries.inputs import load_rated_pairs, restore_rating_files
from tastewatch.sources.store import Table
from tastewatch.sources.tables import load_table, table_path
from tastewatch.sources.text import parse_lines, select_rejected_lines
from tastewatch.workspace import materialize, create_scratch_folder


def import_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Import the valid lines of the rating text files into a typed table."""
    return plans.import_text(
        spark,
        restore_rating_files(spark, sf_dir),
        create_scratch_folder(spark, "import"),
    ).read()


def rejected_rating_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return rejected lines with their file name and rejection reason so they can be fixed upstream."""
    return select_rejected_lines(parse_lines(load_table(spark, sf_dir, "rating_lines")))


def explore_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Profile the ratings and return histograms of user and item mean ratings in half-star buckets."""
    histograms = plans.explore(
        load_table(spark, sf_dir, "ratings"), create_scratch_folder(spark, "explore")
    )
    return (
        histograms.read()
        .select("side", "bucket", "label", "n_keys")
        .orderBy("side", "bucket")
    )


def ratings_schema_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the ratings table's stored schema and the completeness of each column."""
    return profile.schema_report(spark.read.parquet(table_path(sf_dir, "ratings")))


def describe_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return summary statistics for the numeric columns of ``ratings`` and ``new_ratings``."""
    ratings_stats, feed_stats = (
        profile.describe(load_table(spark, sf_dir, name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in ("ratings", "new_ratings")
    )
    return ratings_stats.union(feed_stats)


def user_rating_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each user's mean rating and rating count."""
    return profile.key_summary(load_table(spark, sf_dir, "ratings"), "user_key")


def user_rating_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank all users by mean rating, then by rating count."""
    return profile.rank_by_rating(user_rating_summary(spark, sf_dir), "user_key")


def item_rating_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rank all items by mean rating, then by rating count."""
    return profile.rank_by_rating(
        profile.key_summary(load_table(spark, sf_dir, "ratings"), "item_key"),
        "item_key",
    )


def top_rated_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 20 users and top 20 items by mean rating."""
    return profile.top_rated(load_table(spark, sf_dir, "ratings"))


def rating_value_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the frequency of each rating value, including out-of-range values."""
    return profile.value_distribution(load_table(spark, sf_dir, "ratings"))


def rating_density(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report the size and density of the user-item matrix."""
    return profile.density(load_table(spark, sf_dir, "ratings"))


def rating_activity_bands(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bucket users and items by rating count to show the long tail."""
    return profile.activity_bands(load_table(spark, sf_dir, "ratings"))


def approx_key_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return approximate distinct counts of users, items and user-item pairs, per month and overall."""
    return profile.estimate_key_counts(load_table(spark, sf_dir, "ratings"))


def purchase_rating_histogram(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build histograms of mean order quantity per customer and per part, using quantity as a proxy for rating."""
    line_items = load_table(spark, sf_dir, "lineitem").select(
        "l_orderkey", "l_linenumber", "l_partkey", "l_quantity"
    )
    orders = load_table(spark, sf_dir, "orders").selectExpr(
        "o_orderkey AS l_orderkey", "o_custkey"
    )
    purchases = skew_join(line_items, (orders, "l_orderkey"), how="inner")
    ratings = filter_usable(
        RatingColumns("o_custkey", "l_partkey", "l_quantity").select(purchases)
    )
    summaries = materialize(profile.side_summaries(ratings))
    return histogram(summaries, HistogramBuckets.spanning(summaries, width=2)).drop(
        "label"
    )


def hashed_rating_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ratings with user and item keys replaced by 32-bit hashes."""
    return ids.with_hashed_ids(load_table(spark, sf_dir, "ratings")).select(
        "rating_id", "user_id", "item_id", "rating"
    )


def hash_collision_check(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether the hashed user and item IDs are collision-free and therefore safe to train on."""
    return ids.hash_collisions(load_table(spark, sf_dir, "ratings"))


def colliding_keys(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the user and item keys that have hash collisions."""
    return ids.keys_sharing_a_hash(load_table(spark, sf_dir, "ratings"))


def dense_id_maps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Map user keys and item keys to contiguous zero-based IDs."""
    return plans.write_id_maps(
        load_table(spark, sf_dir, "ratings"), create_scratch_folder(spark, "ids")
    ).read()


def indexed_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add integer user and item IDs to the ratings after checking them for collisions."""
    ratings = load_table(spark, sf_dir, "ratings").select(
        "rating_id", *PAIR_KEYS, "rating"
    )
    id_maps = ids.dense_ids(ratings)
    ids.check_ids(id_maps)
    return ids.attach_ids(ratings, id_maps).select(
        *ratings.columns, "user_id", "item_id"
    )


def extend_id_maps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extend the stored model's ID maps with IDs for new users and items."""
    user_ids, item_ids = (
        load_table(spark, sf_dir, f"{side}_factors").selectExpr(
            f"'{side}' AS side", f"{side}_key AS entity_key", f"{side}_id AS entity_id"
        )
        for side in SIDES
    )
    existing_ids = user_ids.union(item_ids)
    id_maps = Table(spark, create_scratch_folder(spark, "ids"), ENTITY_KEYS)
    id_maps.replace(existing_ids)
    plans.add_new_keys(id_maps, load_rated_pairs(spark, sf_dir))
    existing_flags = existing_ids.select(*ENTITY_KEYS, F.lit(False).alias("is_new"))
    return (
        id_maps.read()
        .join(existing_flags, list(ENTITY_KEYS), "left")
        .fillna({"is_new": True})
    )


def holdout_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a deterministic 60/40 train/test split of the usable ratings."""
    ratings = load_table(spark, sf_dir, "ratings").select(
        "rating_id", *PAIR_KEYS, "rating"
    )
    split_tables = plans.write_holdout(ratings, create_scratch_folder(spark, "holdout"))
    return split_tables["train"].read().union(split_tables["test"].read())


def cv_folds(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each usable rating to a fold and flag whether a model trained on the other fold could score it."""
    fold_ratings = splits.with_fold(
        filter_usable(load_table(spark, sf_dir, "ratings")).select(
            "rating_id", *PAIR_KEYS
        )
    )
    return splits.with_scorable(fold_ratings).select(*fold_ratings.columns, "scorable")


def merge_new_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert the feed into the ratings and return the latest rating for each user-item pair."""
    latest_ratings = plans.LatestRatings(spark, create_scratch_folder(spark, "merge"))
    latest_ratings.start_from(load_table(spark, sf_dir, "ratings"))
    latest_ratings.merge(load_table(spark, sf_dir, "new_ratings"))
    return latest_ratings.table.read()


def rating_graph_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the connected components of the user-item graph."""
    return graph.find_rating_components(load_table(spark, sf_dir, "ratings"))


def dense_rating_core(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the k-core (k=10) of the user-item graph, where every node has enough ratings for a rank-10 model."""
    return graph.find_k_core(load_table(spark, sf_dir, "ratings"))
