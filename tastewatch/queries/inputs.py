"""Shared query inputs loaded from the shop's tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastewatch.operators.model import FactorModel
from tastewatch.operators.ratings import PAIR_KEYS, deduplicate_feed
from tastewatch.operators.vector_index import Vectors
from tastewatch.sources.tables import load_table
from tastewatch.sources.text import write_lines
from tastewatch.workspace import create_scratch_folder


def load_stored_model(spark: SparkSession, sf_dir: str) -> FactorModel:
    """Load the production model from its factor tables."""
    return FactorModel.of(
        load_table(spark, sf_dir, "user_factors"),
        load_table(spark, sf_dir, "item_factors"),
    )


def load_stored_vectors(spark: SparkSession, sf_dir: str, side: str) -> Vectors:
    """Load the user or item vectors of the production model."""
    return Vectors.of_table(load_table(spark, sf_dir, f"{side}_factors"), side)


def load_rating_feed(spark: SparkSession, sf_dir: str, *columns: str) -> DataFrame:
    """Load and deduplicate the feed of new ratings."""
    return deduplicate_feed(load_table(spark, sf_dir, "new_ratings"), *columns)


def load_rated_pairs(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Load the user-item pairs of the stored ratings and the feed, including duplicates."""
    stored, feed = (
        load_table(spark, sf_dir, name).select(*PAIR_KEYS)
        for name in ("ratings", "new_ratings")
    )
    return stored.union(feed)


def restore_rating_files(spark: SparkSession, sf_dir: str) -> str:
    """Recreate the original text files verbatim from the archived rating lines and return their directory."""
    output_dir = f"{create_scratch_folder(spark, 'text')}/files"
    write_lines(load_table(spark, sf_dir, "rating_lines"), output_dir)
    return output_dir
