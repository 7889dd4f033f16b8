"""The ratings table schema, and the filters and projections shared by most rating jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tastewatch.functions.columns import named_column
from tastewatch.functions.numbers import finite_or_null, is_finite
from tastewatch.operators.ordered import with_global_row_number, top_k
from tastewatch.workspace import materialize

SIDES = ("user", "item")
PAIR_KEYS = ("user_key", "item_key")
ENTITY_KEYS = ("side", "entity_key")


@dataclass(frozen=True)
class RatingColumns:
    """Source column names for user, item and rating. ``row_id`` optionally names a unique id column."""

    user: str = "user_key"
    item: str = "item_key"
    rating: str = "rating"
    row_id: str | None = None

    def select(self, df: DataFrame) -> DataFrame:
        """Rename and cast columns to the schema that all operators expect. Non-numeric ratings become null."""
        types = {"user_key": "string", "item_key": "string", "rating": "double"}
        return self._renamed(df).withColumns(
            {name: F.col(name).try_cast(dtype) for name, dtype in types.items()}
        )

    def select_ids(self, df: DataFrame) -> DataFrame:
        """Select ``(user_id, item_id, rating)`` from a table whose user and item columns are already integers."""
        renamed = self._renamed(df)
        for name, key in zip((self.user, self.item), PAIR_KEYS):
            if not isinstance(renamed.schema[key].dataType, IntegralType):
                raise ValueError(f"the column {name} does not hold integers")
        id_exprs = (f"bigint({side}_key) AS {side}_id" for side in SIDES)
        return renamed.selectExpr(*id_exprs, "try_cast(rating AS double) AS rating")

    def _renamed(self, df: DataFrame) -> DataFrame:
        mapping = {
            "rating_id": self.row_id,
            "user_key": self.user,
            "item_key": self.item,
            "rating": self.rating,
        }
        missing = [
            source for source in mapping.values() if source and source not in df.columns
        ]
        if missing:
            raise ValueError(
                f"the table has no column {', '.join(missing)}; it has {', '.join(df.columns)}"
            )
        return df.select(
            *(
                named_column(source).alias(target)
                for target, source in mapping.items()
                if source
            )
        )


def has_both_keys() -> Column:
    return F.isnotnull("user_key") & F.isnotnull("item_key")


def is_usable() -> Column:
    """Return whether a row is valid for training: it has both keys and a finite rating. Never null."""
    return has_both_keys() & F.isnotnull("rating") & is_finite("rating")


def filter_usable(ratings: DataFrame) -> DataFrame:
    """Return the rows that are valid for training."""
    return ratings.filter(is_usable())


def deduplicate_feed(feed: DataFrame, *columns: str) -> DataFrame:
    """Select the id, keys, rating and ``columns`` of a feed, dropping duplicates from at-least-once delivery."""
    return feed.select("rating_id", *PAIR_KEYS, "rating", *columns).distinct()


def with_rating_ids(ratings: DataFrame) -> DataFrame:
    """Add a sequential ``rating_id`` if the column is missing. Ids are deterministic regardless of partitioning."""
    if "rating_id" in ratings.columns:
        return ratings
    # Add a unique tiebreaker first, so the sort can distribute many duplicate rows across tasks.
    with_tiebreaker = materialize(
        ratings.withColumn("_copy", F.monotonically_increasing_id())
    )
    return with_global_row_number(
        with_tiebreaker, [*PAIR_KEYS, "rating", "_copy"], "rating_id"
    ).drop("_copy")


def explode_by_side(ratings: DataFrame, *columns: Column | str) -> DataFrame:
    """Unpivot each row into a user and an item ``(side, entity_key)`` row, so both are processed in one pass."""
    return ratings.select(
        F.expr("stack(2, 'user', user_key, 'item', item_key) AS (side, entity_key)"),
        *columns,
    )


def select_side(entities: DataFrame, side: str, *columns: Column | str) -> DataFrame:
    """Filter a ``(side, entity_key)`` table to one side and rename its key to ``user_key`` or ``item_key``."""
    return entities.filter(F.col("side") == side).select(
        F.col("entity_key").alias(f"{side}_key"), *columns
    )


def mean_and_count() -> list[Column]:
    """Return the ``avg_rating`` and ``num_ratings`` aggregate expressions over finite ratings."""
    rating = finite_or_null("rating")
    return [F.avg(rating).alias("avg_rating"), F.count(rating).alias("num_ratings")]


def latest_per_pair(ratings: DataFrame, *tiebreakers: Column) -> DataFrame:
    """Return the latest rating per user and item. Null timestamps count as oldest; remaining ties use the highest id."""
    latest_first = [F.desc_nulls_last("rated_at"), *tiebreakers, F.desc("rating_id")]
    return top_k(ratings, PAIR_KEYS, latest_first, 1).drop("position")
