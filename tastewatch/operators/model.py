"""Matrix factorisation model: the dot product of a user's and an item's factor vectors predicts a rating."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastewatch.functions.vectors import dot
from tastewatch.kernels.linear import solve_ridge
from tastewatch.operators.ratings import ENTITY_KEYS, SIDES, select_side
from tastewatch.operators.skew import skew_join
from tastewatch.sources.store import Table


@dataclass(frozen=True)
class FactorModel:
    """User and item factors. ``users`` has ``(user_id, user_key, features)`` plus any extras; ``items`` likewise."""

    users: DataFrame
    items: DataFrame
    rank: int
    n_users: int
    n_items: int

    @classmethod
    def of(cls, users: DataFrame, items: DataFrame) -> FactorModel:
        """Build a model from factor tables, counting their rows and validating that all vectors have equal length."""
        rank, (n_users, n_items) = get_factor_dimensions(users, items)
        return cls(users, items, rank, n_users, n_items)

    def vectors(self, side: str) -> DataFrame:
        """Return the factor table for ``side``, either 'user' or 'item'."""
        return {"user": self.users, "item": self.items}[side]

    def count(self, side: str) -> int:
        """Return an upper bound on the number of vectors for ``side``."""
        return {"user": self.n_users, "item": self.n_items}[side]

    def for_users(self, users: DataFrame, max_users: int | None = None) -> FactorModel:
        """Return the model restricted to users whose ``user_key`` is in ``users``."""
        filtered_users = self.users.join(
            users.select("user_key").distinct(), "user_key", "left_semi"
        )
        return replace(
            self,
            users=filtered_users,
            n_users=min(self.n_users, max_users or self.n_users),
        )

    def entities(self) -> DataFrame:
        """Union the user and item factors into one ``(side, entity_key, entity_id, ...)`` table."""
        users, items = (
            self.vectors(side)
            .withColumnsRenamed(
                {f"{side}_key": "entity_key", f"{side}_id": "entity_id"}
            )
            .selectExpr(
                f"'{side}' AS side",
                "entity_key",
                "entity_id",
                "* EXCEPT (entity_key, entity_id)",
            )
            for side in SIDES
        )
        return users.unionByName(items)

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``prediction`` to rows with ``user_key`` and ``item_key``; null where either has no vector."""
        return with_predictions(pairs, self.users, self.items, self.rank, by="key")


class ModelStore:
    """Model storage. Vectors, id mappings and metadata are updated atomically; files are range-partitioned by key."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, ENTITY_KEYS)

    def save(self, model: FactorModel, notes: Mapping[str, Any] | None = None) -> None:
        """Overwrite the saved model. If the write is interrupted, the previous version stays active."""
        shape = {"rank": model.rank, "n_users": model.n_users, "n_items": model.n_items}
        self.table.replace(model.entities(), {**(notes or {}), **shape})

    def load(self) -> FactorModel:
        version = self.table.version()
        entities = self.table.read(version)
        value_cols = entities.drop("side", "entity_key", "entity_id").columns
        users, items = (
            select_side(
                entities, side, F.col("entity_id").alias(f"{side}_id"), *value_cols
            )
            for side in SIDES
        )
        return FactorModel(
            users,
            items,
            version.notes["rank"],
            version.notes["n_users"],
            version.notes["n_items"],
        )


def get_factor_dimensions(*tables: DataFrame) -> tuple[int, list[int]]:
    """Return the common length of ``features`` (1 if all tables are empty) and the row count of each table."""
    length = F.zeroifnull(F.array_size("features")).alias("length")
    lengths = (
        table.select(F.lit(index).alias("table"), length)
        for index, table in enumerate(tables)
    )
    counts = (F.count_if(F.col("table") == index) for index in range(len(tables)))
    min_len, max_len, *sizes = (
        reduce(DataFrame.union, lengths)
        .agg(F.min("length"), F.max("length"), *counts)
        .first()
    )
    if min_len != max_len or min_len == 0:
        raise ValueError(
            f"a model's vectors need one positive length, but they have {min_len} to {max_len}"
        )
    return max_len or 1, sizes


def with_predictions(
    pairs: DataFrame, users: DataFrame, items: DataFrame, rank: int, by: str
) -> DataFrame:
    """Add ``prediction`` by joining the user and item factors. ``by`` selects the join key: 'key' or 'id'."""
    factor_joins = (
        (
            factors.select(f"{side}_{by}", F.col("features").alias(f"_{side}")),
            f"{side}_{by}",
        )
        for side, factors in zip(SIDES, (users, items))
    )
    return skew_join(pairs, *factor_joins).select(
        *pairs.columns, dot("_user", "_item", rank).alias("prediction")
    )


def solve_vectors(
    observations: DataFrame, key: str, rank: int, reg: float
) -> DataFrame:
    """Fit a ridge regression to each key's ``(rating, features)`` rows and return ``(key, n_ratings, features)``.

    The penalty is ``reg`` times the row count times the squared L2 norm. The normal equations are aggregated as
    sums, so the solver receives one small row per key, however many ratings it has.
    """
    features = [f"double(features[{index}])" for index in range(rank)]
    gram_sql = ", ".join(
        f"sum({features[i]} * {features[j]})"
        for i in range(rank)
        for j in range(i, rank)
    )
    rhs_sql = ", ".join(f"sum({x} * rating)" for x in features)
    normal_equations = observations.groupBy(key).agg(
        F.count("*").alias("n_ratings"),
        F.expr(f"array({gram_sql})").alias("products"),
        F.expr(f"array({rhs_sql})").alias("targets"),
    )
    solution = F.arrow_udf(solve_ridge, "array<double>")(
        "products", "targets", F.col("n_ratings") * float(reg)
    )
    return normal_equations.select(key, "n_ratings", solution.alias("features"))


def fold_in(model: FactorModel, ratings: DataFrame, reg: float) -> DataFrame:
    """Compute vectors for users missing from ``model``, using their usable ratings of items in the model."""
    known_users = model.users.select("user_key", F.lit(True).alias("_known"))
    joined = skew_join(
        ratings,
        (known_users, "user_key"),
        (model.items.select("item_key", "features"), "item_key"),
    )
    return solve_vectors(
        joined.filter("_known IS NULL AND features IS NOT NULL"),
        "user_key",
        model.rank,
        reg,
    )
