"""Arithmetic on array columns, in double precision."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastewatch.functions.columns import evaluate_once

# Spark generates code for plain arithmetic but interprets higher-order functions, so short dot products are
# unrolled. Unrolling longer ones would exceed the JVM's JIT method size limit, which is slower than either approach.
MAX_UNROLLED_RANK = 20


def dot(left: str, right: str, rank: int) -> Column:
    """Return the dot product of two vectors of length ``rank``, or null if either is null."""
    if rank > MAX_UNROLLED_RANK:
        return _array_sum(F.zip_with(left, right, lambda a, b: a.cast("double") * b))
    return F.expr(
        " + ".join(
            f"double(`{left}`[{index}]) * `{right}`[{index}]" for index in range(rank)
        )
    )


def distance(left: str, right: str) -> Column:
    """Return the Euclidean distance between two vectors."""
    return F.sqrt(
        _array_sum(F.zip_with(left, right, lambda a, b: F.pow(a.cast("double") - b, 2)))
    )


def mean_vector(vector_col: str, rank: int) -> Column:
    """Aggregate a group's vectors into their element-wise mean."""
    return F.array(*(F.expr(f"avg(`{vector_col}`[{index}])") for index in range(rank)))


def l2_normalize(df: DataFrame, vector_col: str, rank: int) -> DataFrame:
    """Scale ``vector_col`` to unit length and drop rows with a zero vector.

    Dividing by the maximum absolute value first makes multiples of a vector bitwise identical, so their scores tie.
    """

    def divide_by(vectors_df: DataFrame, divisor: Column) -> DataFrame:
        nonzero_df = vectors_df.withColumn("_divisor", evaluate_once(divisor)).filter(
            "_divisor > 0"
        )
        scaled = F.transform(
            vector_col, lambda element: element.cast("double") / F.col("_divisor")
        )
        return nonzero_df.withColumn(vector_col, scaled).drop("_divisor")

    max_abs = F.greatest(F.array_max(vector_col), -F.array_min(vector_col))
    return divide_by(divide_by(df, max_abs), F.sqrt(dot(vector_col, vector_col, rank)))


def _array_sum(terms: Column) -> Column:
    return F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)
