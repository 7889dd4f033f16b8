"""Mergeable summary statistics: ``struct<n, mean, m2>``, where ``m2`` is the sum of squared deviations.

Raw sums of squares suffer from catastrophic cancellation and can yield a negative variance for near-constant readings.
These expressions only accumulate deviations, so the variance is never negative and is exactly 0 for constant values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

MOMENTS_SCHEMA = "struct<n bigint, mean double, m2 double>"


def _moments_struct(n: Column, mean: Column, m2: Column) -> Column:
    return F.struct(n.alias("n"), mean.alias("mean"), m2.alias("m2"))


def aggregate_moments(value: Column | str, window: WindowSpec | None = None) -> Column:
    """Compute the moments of the non-null values in a group, or over ``window`` if given."""
    n, min_value, max_value, mean, variance = (
        agg_func(value) if window is None else agg_func(value).over(window)
        for agg_func in (F.count, F.min, F.max, F.avg, F.var_pop)
    )
    is_constant = min_value.eqNullSafe(max_value)
    return _moments_struct(
        n,
        F.when(is_constant, min_value).otherwise(mean),
        F.when(is_constant, 0.0).otherwise(variance * n),
    )


def merge(left: str, right: str) -> Column:
    """Merge the moments of two disjoint sets, given by column name. Null is treated as the empty set."""
    n = f"({left}.n + {right}.n)"
    delta = f"({right}.mean - {left}.mean)"
    right_weight = f"try_divide({right}.n, {n})"
    return F.expr(f"""CASE WHEN {left} IS NULL THEN {right}
                 WHEN {right} IS NULL OR {right}.n = 0 THEN {left}
                 WHEN {left}.n = 0 THEN {right}
                 ELSE named_struct('n', {n},
                                   'mean', {left}.mean + {delta} * {right_weight},
                                   'm2', {left}.m2 + {right}.m2 + {delta} * {delta} * {left}.n * {right_weight})
            END""")


def merge_preceding(df: DataFrame, moments_col: str, window: WindowSpec) -> DataFrame:
    """Replace ``moments_col`` with the merged moments of all preceding rows in the ordered window.

    Values are centred on the window's first mean to keep the sums small.
    """
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    moments = F.col(moments_col)
    offset = moments["mean"] - F.col("_origin")
    n = F.coalesce(F.sum(moments["n"]).over(preceding_window), F.lit(0))
    total = F.sum(moments["n"] * offset).over(preceding_window)
    sum_squares = F.sum(moments["m2"] + moments["n"] * offset * offset).over(
        preceding_window
    )
    mean_offset = F.try_divide(total, n)
    merged = _moments_struct(
        n,
        F.col("_origin") + mean_offset,
        F.greatest(sum_squares - mean_offset * total, F.lit(0.0)),
    )
    origin = F.first(moments["mean"], ignorenulls=True).over(cumulative_window)
    return (
        df.withColumn("_origin", origin).withColumn(moments_col, merged).drop("_origin")
    )


def stddev(moments_col: str) -> Column:
    """Return the sample standard deviation: null for fewer than two values, infinity if the squares overflow."""
    return F.expr(
        f"IF({moments_col}.n > 1, nanvl(sqrt(try_divide({moments_col}.m2, {moments_col}.n - 1)), double('inf')), NULL)"
    )
