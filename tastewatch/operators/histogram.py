"""Histograms of the mean ratings of users and items."""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastewatch.functions.numbers import plain_decimal

MAX_BUCKETS = 2**31 - 1


@dataclass(frozen=True)
class HistogramBuckets:
    """``count`` equal-width buckets starting at ``low``. Each is ``[lower, upper)``, except the last is closed."""

    low: float
    width: float
    count: int

    @classmethod
    def spanning(
        cls, summaries: DataFrame, width: float, round_up_span: bool = False
    ) -> HistogramBuckets:
        """Create buckets covering the minimum to maximum rating in the per-key summaries.

        If ``round_up_span`` is set, the span is first rounded up to an integer, which suits star ratings.
        """
        if not 0 < width < math.inf:
            raise ValueError(f"the bucket width must be a positive number, got {width}")
        low, high = summaries.agg(F.min("min_rating"), F.max("max_rating")).first()
        if low is None:
            return cls(0.0, width, 1)
        span = math.ceil(high - low) if round_up_span else high - low
        # Divide the exact decimal values: in floating point, 2.1 / 0.3 is slightly greater than 7.
        count = max(1, math.ceil(Fraction(str(span)) / Fraction(str(width))))
        if count > MAX_BUCKETS:
            raise ValueError(
                f"ratings from {low} to {high} need too many buckets of width {width}"
            )
        return cls(low, width, count)

    def edge(self, bucket: Column) -> Column:
        """Return the lower edge of a bucket."""
        return bucket * float(self.width) + self.low

    def of(self, value: Column) -> Column:
        """Return the bucket index of ``value``, checked against the reported edges as division can be off by one."""
        approx = F.floor((value - self.low) / self.width)
        bucket = (
            approx
            + (value >= self.edge(approx + 1)).cast("int")
            - (value < self.edge(approx)).cast("int")
        )
        return F.when(
            value.isNotNull(),
            F.greatest(F.lit(0), F.least(bucket, F.lit(self.count - 1))),
        ).cast("int")


def histogram(summaries: DataFrame, buckets: HistogramBuckets) -> DataFrame:
    """Count keys per side and mean-rating bucket. Keys with a null mean get a null bucket."""
    bucket = F.col("bucket")
    return (
        summaries.groupBy("side", buckets.of(F.col("avg_rating")).alias("bucket"))
        .agg(F.count("*").alias("n_keys"))
        .withColumns(
            {"lower_edge": buckets.edge(bucket), "upper_edge": buckets.edge(bucket + 1)}
        )
        .withColumn(
            "label",
            F.concat(
                plain_decimal("lower_edge"), F.lit(" - "), plain_decimal("upper_edge")
            ),
        )
        .select("side", "bucket", "lower_edge", "upper_edge", "label", "n_keys")
    )
