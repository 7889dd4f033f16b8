"""Per-sensor latency anomaly detection."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastewatch.functions import moments
from tastewatch.functions.clock import MICROS_PER_SECOND, epoch_period, micros_between
from tastewatch.functions.columns import evaluate_once
from tastewatch.functions.numbers import is_finite
from tastewatch.kernels.bands import BandParams
from tastewatch.operators.ordered import find_consecutive_runs, with_running_moments

MEASUREMENT_ORDER = ("measured_at", "reading_id")
# A value exactly on the band boundary is abnormal. This tolerance stops rounding errors from changing that.
EDGE_MARGIN = 1e-12


@dataclass(frozen=True)
class Band:
    """Flags latencies at least ``sigmas`` standard deviations from the mean of more than ``warm_up`` prior values.

    With a zero-variance history every value is abnormal, unless ``min_stddev`` sets a minimum band width.
    """

    sigmas: float = 2.0
    warm_up: int = 10
    min_stddev: float = 0.0

    def __post_init__(self) -> None:
        if self.sigmas <= 0 or self.warm_up < 1 or self.min_stddev < 0:
            raise ValueError(
                f"a band needs positive sigmas and warm-up and no negative deviation, got {self}"
            )

    def limits(self) -> BandParams:
        """Return the band parameters as plain numbers for use on executors."""
        return BandParams(
            self.sigmas * (1 - EDGE_MARGIN), self.warm_up, self.min_stddev
        )

    def is_warm(self) -> Column:
        """Return whether the moments in the ``history`` column cover more than ``warm_up`` values."""
        return F.col("history.n") > self.warm_up

    def deviation(self) -> Column:
        """Return the standard deviation of ``history``, floored at ``min_stddev``."""
        return F.greatest(moments.stddev("history"), F.lit(float(self.min_stddev)))

    def flag(self) -> Column:
        """Return 1 if ``latency`` is abnormal relative to ``history``, otherwise 0 (including for nulls)."""
        is_outside = (
            F.abs(F.col("latency") - F.col("history.mean"))
            >= self.limits().sigmas * self.deviation()
        )
        return F.when(self.is_warm() & is_outside, 1).otherwise(0)


def filter_valid_latencies(readings: DataFrame) -> DataFrame:
    """Keep readings with a non-null sensor and a finite latency."""
    return readings.filter(F.isnotnull("sensor") & is_finite("latency"))


def filter_timestamped_readings(readings: DataFrame) -> DataFrame:
    """Keep valid readings with a non-null ``measured_at``."""
    return filter_valid_latencies(readings).filter(F.isnotnull("measured_at"))


def is_within_time_tolerance(tolerance_seconds: int) -> Column:
    """Check that event and arrival times are within tolerance in either direction, as sensor clocks may run ahead."""
    return (
        F.abs(micros_between("measured_at", "received_at"))
        <= tolerance_seconds * MICROS_PER_SECOND
    )


def with_sensor_history(readings: DataFrame) -> DataFrame:
    """Return timestamped readings with ``history``, the running moments of the sensor's earlier latencies."""
    valid_readings = filter_timestamped_readings(readings).select(
        "reading_id", "sensor", "measured_at", "latency"
    )
    return with_running_moments(
        valid_readings, ["sensor"], MEASUREMENT_ORDER, "latency"
    )


def running_stats(readings: DataFrame, band: Band = Band()) -> DataFrame:
    """Return the count, mean, stddev and band bounds before each reading. Only the count is non-null during warm-up."""
    mean = F.col("history.mean")
    half_width = band.sigmas * band.deviation()
    stats = {
        "mean": mean,
        "stddev": moments.stddev("history"),
        "lower_bound": mean - half_width,
        "upper_bound": mean + half_width,
    }
    return with_sensor_history(readings).select(
        "reading_id",
        "sensor",
        F.col("history.n").alias("n_before"),
        *(F.when(band.is_warm(), stat).alias(name) for name, stat in stats.items()),
    )


def flag_against_past(readings: DataFrame, band: Band = Band()) -> DataFrame:
    """Add an ``abnormal`` flag based on the sensor's full history. That includes abnormal values, so the band adapts."""
    return (
        with_sensor_history(readings)
        .withColumn("abnormal", evaluate_once(band.flag()))
        .drop("history")
    )


def flag_against_recent(
    readings: DataFrame, band: Band = Band(), seconds: int = 60
) -> DataFrame:
    """Compute ``n_baseline`` and ``abnormal`` against a per-sensor trailing window of ``seconds``.

    Spark re-aggregates a sliding frame for every row. To avoid that, time is bucketed into periods of the frame's
    length, and a reading's phase is its offset within its period. Its baseline merges the previous period from that
    phase on (a backward scan) with its own period before that phase (a forward scan). In each scan a reading appears
    once as a query row and once as a value row, so the sort order breaks ties between equal phases.
    """
    group_keys = ["sensor", "period"]
    phase = F.pmod(F.unix_micros("measured_at"), F.lit(seconds * MICROS_PER_SECOND))
    bucketed = filter_timestamped_readings(readings).select(
        "reading_id",
        "sensor",
        "latency",
        epoch_period("measured_at", seconds).alias("period"),
        phase.alias("phase"),
    )
    is_value = F.col("is_value")
    exploded_roles = F.explode(F.lit([False, True]))
    value = F.when(is_value, F.col("latency"))

    backward_scan = bucketed.withColumn("is_value", exploded_roles).withColumns(
        {
            "period": F.col("period") + is_value.cast("int"),
            "to_end": -F.col("phase"),
            "is_question": ~is_value,
        }
    )
    backward_scan = with_running_moments(
        backward_scan,
        group_keys,
        ["to_end", "is_question", "reading_id"],
        value,
        "last_period",
    )
    forward_scan = backward_scan.filter(~is_value).withColumn(
        "is_value", exploded_roles
    )
    return (
        with_running_moments(
            forward_scan,
            group_keys,
            ["phase", "is_value", "reading_id"],
            value,
            "this_period",
        )
        .filter(~is_value)
        .withColumn("history", moments.merge("last_period", "this_period"))
        .select(
            "reading_id",
            "sensor",
            F.col("history.n").alias("n_baseline"),
            band.flag().alias("abnormal"),
        )
    )


def find_high_latency_runs(
    readings: DataFrame, band: Band = Band(), longer_than: int = 5
) -> DataFrame:
    """Find runs of more than ``longer_than`` consecutive readings above their sensor's band."""
    is_slow = (band.flag() == 1) & (F.col("latency") > F.col("history.mean"))
    slow_readings = (
        with_sensor_history(readings)
        .withColumn("is_slow", evaluate_once(is_slow))
        .filter("is_slow")
    )
    slow_readings = slow_readings.withColumns(
        {"place": F.col("history.n"), "first": F.struct(*MEASUREMENT_ORDER)}
    )
    n_readings = F.col("run_end") - F.col("run_start") + 1
    return (
        find_consecutive_runs(
            slow_readings,
            ["sensor"],
            "place",
            {"first": F.min, "measured_at": F.max, "latency": F.sum},
        )
        .filter(n_readings > longer_than)
        .select(
            F.col("first.reading_id").alias("first_reading_id"),
            "sensor",
            F.col("first.measured_at").alias("started_at"),
            F.col("measured_at").alias("ended_at"),
            n_readings.alias("n_readings"),
            (F.col("latency") / n_readings).alias("avg_latency"),
        )
    )
