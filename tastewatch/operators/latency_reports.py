"""Dashboard tables and summary statistics for latency readings, and an audit of their message log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastewatch.functions.clock import (
    MICROS_PER_SECOND,
    epoch_second,
    micros_between,
    minute_start,
    time_of_day,
)
from tastewatch.operators.anomalies import filter_timestamped_readings
from tastewatch.operators.skew import skew_join
from tastewatch.sources.tables import MESSAGE_PARTITION_KEYS
from tastewatch.sources.topics import decode_messages

# Lookback window of the dashboard.
DASHBOARD_SECONDS = 30
PERCENTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1_000


def chart_series(readings: DataFrame) -> DataFrame:
    """Compute the mean latency and reading count per sensor and second."""
    return (
        filter_timestamped_readings(readings)
        .groupBy("sensor", epoch_second("measured_at").alias("timestamp"))
        .agg(F.avg("latency").alias("avg_latency"), F.count("*").alias("n_readings"))
        .select(
            "sensor",
            "timestamp",
            time_of_day("timestamp").alias("time"),
            "avg_latency",
            "n_readings",
        )
    )


def to_dashboard_rows(df: DataFrame, time_col: str) -> DataFrame:
    """Return ``(sensor, latency, timestamp, time)``, with ``time_col`` as epoch seconds and as UTC time of day."""
    timestamped = df.select(
        "sensor", "latency", epoch_second(time_col).alias("timestamp")
    )
    return timestamped.withColumn("time", time_of_day("timestamp"))


def get_recent_dashboard_rows(
    readings: DataFrame, seconds: int = DASHBOARD_SECONDS
) -> DataFrame:
    """Return dashboard rows for the last ``seconds`` of data. The cutoff is a literal to allow predicate pushdown."""
    valid_readings = filter_timestamped_readings(readings)
    latest_second = (
        valid_readings.agg(epoch_second(F.max("measured_at"))).first()[0] or 0
    )
    recent = valid_readings.filter(
        F.col("measured_at") >= F.timestamp_seconds(F.lit(latest_second - seconds + 1))
    )
    return to_dashboard_rows(recent, "measured_at")


def pivot_dashboard_rows(df: DataFrame, sensors: Sequence[int]) -> DataFrame:
    """Pivot to one row per second, with a mean latency column for each of ``sensors`` and one for all others."""

    def avg_latency_if(condition: Column, name: str) -> Column:
        return F.avg(F.when(condition, F.col("latency"))).alias(name)

    sensor_aggs = [
        avg_latency_if(F.col("sensor") == sensor, f"sensor_{sensor}")
        for sensor in dict.fromkeys(sensors)
    ]
    others_agg = avg_latency_if(~F.col("sensor").isin(list(sensors)), "other_sensors")
    return df.groupBy("timestamp", "time").agg(*sensor_aggs, others_agg)


def compute_percentiles(readings: DataFrame) -> DataFrame:
    """Compute approximate percentiles and max latency per minute and sensor. A null sensor marks the overall rollup."""
    percentiles = F.percentile_approx(
        "latency", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    return (
        filter_timestamped_readings(readings)
        .withColumn("minute_start", minute_start("measured_at"))
        .groupingSets(
            [["minute_start", "sensor"], ["minute_start"]], "minute_start", "sensor"
        )
        .agg(
            F.count("*").alias("n_readings"),
            *(percentiles[index].alias(name) for index, name in enumerate(PERCENTILES)),
            F.max("latency").alias("max_latency"),
        )
    )


def compute_trends(readings: DataFrame) -> DataFrame:
    """Compute each sensor's least-squares latency slope per minute and the correlation of latency with time.

    Time is relative to the sensor's first reading, because a running mean of epoch microseconds loses precision.
    """
    valid_readings = filter_timestamped_readings(readings).select(
        "reading_id", "sensor", "measured_at", "latency"
    )
    start_times = valid_readings.groupBy("sensor").agg(
        F.min("measured_at").alias("origin")
    )
    time_varies = F.max("minutes") > 0
    latency_varies = F.min("latency") < F.max("latency")
    covariance = F.covar_pop("minutes", "latency")
    slope = F.when(
        latency_varies, F.try_divide(covariance, F.var_pop("minutes"))
    ).otherwise(0.0)
    correlation = F.try_divide(
        covariance, F.sqrt(F.var_pop("minutes")) * F.stddev_pop("latency")
    )
    return (
        skew_join(valid_readings, (start_times, "sensor"), how="inner")
        .withColumn(
            "minutes",
            micros_between("origin", "measured_at") / (60 * MICROS_PER_SECOND),
        )
        .groupBy("sensor")
        .agg(
            F.count("*").alias("n_readings"),
            F.avg("latency").alias("avg_latency"),
            F.when(time_varies, slope).alias("slope"),
            F.when(time_varies & latency_varies, correlation).alias("correlation"),
        )
    )


def audit_message_log(messages: DataFrame) -> DataFrame:
    """Report message, invalid message and sensor counts, the offset range and offset gaps per topic partition.

    Offsets are aggregated into 64-bit bitmap words, so gaps are counted without sorting a partition in one task:
    a run of consecutive offsets starts wherever an offset is present and its predecessor is not.
    """
    partition_keys = list(MESSAGE_PARTITION_KEYS)
    is_valid = F.col("status") == "ok"
    stats = decode_messages(messages).groupBy(*partition_keys)
    stats = stats.agg(
        F.count("*").alias("n_messages"),
        F.count_if(~is_valid).alias("n_invalid"),
        F.count_distinct(F.when(is_valid, F.col("sensor"))).alias("n_sensors"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    )
    # Each offset sets its own bit in `present` and the next bit in `preceded`, which may carry into the next word.
    bitmask_expr = """stack(2, word,     bit, shiftleft(bit, 1),
                        word + 1, 0L,  shiftrightunsigned(bit, 63)) AS (word, present, preceded)"""
    bit_position_exprs = (
        "shiftright(msg_offset, 6) AS word",
        "shiftleft(1L, int(msg_offset & 63)) AS bit",
    )
    gap_counts = (
        messages.selectExpr(*partition_keys, *bit_position_exprs)
        .selectExpr(*partition_keys, bitmask_expr)
        .filter("(present | preceded) != 0")
        .groupBy(*partition_keys, "word")
        .agg(F.expr("bit_count(bit_or(present) & ~bit_or(preceded))").alias("n_runs"))
        .groupBy(*partition_keys)
        .agg((F.sum("n_runs") - 1).alias("n_gaps"))
    )
    n_missing = F.col("last_offset") - F.col("first_offset") - (F.col("n_messages") - 1)
    return stats.withColumn("n_missing", n_missing).join(gap_counts, partition_keys)
