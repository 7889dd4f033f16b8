"""Alerts for sensors with too many abnormal latencies within a sliding window.

Readings are pre-aggregated per sensor and second or window before any shuffle, so high-volume sensors cause no skew.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastewatch.functions.clock import epoch_second
from tastewatch.functions.columns import aggregate_rows, evaluate_once
from tastewatch.operators.anomalies import (
    MEASUREMENT_ORDER,
    Band,
    flag_against_past,
    filter_timestamped_readings,
    with_sensor_history,
)
from tastewatch.operators.ordered import find_consecutive_runs, with_running_moments


@dataclass(frozen=True)
class AlertRule:
    """Alert when a sensor has more than ``threshold`` abnormal latencies in a window. Windows slide by one second."""

    band: Band = Band()
    window_seconds: int = 10
    threshold: int = 5

    def __post_init__(self) -> None:
        if self.window_seconds < 1 or self.threshold < 0:
            raise ValueError(
                f"a rule needs a window of at least a second and no negative threshold, got {self}"
            )

    def fires(self, count_col: str = "n_abnormal") -> Column:
        """Return whether ``count_col`` exceeds the alert threshold."""
        return F.col(count_col) > self.threshold

    def window_bounds(self) -> list[Column]:
        """Return ``window_start`` and ``window_end`` for the window starting at epoch second ``start``."""
        start = F.col("start")
        end = F.col("start") + self.window_seconds
        return [
            F.timestamp_seconds(start).alias("window_start"),
            F.timestamp_seconds(end).alias("window_end"),
        ]


def aggregate_per_second(
    flagged: DataFrame, time_col: str, *extra_aggs: Column
) -> DataFrame:
    """Aggregate flagged readings into ``(sensor, second, n_abnormal)`` plus any ``extra_aggs``."""
    grouped = flagged.groupBy("sensor", epoch_second(time_col).alias("second"))
    return grouped.agg(F.sum("abnormal").alias("n_abnormal"), *extra_aggs)


def _explode_window_starts(
    df: DataFrame, min_offset: int, max_offset: int = 0
) -> DataFrame:
    return df.withColumn(
        "start",
        F.explode(
            F.sequence(F.col("second") + min_offset, F.col("second") + max_offset)
        ),
    )


def aggregate_sliding_windows(
    df: DataFrame, rule: AlertRule, *aggs: Column
) -> DataFrame:
    """Aggregate rows by sensor and by the ``start`` of every window containing their epoch ``second``."""
    return (
        _explode_window_starts(df, 1 - rule.window_seconds)
        .groupBy("sensor", "start")
        .agg(*aggs)
    )


def alerts_with_onsets(per_second: DataFrame, rule: AlertRule) -> DataFrame:
    """Return ``(sensor, start, n_abnormal, is_onset)`` per alerting window. An onset follows a non-alerting window."""
    offset = F.col("second") - F.col("start")
    count = F.col("n_abnormal")
    return (
        _explode_window_starts(per_second, 1 - rule.window_seconds, 1)
        .groupBy("sensor", "start")
        .agg(
            F.sum(F.when(offset >= 0, count).otherwise(0)).alias("n_abnormal"),
            F.sum(F.when(offset < rule.window_seconds - 1, count).otherwise(0)).alias(
                "n_before"
            ),
        )
        .filter(rule.fires())
        .select(
            "sensor", "start", "n_abnormal", (~rule.fires("n_before")).alias("is_onset")
        )
    )


def _sum_column(name: str) -> Column:
    return F.sum(name).alias(name)


def alert_windows(readings: DataFrame, rule: AlertRule = AlertRule()) -> DataFrame:
    """Return each sensor's alerting event-time windows, with abnormal and total reading counts."""
    # Unlike ``F.window``, this preserves the partitioning by sensor from the flagging step.
    flagged = flag_against_past(readings, rule.band).withColumn(
        "second", epoch_second("measured_at")
    )
    windows = aggregate_sliding_windows(
        flagged,
        rule,
        F.sum("abnormal").alias("n_abnormal"),
        F.count("*").alias("n_readings"),
    )
    return windows.filter(rule.fires()).select(
        "sensor", *rule.window_bounds(), "n_abnormal", "n_readings"
    )


def find_incidents(readings: DataFrame, rule: AlertRule = AlertRule()) -> DataFrame:
    """Merge each sensor's overlapping or adjacent alerting windows into incidents."""
    abnormal = flag_against_past(readings, rule.band).filter("abnormal = 1")
    per_second = aggregate_per_second(
        abnormal, "measured_at", F.max("latency").alias("max_latency")
    )
    # Store the per-second stats in a map on each window to avoid joining back to them.
    stats_by_second = F.map_from_entries(
        F.collect_list(F.struct("second", F.struct("n_abnormal", "max_latency")))
    )
    stats = F.try_element_at("by_second", F.col("second"))
    covered_seconds = (
        aggregate_sliding_windows(
            per_second,
            rule,
            _sum_column("n_abnormal"),
            stats_by_second.alias("by_second"),
        )
        .filter(rule.fires())
        .withColumn(
            "second",
            F.explode(F.sequence("start", F.col("start") + (rule.window_seconds - 1))),
        )
        .groupBy("sensor", "second")
        .agg(
            F.count_if(F.col("second") == F.col("start")).alias("n_windows"),
            F.max(stats["n_abnormal"]).alias("n_abnormal"),
            F.max(stats["max_latency"]).alias("max_latency"),
        )
    )
    measures = {"n_windows": F.sum, "n_abnormal": F.sum, "max_latency": F.max}
    return find_consecutive_runs(
        covered_seconds, ["sensor"], "second", measures
    ).selectExpr(
        "sensor",
        "timestamp_seconds(run_start) AS started_at",
        "timestamp_seconds(run_end + 1) AS ended_at",
        *measures,
    )


def backtest(
    readings: DataFrame,
    sigmas: Sequence[float] = (2, 3, 4),
    thresholds: Sequence[int] = (3, 5, 8),
    rule: AlertRule = AlertRule(),
) -> DataFrame:
    """Count abnormal readings, alerts and alerting sensors for each variant of ``rule`` in a single pass."""
    count_cols = {sigma: f"n_{index}" for index, sigma in enumerate(sigmas)}
    variant_cols = {
        (sigma, threshold): f"{count_cols[sigma]}_{threshold}"
        for sigma, threshold in product(sigmas, thresholds)
    }
    per_second = (
        with_sensor_history(readings)
        .withColumn(
            "abnormal", evaluate_once(replace(rule.band, sigmas=min(sigmas)).flag())
        )
        .filter("abnormal = 1")
        .groupBy("sensor", epoch_second("measured_at").alias("second"))
        .agg(
            *(
                F.sum(replace(rule.band, sigmas=sigma).flag()).alias(name)
                for sigma, name in count_cols.items()
            )
        )
    )
    totals = [_sum_column(name) for name in count_cols.values()]
    n_alerts = (
        F.count_if(F.col(count_cols[sigma]) > threshold).alias(name)
        for (sigma, threshold), name in variant_cols.items()
    )
    per_sensor = (
        aggregate_sliding_windows(per_second, rule, *totals)
        .groupBy("sensor")
        .agg(*totals, *n_alerts)
    )
    results = (
        F.struct(
            F.lit(sigma).alias("n_sigmas"),
            F.lit(threshold).alias("threshold"),
            # Each reading is counted in ``window_seconds`` overlapping windows.
            F.expr(
                f"coalesce(sum({count_cols[sigma]}), 0) div {rule.window_seconds}"
            ).alias("n_abnormal"),
            F.zeroifnull(F.sum(name)).alias("n_alerts"),
            F.count_if(F.col(name) > 0).alias("n_sensors"),
        )
        for (sigma, threshold), name in variant_cols.items()
    )
    return aggregate_rows(per_sensor, results)


def backtest_grace_periods(
    readings: DataFrame,
    grace_periods: Sequence[int] = (0, 1, 5, 10, 30, 60),
    rule: AlertRule = AlertRule(),
) -> DataFrame:
    """For each grace period in seconds, count all alerts, those it would raise, and those with complete data."""
    with_history = with_running_moments(
        filter_timestamped_readings(readings), ["sensor"], MEASUREMENT_ORDER, "latency"
    )
    abnormal = with_history.withColumn(
        "abnormal", evaluate_once(rule.band.flag())
    ).filter("abnormal = 1")
    lateness = epoch_second("received_at") - F.col("start") - rule.window_seconds
    on_time_cols = {
        grace_period: f"n_{index}" for index, grace_period in enumerate(grace_periods)
    }
    alerts = aggregate_sliding_windows(
        abnormal.withColumn("second", epoch_second("measured_at")),
        rule,
        F.count("*").alias("n_abnormal"),
        *(
            F.count_if(lateness < grace_period).alias(name)
            for grace_period, name in on_time_cols.items()
        ),
    ).filter(rule.fires())
    results = (
        F.struct(
            F.lit(grace_period).alias("wait_seconds"),
            F.count("*").alias("n_alerts"),
            F.count_if(rule.fires(name)).alias("n_raised"),
            F.count_if(F.col(name) == F.col("n_abnormal")).alias("n_complete"),
        )
        for grace_period, name in on_time_cols.items()
    )
    return aggregate_rows(alerts, results)


def build_status_board(
    dashboard_rows: DataFrame,
    abnormal_counts: DataFrame,
    seconds: range,
    rule: AlertRule = AlertRule(),
) -> DataFrame:
    """Return each sensor's status for each of ``seconds`` in which it has messages or is alerting.

    ``abnormal_counts`` is the output of :func:`aggregate_per_second`, starting one window before ``seconds``.
    """
    timestamp = F.col("start") + (rule.window_seconds - 1)
    windows = aggregate_sliding_windows(
        abnormal_counts, rule, _sum_column("n_abnormal")
    ).filter(timestamp.between(seconds[0], seconds[-1]))
    return (
        dashboard_rows.groupBy("sensor", "timestamp")
        .agg(F.count("*").alias("n_messages"), F.avg("latency").alias("avg_latency"))
        .join(
            windows.withColumn("timestamp", timestamp).drop("start"),
            ["sensor", "timestamp"],
            "full",
        )
        .fillna(0, ["n_messages", "n_abnormal"])
        .withColumn("alerting", rule.fires())
        .filter("n_messages > 0 OR alerting")
    )
