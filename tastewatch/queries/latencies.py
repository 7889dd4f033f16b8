"""Queries on recorded latency readings and archived sensor messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastewatch.operators import alerts, anomalies, latency_reports
from tastewatch.operators.frozen_band import flag_against_accepted
from tastewatch.plans.latencies import SENSOR_TOPIC, backfill_alerts, publish_readings
from tastewatch.sources.tables import load_table
from tastewatch.sources.topics import Topics, decode_messages
from tastewatch.workspace import create_scratch_folder

WATCHED_SENSORS = (1, 2, 3, 4, 5)


def _load_readings(spark: SparkSession, sf_dir: str) -> DataFrame:
    return load_table(spark, sf_dir, "sensor_readings")


def running_latency_stats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute running statistics and the normal band for each reading from its sensor's preceding readings."""
    return anomalies.running_stats(_load_readings(spark, sf_dir))


def latency_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag latencies at least two standard deviations from their sensor's historical mean."""
    return anomalies.flag_against_past(_load_readings(spark, sf_dir))


def frozen_band_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag latencies against a baseline that excludes anomalies, so they cannot widen the band."""
    return flag_against_accepted(_load_readings(spark, sf_dir))


def trailing_band_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag latencies against a trailing one-minute window, so old spikes do not mask new anomalies."""
    return anomalies.flag_against_recent(_load_readings(spark, sf_dir))


def slow_streaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find runs of more than five consecutive high-latency readings per sensor."""
    return anomalies.find_high_latency_runs(_load_readings(spark, sf_dir))


def latency_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill and return the alert table: ten-second windows with more than five anomalous latencies."""
    return backfill_alerts(
        _load_readings(spark, sf_dir), create_scratch_folder(spark, "alerts")
    ).read()


def alert_incidents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Merge overlapping alerts into incidents, each with its time range and peak latency."""
    return alerts.find_incidents(_load_readings(spark, sf_dir))


def alert_rule_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backtest alert volume for nine combinations of band width and threshold."""
    return alerts.backtest(_load_readings(spark, sf_dir))


def alert_wait_backtest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backtest six window grace periods, counting the alerts still raised when readings arrive late."""
    return alerts.backtest_grace_periods(_load_readings(spark, sf_dir))


def latency_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the latency trend per sensor to identify servers that are slowing down."""
    return latency_reports.compute_trends(_load_readings(spark, sf_dir))


def latency_percentiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute median and tail latency per minute, for each sensor and across all sensors."""
    return latency_reports.compute_percentiles(_load_readings(spark, sf_dir))


def dashboard_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the time series of mean latency per sensor and second."""
    return latency_reports.chart_series(_load_readings(spark, sf_dir))


def recent_latencies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return dashboard rows for the last thirty seconds of data, for backfilling after an outage."""
    return latency_reports.get_recent_dashboard_rows(_load_readings(spark, sf_dir))


def dashboard_pivot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pivot the last thirty seconds of data into one column per watched sensor and one for all others."""
    return latency_reports.pivot_dashboard_rows(
        recent_latencies(spark, sf_dir), WATCHED_SENSORS
    )


def publish_sensor_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish readings as the keyed text messages the monitor consumes, and read them back from the topic."""
    output_dir = create_scratch_folder(spark, "publish")
    topics = Topics((SENSOR_TOPIC,), folder=f"{output_dir}/log")
    publish_readings(_load_readings(spark, sf_dir), topics, f"{output_dir}/set_aside")
    return topics.read(spark).selectExpr(
        "msg_offset AS reading_id",
        "topic",
        "msg_key",
        "msg_value",
        "appended_at AS sent_at",
    )


def decode_sensor_messages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Decode archived messages into sensor and latency, with a status that identifies parse failures."""
    decoded = decode_messages(load_table(spark, sf_dir, "sensor_messages"))
    return decoded.select(
        "topic", "msg_partition", "msg_offset", "sensor", "latency", "status"
    )


def message_log_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report message volume, invalid messages and missing offsets per topic partition."""
    return latency_reports.audit_message_log(
        load_table(spark, sf_dir, "sensor_messages")
    )
