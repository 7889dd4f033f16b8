"""Queries that backfill a streaming job from a recorded table and return its final output."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tastewatch.plans.latencies import notify_from_readings
from tastewatch.queries.inputs import load_stored_model
from tastewatch.sources.replay import Replay
from tastewatch.sources.tables import (
    ARRIVAL_ORDER_BY_TABLE,
    MESSAGE_ARRIVAL_ORDER,
    load_table,
)
from tastewatch.sources.topics import (
    ALL_TOPICS_PATTERN,
    MESSAGES_PER_BATCH,
    Topics,
    decode_messages,
)
from tastewatch.streaming.alerting import (
    AlertNotifier,
    EventTimeMonitor,
    LatencyMonitor,
)
from tastewatch.streaming.board import load_monitor_tables
from tastewatch.streaming.dashboard import LatencyDashboard
from tastewatch.streaming.job import StreamJob
from tastewatch.streaming.live import LiveMonitor
from tastewatch.streaming.presence import SessionMonitor, SilenceMonitor
from tastewatch.streaming.ratings import (
    ItemSummaryJob,
    ModelErrorTracker,
    RatingFileLoader,
)
from tastewatch.streaming.refresh import ModelRefresher
from tastewatch.streaming.sensors import (
    LatencyFlagger,
    MinuteRollup,
    SensorStatisticsJob,
)
from tastewatch.workspace import (
    get_default_parallelism,
    create_scratch_folder,
    scratch_scope,
)

logger = logging.getLogger(__name__)

# Simulate partition lag: odd-numbered sensors arrive a minute late, and the replay spans at least MIN_BATCHES batches.
LAG_SECONDS = (0, 60)
MIN_BATCHES = 4


def _create_replay(spark: SparkSession, sf_dir: str, table: str) -> Replay:
    return Replay.of_table(
        load_table(spark, sf_dir, table), ARRIVAL_ORDER_BY_TABLE[table]
    )


@scratch_scope()
def _backfill(job: StreamJob, sf_dir: str, table: str) -> None:
    job.backfill(_create_replay(job.spark, sf_dir, table))


@scratch_scope()
def _backfill_all_topics(job: StreamJob, sf_dir: str) -> None:
    replay = _create_replay(job.spark, sf_dir, "sensor_messages")
    job.backfill(
        replay, Topics(pattern=ALL_TOPICS_PATTERN, folder=replay.inbox).watch(job.spark)
    )


def monitor_latency(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the latency monitor on raw messages from all topics and return its alerts."""
    monitor = LatencyMonitor(spark, create_scratch_folder(spark, "monitor"))
    _backfill_all_topics(monitor, sf_dir)
    return monitor.close()


def monitor_live_topics(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the live monitor's active alerts for each second, using recorded timestamps as its clock."""
    monitor = LiveMonitor(
        spark, create_scratch_folder(spark, "live"), report=logger.info, recorded=True
    )
    _backfill_all_topics(monitor, sf_dir)
    monitor.close()
    return monitor.alerts_by_second()


def live_monitor_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a snapshot of the live monitor's final state: count, mean and standard deviation per sensor."""
    monitor = LiveMonitor(
        spark, create_scratch_folder(spark, "live"), report=logger.info, recorded=True
    )
    _backfill_all_topics(monitor, sf_dir)
    return monitor.histories.summary()


def monitor_status_board(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each server's per-second metrics and alert status for the last 30 seconds of monitor output."""
    output_dir = create_scratch_folder(spark, "board")
    _backfill_all_topics(LatencyMonitor(spark, output_dir), sf_dir)
    return load_monitor_tables(spark, output_dir)["status_board"]


def readings_to_notifications(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay recorded readings through a topic with a lagging partition to produce alerts and notifications."""
    readings = load_table(spark, sf_dir, "sensor_readings")
    batch_size = min(
        MESSAGES_PER_BATCH * get_default_parallelism(spark),
        1 + readings.count() // MIN_BATCHES,
    )
    output_dir = create_scratch_folder(spark, "notifications")
    return notify_from_readings(
        readings, output_dir, lag_seconds=LAG_SECONDS, messages_per_batch=batch_size
    )


def publish_latency_dashboard(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the last 30 seconds of messages, as served to dashboards through ``sensor_data``."""
    dashboard = LatencyDashboard(spark, create_scratch_folder(spark, "dashboard"))
    _backfill_all_topics(dashboard, sf_dir)
    return dashboard.recent.shown()


def notify_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the outbox table, with one notification for each time a sensor starts alerting."""
    notifier = AlertNotifier(spark, create_scratch_folder(spark, "notify"))
    _backfill(notifier, sf_dir, "sensor_readings")
    notifier.close()
    return notifier.outbox.read()


def stream_event_time_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return event-time alerts, allowing readings to arrive up to 10 seconds early or late."""
    monitor = EventTimeMonitor(spark, create_scratch_folder(spark, "event-time"))
    _backfill(monitor, sf_dir, "sensor_readings")
    return monitor.close()


def stream_latency_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag abnormal readings on arrival using each sensor's running mean and standard deviation."""
    flagger = LatencyFlagger(spark, create_scratch_folder(spark, "flags"))
    _backfill(flagger, sf_dir, "sensor_readings")
    return flagger.flags.read().select("reading_id", "sensor", "n_before", "abnormal")


def stream_warm_start_flags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Check each valid message for abnormal latency on arrival, with state initialised from the recorded readings."""
    flagger = LatencyFlagger(
        spark, create_scratch_folder(spark, "warm-start"), arrival=MESSAGE_ARRIVAL_ORDER
    )
    flagger.warm_up(load_table(spark, sf_dir, "sensor_readings"))
    with scratch_scope():
        replay = _create_replay(spark, sf_dir, "sensor_messages")
        flagger.backfill(replay, decode_messages(replay.stream).filter("status = 'ok'"))
    return flagger.flags.read().select(
        "topic", "msg_partition", "msg_offset", "sensor", "n_before", "abnormal"
    )


def stream_sensor_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each sensor's baseline statistics after the last reading."""
    job = SensorStatisticsJob(spark, create_scratch_folder(spark, "statistics"))
    _backfill(job, sf_dir, "sensor_readings")
    return job.statistics.read()


def stream_expiring_state(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarise sensor sessions and their abnormal readings, expiring state after 30 seconds of inactivity."""
    monitor = SessionMonitor(spark, create_scratch_folder(spark, "sessions"))
    _backfill(monitor, sf_dir, "sensor_readings")
    return monitor.sessions()


def stream_silent_sensors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each gap of more than 10 seconds in a server's readings and the time they resumed."""
    monitor = SilenceMonitor(spark, create_scratch_folder(spark, "silences"))
    _backfill(monitor, sf_dir, "sensor_readings")
    return monitor.silences.read()


def stream_latency_rollup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Aggregate latency per sensor and minute, deduplicating resent readings and including late arrivals."""
    rollup = MinuteRollup(spark, create_scratch_folder(spark, "rollup"))
    _backfill(rollup, sf_dir, "sensor_readings")
    return rollup.minutes.read()


def stream_import_ratings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest rating text files as they arrive in a directory and return the load log."""
    loader = RatingFileLoader(spark, create_scratch_folder(spark, "loader"))
    with scratch_scope():
        loader.backfill(Replay.of_text_files(load_table(spark, sf_dir, "rating_lines")))
    return loader.load_log()


def stream_item_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each item's mean rating and count, initialised from ``ratings`` and updated from the feed."""
    job = ItemSummaryJob(spark, create_scratch_folder(spark, "items"))
    job.start_from(load_table(spark, sf_dir, "ratings"))
    _backfill(job, sf_dir, "new_ratings")
    return job.summaries()


def stream_model_error(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the stored model's prediction error on the feed, grouped by rating date."""
    tracker = ModelErrorTracker(
        spark, create_scratch_folder(spark, "errors"), load_stored_model(spark, sf_dir)
    )
    _backfill(tracker, sf_dir, "new_ratings")
    return tracker.daily_errors()


def stream_model_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Retrain weekly on the feed and report each run's old and new model errors and the model chosen for serving."""
    refresher = ModelRefresher(
        spark,
        create_scratch_folder(spark, "refresh"),
        load_table(spark, sf_dir, "ratings"),
    )
    refresher.start_from(load_stored_model(spark, sf_dir))
    _backfill(refresher, sf_dir, "new_ratings")
    return refresher.finish()
