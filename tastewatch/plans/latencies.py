"""Batch jobs for recorded latency readings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastewatch.operators.alerts import AlertRule, alert_windows
from tastewatch.sources.store import Table
from tastewatch.sources.tables import MESSAGE_PARTITION_KEYS
from tastewatch.sources.topics import MESSAGES_PER_BATCH, Topics, encode_readings
from tastewatch.streaming.alerting import LatencyMonitor, WatermarkPolicy
from tastewatch.workspace import run_in_parallel

SENSOR_TOPIC = "sensor"


def backfill_alerts(
    readings: DataFrame, path: str, rule: AlertRule = AlertRule()
) -> Table:
    """Compute alerts from the readings by event time and overwrite the table at ``path``."""
    alerts_table = Table(readings.sparkSession, path, ["sensor", "window_start"])
    alerts_table.replace(alert_windows(readings, rule))
    return alerts_table


def publish_readings(
    readings: DataFrame,
    topics: Topics,
    rejected_path: str,
    lag_seconds: Sequence[int] = (0,),
    name: str | None = None,
) -> None:
    """Publish readings to the single topic in ``topics``, and write unencodable ones to a table at ``rejected_path``.

    See :meth:`Topics.send` for ``lag_seconds`` and ``name``.
    """
    if len(topics.names) != 1:
        raise ValueError("messages are published to exactly one named topic")
    spark = readings.sparkSession
    messages, rejected = encode_readings(readings, topics.names[0])
    send = partial(topics.send, messages, lag_seconds, name)
    run_in_parallel(
        spark, [send, partial(Table(spark, rejected_path).replace, rejected)]
    )


def notify_from_readings(
    readings: DataFrame,
    output_dir: str,
    rule: AlertRule = AlertRule(),
    lag_seconds: Sequence[int] = (0, 0),
    messages_per_batch: int = MESSAGES_PER_BATCH,
) -> DataFrame:
    """Publish readings to ``output_dir/topic``, monitor all of them, and write notifications to ``output_dir/outbox``.

    The topic has one partition per entry of ``lag_seconds``, so partition lag can be simulated. Alerts do not depend on
    the lags or the batch size. A second call resumes where the first one stopped. Returns all alerts with a
    ``notified`` flag.
    """
    spark = readings.sparkSession
    topics = Topics(
        (SENSOR_TOPIC,),
        folder=f"{output_dir}/topic",
        messages_per_batch=messages_per_batch,
    )
    topics = replace(
        topics, files_per_batch=messages_per_batch // topics.messages_per_file
    )
    publish_readings(
        readings, topics, f"{output_dir}/set_aside", lag_seconds, name="readings"
    )

    partitions = [
        tuple(row)
        for row in topics.read(spark)
        .select(*MESSAGE_PARTITION_KEYS)
        .distinct()
        .collect()
    ]
    monitor = LatencyMonitor(
        spark,
        output_dir,
        rule,
        WatermarkPolicy(idle_seconds=None, expected=partitions),
        notifies=True,
    )
    if not monitor.is_closed():
        monitor.run(topics.watch(spark))
    alerts = monitor.close()
    notified = monitor.outbox.read().select(
        "sensor", "window_end", F.lit(True).alias("notified")
    )
    return (
        alerts.join(notified, ["sensor", "window_end"], "left")
        .select(*alerts.columns, "notified")
        .fillna(False)
    )
