"""Streaming alert jobs. Each window is written once, after the watermark passes its end.

A reading that arrives after one of its windows has been finalized is written to the ``late`` table. It still counts
towards its sensor's history and any open windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tastewatch.functions.clock import MICROS_PER_SECOND, epoch_second
from tastewatch.operators.alerts import AlertRule
from tastewatch.operators.anomalies import (
    MEASUREMENT_ORDER,
    is_within_time_tolerance,
    filter_timestamped_readings,
    filter_valid_latencies,
)
from tastewatch.sources.batches import CLOSING_BATCH, Snapshot
from tastewatch.sources.tables import (
    MESSAGE_ARRIVAL_ORDER,
    MESSAGE_PARTITION_KEYS,
    READING_ARRIVAL_ORDER,
    READING_SCHEMA,
)
from tastewatch.sources.topics import DECODED_SCHEMA, decode_messages
from tastewatch.streaming.dashboard import RecentLatencies
from tastewatch.streaming.job import MicroBatch, StreamJob, foreach_batch
from tastewatch.streaming.state import (
    MAX_WATERMARK,
    MIN_WATERMARK,
    OpenWindowState,
    SensorHistoryState,
    get_watermark,
)
from tastewatch.workspace import run_in_parallel

ALERT_SCHEMA = (
    "sensor bigint, window_start timestamp, window_end timestamp, n_abnormal bigint"
)
NOTIFICATION_SCHEMA = "sensor bigint, window_end timestamp, n_abnormal bigint"
PENDING_READING_SCHEMA = (
    "sensor bigint, latency double, measured_at timestamp, reading_id bigint"
)
CLOSED_MARKER = "_closed"

Step = Callable[[], None]


@dataclass(frozen=True)
class WatermarkPolicy:
    """Controls how the watermark advances across the partitions of a message log.

    A window closes once every partition is ``grace_seconds`` past its end. A partition missing from a batch holds the
    watermark back by up to ``idle_seconds`` behind the latest message, or indefinitely if that is None. This applies
    to all previously seen partitions and to the ``(topic, partition)`` pairs in ``expected``.
    """

    grace_seconds: int = 0
    idle_seconds: int | None = 300
    expected: Sequence[tuple[str, int]] = ()

    def progress(self, prev_state: Snapshot, batch: MicroBatch) -> dict[str, Any]:
        """Return the updated metadata: each partition's latest second (``reached``) and the watermark (``clock``)."""
        latest_seconds = dict.fromkeys(self.expected, MIN_WATERMARK)
        latest_seconds |= {
            tuple(partition): second
            for partition, second in prev_state.notes.get("reached", ())
        }
        for partition, max_micros in batch.newest_by_partition.items():
            latest_seconds[partition] = max(
                max_micros // MICROS_PER_SECOND,
                latest_seconds.get(partition, MIN_WATERMARK),
            )
        idle_floor = (
            MIN_WATERMARK
            if self.idle_seconds is None
            else max(latest_seconds.values()) - self.idle_seconds
        )
        watermark = min(
            second if key in batch.newest_by_partition else max(second, idle_floor)
            for key, second in latest_seconds.items()
        )
        return {
            "reached": list(latest_seconds.items()),
            "clock": watermark - self.grace_seconds,
        }


class AlertingJob(StreamJob):
    """Flags abnormal latencies against each sensor's history and writes finalized alert windows to ``alerts``.

    If ``notifies`` is set, the job also writes a row to ``outbox`` whenever a sensor starts alerting.
    """

    late_schema = READING_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        rule: AlertRule = AlertRule(),
        notifies: bool = False,
    ):
        super().__init__(spark, output)
        self.rule = rule
        self.notifies = notifies
        self.alerts = self.log("alerts", ALERT_SCHEMA)
        self.outbox = self.log("outbox", NOTIFICATION_SCHEMA)
        self.late = self.log("late", self.late_schema)
        self.histories = SensorHistoryState(self, rule.band)
        self.windows = OpenWindowState(self, rule)

    def close(self) -> DataFrame:
        """Close the stream permanently, flush any open windows and return all alerts."""
        self.stop()
        if not self.is_closed():
            self.output.publish_text(CLOSED_MARKER, "")
        self._write_alerts(self._remaining_alerts(), CLOSING_BATCH)
        return self.alerts.read()

    def is_closed(self) -> bool:
        return self.output.has(CLOSED_MARKER)

    def _launch(self, stream: DataFrame, every: str | None) -> Iterator[StreamingQuery]:
        if self.is_closed():
            raise RuntimeError(f"the stream under {self.output.path} has been closed")
        return super()._launch(stream, every)

    def _remaining_alerts(self) -> DataFrame:
        return self.windows.unfinished(self.windows.state.latest())

    def _alerting_steps(
        self,
        prev_state: Snapshot,
        df: DataFrame,
        order_cols: Sequence[str],
        batch_id: int,
        progress: Mapping[str, Any],
    ) -> list[Step]:
        """Return the independent write steps for ``df``, windowing on the first column of ``order_cols``."""
        df = df.select("sensor", "latency", *order_cols)

        def emit_alerts() -> None:
            flagged_df = self.histories.flag(df, order_cols, batch_id)
            alerts_df = self.windows.advance(
                prev_state, flagged_df, order_cols[0], batch_id, progress
            )
            if progress["clock"] > get_watermark(prev_state):
                self._write_alerts(alerts_df, batch_id)

        return [emit_alerts, partial(self.histories.add, df, batch_id)]

    def _late_steps(
        self, prev_state: Snapshot, df: DataFrame, time_col: str, batch: MicroBatch
    ) -> list[Step]:
        if batch.oldest // MICROS_PER_SECOND >= get_watermark(prev_state):
            return []
        return [
            partial(
                self.late.write, df.filter(_is_late(time_col, prev_state)), batch.id
            )
        ]

    def _write_alerts(self, windows_df: DataFrame, batch_id: int) -> None:
        start, end = self.rule.window_bounds()
        outputs = {self.alerts: windows_df.select("sensor", start, end, "n_abnormal")}
        if self.notifies:
            outputs[self.outbox] = windows_df.filter("is_onset").select(
                "sensor", end, "n_abnormal"
            )
        run_in_parallel(
            self.spark,
            [partial(log.write, df, batch_id) for log, df in outputs.items()],
        )


def _is_late(time_col: str, state: Snapshot) -> Column:
    return epoch_second(time_col) < get_watermark(state)


class LatencyMonitor(AlertingJob):
    """Reads raw messages once to produce arrival-time alerts, a ``quarantine`` table and the dashboard view."""

    late_schema = DECODED_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        rule: AlertRule = AlertRule(),
        patience: WatermarkPolicy = WatermarkPolicy(),
        notifies: bool = False,
    ):
        super().__init__(spark, output, rule, notifies)
        self.patience = patience
        self.quarantine = self.log("quarantine", DECODED_SCHEMA)
        self.recent = RecentLatencies(self)

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        self.recent.publish()
        time_if_valid = F.when(F.col("status") == "ok", F.col("appended_at"))
        return {
            "monitor": foreach_batch(
                decode_messages(stream),
                self._process,
                time_if_valid,
                MESSAGE_PARTITION_KEYS,
            )
        }

    def _process(self, batch: MicroBatch) -> None:
        steps = self._quarantine_steps(batch)
        if batch.newest is not None:
            prev_state = self.windows.state.before(batch.id)
            valid_df = batch.rows.filter("status = 'ok'")
            progress = self.patience.progress(prev_state, batch)
            steps += self._alerting_steps(
                prev_state, valid_df, MESSAGE_ARRIVAL_ORDER, batch.id, progress
            )
            steps += self._late_steps(prev_state, valid_df, "appended_at", batch)
            steps.append(
                partial(
                    self.recent.add,
                    valid_df,
                    "appended_at",
                    batch.newest_second,
                    batch.id,
                )
            )
        run_in_parallel(self.spark, steps)

    def _quarantine_steps(self, batch: MicroBatch) -> list[Step]:
        return (
            [
                partial(
                    self.quarantine.write, batch.rows.filter("status != 'ok'"), batch.id
                )
            ]
            if batch.n_untimed
            else []
        )


class AlertNotifier(AlertingJob):
    """Raises arrival-time alerts on typed readings and writes an ``outbox`` for a mailer or pager to consume."""

    def __init__(self, spark: SparkSession, output: str, rule: AlertRule = AlertRule()):
        super().__init__(spark, output, rule, notifies=True)

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "notifier": foreach_batch(
                filter_valid_latencies(stream), self._process, "received_at"
            )
        }

    def _process(self, batch: MicroBatch) -> None:
        prev_state = self.windows.state.before(batch.id)
        steps = self._alerting_steps(
            prev_state,
            batch.rows,
            READING_ARRIVAL_ORDER,
            batch.id,
            {"clock": batch.newest_second},
        )
        run_in_parallel(
            self.spark,
            steps + self._late_steps(prev_state, batch.rows, "received_at", batch),
        )


class EventTimeMonitor(AlertingJob):
    """Raises event-time alerts on readings that arrive out of order.

    Readings whose event and arrival times differ by more than ``tolerance_seconds`` go only to the ``late`` table. The
    rest are buffered in ``pending`` until the watermark passes them, then processed in event-time order.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        rule: AlertRule = AlertRule(),
        tolerance_seconds: int = 10,
    ):
        super().__init__(spark, output, rule)
        self.tolerance_seconds = tolerance_seconds
        self.pending = self.snapshots("pending", PENDING_READING_SCHEMA)

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {
            "monitor": foreach_batch(
                filter_timestamped_readings(stream), self._process, "received_at"
            )
        }

    def _process(self, batch: MicroBatch) -> None:
        prev_state = self.windows.state.before(batch.id)
        within_tolerance = is_within_time_tolerance(self.tolerance_seconds)
        watermark = max(
            batch.newest_second - self.tolerance_seconds, get_watermark(prev_state)
        )
        incoming_df = batch.rows.filter(within_tolerance).select(
            "sensor", "latency", *MEASUREMENT_ORDER
        )
        buffered_df = incoming_df.unionByName(self.pending.before(batch.id).rows)
        is_ready = epoch_second("measured_at") < watermark
        steps = [
            *self._alerting_steps(
                prev_state,
                buffered_df.filter(is_ready),
                MEASUREMENT_ORDER,
                batch.id,
                {"clock": watermark},
            ),
            partial(self.pending.write, buffered_df.filter(~is_ready), batch.id),
            partial(
                self.late.write,
                batch.rows.filter(
                    ~within_tolerance | _is_late("measured_at", prev_state)
                ),
                batch.id,
            ),
        ]
        run_in_parallel(self.spark, steps)

    def _remaining_alerts(self) -> DataFrame:
        flagged_df = self.histories.flag(
            self.pending.latest().rows, MEASUREMENT_ORDER, CLOSING_BATCH
        )
        prev_state = self.windows.state.latest()
        return self.windows.advance(
            prev_state,
            flagged_df,
            "measured_at",
            CLOSING_BATCH,
            {"clock": MAX_WATERMARK},
        )
