"""Live terminal monitor for a sensor fleet, using one-second micro-batches and processing time."""

from __future__ import annotations

from collections.abc import Callable
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tastewatch.operators.alerts import AlertRule
from tastewatch.sources.tables import MESSAGE_ARRIVAL_ORDER
from tastewatch.sources.topics import decode_messages
from tastewatch.streaming.alerting import LatencyMonitor
from tastewatch.streaming.job import MicroBatch, foreach_batch
from tastewatch.workspace import run_in_parallel

MAX_PRINTED_ALERTS = 10


class LiveMonitor(LatencyMonitor):
    """Timestamps messages with their batch's processing time and reports the top active alerts after each batch.

    A single query feeds both alerts and the dashboard, so a message has the same timestamp in each. A one-second
    heartbeat triggers batches while the source is idle. In ``recorded`` mode there is no heartbeat and messages keep
    their log append time, so alerts do not depend on how the recording is split into batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        rule: AlertRule = AlertRule(),
        report: Callable[[str], None] = print,
        recorded: bool = False,
    ):
        super().__init__(spark, output, rule)
        self.report = report
        self.recorded = recorded

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        if self.recorded:
            return super().writers(stream)
        self.recent.publish()
        heartbeat_df = (
            self.spark.readStream.format("rate")
            .option("numPartitions", 1)
            .load()
            .select()
        )
        combined_df = decode_messages(stream).unionByName(
            heartbeat_df, allowMissingColumns=True
        )
        time_unless_invalid = F.when(
            F.coalesce("status", F.lit("ok")) == "ok", F.col("batch_time")
        )
        timestamped_df = combined_df.withColumn("batch_time", F.current_timestamp())
        return {
            "live": foreach_batch(
                timestamped_df, self._process_live, time_unless_invalid, ["status"]
            )
        }

    def alerts_by_second(self) -> DataFrame:
        """Return ``(batch_time, sensor, n_abnormal)`` for each finalized second in which a sensor was alerting."""
        return self.alerts.read().selectExpr(
            "window_end - INTERVAL 1 SECOND AS batch_time", "sensor", "n_abnormal"
        )

    def _process(self, batch: MicroBatch) -> None:
        super()._process(batch)
        self._report(batch)

    def _process_live(self, batch: MicroBatch) -> None:
        steps = self._quarantine_steps(batch)
        prev_state = self.windows.state.before(batch.id)
        if ("ok",) in batch.newest_by_partition:
            valid_df = batch.rows.filter("status = 'ok'")
            order_cols = ("batch_time", *MESSAGE_ARRIVAL_ORDER)
            steps += self._alerting_steps(
                prev_state,
                valid_df,
                order_cols,
                batch.id,
                {"clock": batch.newest_second},
            )
            steps.append(
                partial(
                    self.recent.add,
                    valid_df,
                    "batch_time",
                    batch.newest_second,
                    batch.id,
                )
            )
        elif batch.newest is not None:
            finalized_alerts_df = self.windows.advance(
                prev_state, None, "batch_time", batch.id, {"clock": batch.newest_second}
            )
            steps.append(partial(self._write_alerts, finalized_alerts_df, batch.id))
        run_in_parallel(self.spark, steps)
        self._report(batch)

    def _report(self, batch: MicroBatch) -> None:
        if batch.newest is None:
            return
        now = batch.newest_second
        window_df = self.windows.state.rows_of([batch.id]).filter(
            F.col("second") > now - self.rule.window_seconds
        )
        alerts_df = (
            window_df.groupBy("sensor")
            .agg(F.sum("n_abnormal").alias("n_abnormal"))
            .filter(self.rule.fires())
        )
        top_alerts = (
            alerts_df.orderBy(F.desc("n_abnormal"), "sensor")
            .limit(MAX_PRINTED_ALERTS)
            .collect()
        )
        summary = ", ".join(
            f"sensor {alert.sensor}: {alert.n_abnormal}" for alert in top_alerts
        )
        self.report(
            f"{datetime.fromtimestamp(now, UTC):%H:%M:%S} {summary or 'no alerts'}"
        )
