"""State that the monitoring jobs persist between micro-batches.

Spark's keyed state functions send all rows of a key to one task. Order-dependent jobs therefore store their
state as small snapshots and process each micro-batch with the batch operators, which split a hot sensor across
many tasks. Each batch starts from the snapshot that precedes it, so reprocessing is idempotent.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastewatch.functions import moments
from tastewatch.functions.columns import evaluate_once
from tastewatch.operators.alerts import (
    AlertRule,
    alerts_with_onsets,
    aggregate_per_second,
)
from tastewatch.operators.anomalies import Band
from tastewatch.operators.latency_reports import DASHBOARD_SECONDS
from tastewatch.operators.ordered import with_running_moments
from tastewatch.sources.batches import OPENING_BATCH, Snapshot
from tastewatch.streaming.job import StreamJob

# Sentinel watermarks that fall before and after all data.
MIN_WATERMARK = -(2**62)
MAX_WATERMARK = 2**62


def get_watermark(state: Snapshot) -> int:
    """Return the snapshot's watermark, or ``MIN_WATERMARK`` if it has none."""
    return state.notes.get("clock", MIN_WATERMARK)


class SensorHistoryState:
    """Tracks the running moments of all latencies reported by each sensor."""

    def __init__(self, job: StreamJob, band: Band):
        self.state = job.snapshots(
            "histories", f"sensor bigint, moments {moments.MOMENTS_SCHEMA}"
        )
        self._flag_columns = {
            "n_before": F.col("history.n"),
            "abnormal": evaluate_once(band.flag()),
        }
        self._moments = moments.aggregate_moments("latency")

    def start_from(self, readings: DataFrame) -> None:
        """Initialize the state from historical ``(sensor, latency)`` rows, unless it already exists."""
        if not self.state.batch_ids():
            self.state.write(
                readings.groupBy("sensor").agg(self._moments.alias("moments")),
                OPENING_BATCH,
            )

    def flag(
        self, batch_df: DataFrame, order_by: Sequence[str], batch_id: int
    ) -> DataFrame:
        """Add the ``n_before`` and ``abnormal`` columns to a batch."""
        with_history_df = with_running_moments(
            batch_df,
            ["sensor"],
            order_by,
            "latency",
            prior=self.state.before(batch_id).rows,
        )
        return with_history_df.withColumns(self._flag_columns).drop("history")

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a batch's latency moments into the per-sensor state."""
        batch_moments_df = batch_df.groupBy("sensor").agg(self._moments.alias("added"))
        joined_df = batch_moments_df.join(
            self.state.before(batch_id).rows, "sensor", "full"
        )
        self.state.write(
            joined_df.select(
                "sensor", moments.merge("moments", "added").alias("moments")
            ),
            batch_id,
        )

    def summary(self) -> DataFrame:
        """Return each sensor's current baseline as ``(sensor, n, mean, stddev)``."""
        histories = self.state.latest().rows
        return histories.select(
            "sensor",
            "moments.n",
            "moments.mean",
            moments.stddev("moments").alias("stddev"),
        )


class OpenWindowState:
    """Retains abnormal reading counts per sensor and second while an open window or the dashboard needs them."""

    def __init__(self, job: StreamJob, rule: AlertRule):
        self.state = job.snapshots(
            "open_windows", "sensor bigint, second bigint, n_abnormal bigint"
        )
        self.rule = rule

    def advance(
        self,
        previous_state: Snapshot,
        flagged_df: DataFrame | None,
        time_col: str,
        batch_id: int,
        progress: Mapping[str, Any],
    ) -> DataFrame:
        """Add a batch's counts to the state and return alerts for the windows closed by the new watermark.

        ``progress["clock"]`` supplies the watermark in epoch seconds. Each window is emitted by exactly one batch.
        """
        watermark = max(progress["clock"], get_watermark(previous_state))
        counts_df = previous_state.rows
        if flagged_df is not None:
            counts_df = counts_df.unionByName(
                aggregate_per_second(flagged_df.filter("abnormal = 1"), time_col)
            )
        is_retained = (
            F.col("second")
            >= get_watermark(previous_state)
            - self.rule.window_seconds
            - DASHBOARD_SECONDS
        )
        rule_config = {
            "window_seconds": self.rule.window_seconds,
            "threshold": self.rule.threshold,
        }
        self.state.write(
            counts_df.filter(is_retained),
            batch_id,
            {**progress, "clock": watermark, "rule": rule_config},
        )
        return self._alerts(
            self.state.rows_of([batch_id]), get_watermark(previous_state), watermark
        )

    def unfinished(self, state: Snapshot) -> DataFrame:
        """Return provisional alerts, based on the counts so far, for windows that no batch has emitted yet."""
        return self._alerts(state.rows, get_watermark(state), MAX_WATERMARK)

    def _alerts(
        self, counts_df: DataFrame, previous_watermark: int, watermark: int
    ) -> DataFrame:
        window_end = F.col("start") + self.rule.window_seconds
        recent_counts_df = counts_df.filter(
            F.col("second") >= previous_watermark - self.rule.window_seconds
        )
        return alerts_with_onsets(recent_counts_df, self.rule).filter(
            (window_end > previous_watermark) & (window_end <= watermark)
        )
