"""Streaming jobs for sensor inactivity detection and sessionization.

Both jobs first aggregate a batch into one activity span per sensor and ``gap_seconds`` period. A span cannot
contain a gap longer than that threshold, so only spans, not individual readings, need to be sorted per sensor.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tastewatch.functions import moments
from tastewatch.functions.clock import MICROS_PER_SECOND, epoch_period, micros_between
from tastewatch.operators.anomalies import Band, filter_valid_latencies
from tastewatch.operators.ordered import with_running_moments
from tastewatch.operators.skew import skew_join
from tastewatch.sources.tables import READING_ARRIVAL_ORDER
from tastewatch.streaming.job import MicroBatch, StreamJob, foreach_batch
from tastewatch.streaming.state import get_watermark
from tastewatch.workspace import cached, run_in_parallel

SILENCE_SCHEMA = "sensor bigint, last_seen_at timestamp, resumed_at timestamp"
SESSION_SCHEMA = "sensor bigint, started_at timestamp, ended_at timestamp, n_readings bigint, n_abnormal bigint"


def _with_period(readings_df: DataFrame, gap_seconds: int) -> DataFrame:
    return readings_df.withColumn("period", epoch_period("received_at", gap_seconds))


def _aggregate_activity_spans(readings_df: DataFrame) -> DataFrame:
    time_bounds = (
        F.min("received_at").alias("first"),
        F.max("received_at").alias("last"),
    )
    return readings_df.groupBy("sensor", "period").agg(*time_bounds)


def _sensor_time_window() -> WindowSpec:
    return Window.partitionBy("sensor").orderBy("first", "period")


class SilenceMonitor(StreamJob):
    """Writes a row to ``silences`` when a sensor is inactive for more than ``gap_seconds``.

    The row is written as soon as other sensors' readings reveal the gap, and updated when the sensor resumes.
    """

    def __init__(self, spark: SparkSession, output: str, gap_seconds: int = 10):
        super().__init__(spark, output)
        self.gap_seconds = gap_seconds
        self.silences = self.log(
            "silences", SILENCE_SCHEMA, key=["sensor", "last_seen_at"]
        )
        self.last_seen = self.snapshots("last_seen", "sensor bigint, last timestamp")

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        activity_df = stream.filter("sensor IS NOT NULL").select(
            "sensor", "received_at"
        )
        return {"silences": foreach_batch(activity_df, self._process, "received_at")}

    def _process(self, batch: MicroBatch) -> None:
        prev_state = self.last_seen.before(batch.id)
        watermark = max(batch.newest, get_watermark(prev_state))
        gap_micros = self.gap_seconds * MICROS_PER_SECOND
        spans_df = _aggregate_activity_spans(
            _with_period(batch.rows, self.gap_seconds)
        ).unionByName(
            prev_state.rows.withColumn("first", F.col("last")), allowMissingColumns=True
        )
        last_seen = F.unix_micros("last_seen_at")
        is_closed_gap = micros_between("last_seen_at", "resumed_at") > gap_micros
        is_new_gap = (
            F.isnull("resumed_at")
            & (last_seen < watermark - gap_micros)
            & (last_seen >= get_watermark(prev_state) - gap_micros)
        )
        silences_df = spans_df.select(
            "sensor",
            F.col("last").alias("last_seen_at"),
            F.lead("first").over(_sensor_time_window()).alias("resumed_at"),
        ).filter(is_closed_gap | is_new_gap)
        last_seen_df = spans_df.groupBy("sensor").agg(F.max("last").alias("last"))
        steps = [
            partial(self.silences.write, silences_df, batch.id),
            partial(self.last_seen.write, last_seen_df, batch.id, {"clock": watermark}),
        ]
        run_in_parallel(self.spark, steps)


class SessionMonitor(StreamJob):
    """Flags abnormal latencies with bounded state, evicting sensors inactive for more than ``gap_seconds``.

    An expired session moves from ``open_sessions`` to ``ended_sessions``. If the sensor resumes, its warm-up restarts.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        band: Band = Band(),
        gap_seconds: int = 30,
    ):
        super().__init__(spark, output)
        self.band = band
        self.gap_seconds = gap_seconds
        self.ended = self.log("ended_sessions", SESSION_SCHEMA)
        self.open = self.snapshots(
            "open_sessions", f"{SESSION_SCHEMA}, moments {moments.MOMENTS_SCHEMA}"
        )

    def sessions(self) -> DataFrame:
        """Return all sessions, both ended and open."""
        return self.ended.read().unionByName(self.open.latest().rows.drop("moments"))

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        valid_df = filter_valid_latencies(stream).select(
            "sensor", "latency", *READING_ARRIVAL_ORDER
        )
        return {"sessions": foreach_batch(valid_df, self._process, "received_at")}

    def _process(self, batch: MicroBatch) -> None:
        session_keys = ["sensor", "started_at"]
        open_sessions_df = self.open.before(batch.id).rows
        readings_df = self._with_session_start(batch.rows, open_sessions_df)
        running_moments_df = with_running_moments(
            readings_df,
            session_keys,
            READING_ARRIVAL_ORDER,
            "latency",
            prior=open_sessions_df,
        )
        batch_stats_df = running_moments_df.groupBy(*session_keys).agg(
            F.max("received_at").alias("last"),
            F.sum(self.band.flag()).alias("n_flagged"),
            moments.aggregate_moments("latency").alias("added"),
        )
        merged_moments = moments.merge("moments", "added")
        sessions_df = batch_stats_df.join(
            open_sessions_df, session_keys, "full"
        ).select(
            *session_keys,
            F.greatest("ended_at", "last").alias("ended_at"),
            merged_moments["n"].alias("n_readings"),
            (F.zeroifnull("n_abnormal") + F.zeroifnull("n_flagged")).alias(
                "n_abnormal"
            ),
            merged_moments.alias("moments"),
        )
        has_expired = (
            F.unix_micros("ended_at")
            < batch.newest - self.gap_seconds * MICROS_PER_SECOND
        )
        with cached(sessions_df):
            steps = [
                partial(
                    self.ended.write,
                    sessions_df.filter(has_expired).drop("moments"),
                    batch.id,
                ),
                partial(self.open.write, sessions_df.filter(~has_expired), batch.id),
            ]
            run_in_parallel(self.spark, steps)

    def _with_session_start(
        self, readings_df: DataFrame, open_sessions_df: DataFrame
    ) -> DataFrame:
        """Add ``started_at``, which identifies the new or existing session each reading belongs to."""
        readings_df = _with_period(readings_df, self.gap_seconds)
        open_spans_df = open_sessions_df.selectExpr(
            "sensor", "started_at AS first", "ended_at AS last"
        )
        is_same_session = (
            micros_between(F.lag("last").over(_sensor_time_window()), "first")
            <= self.gap_seconds * MICROS_PER_SECOND
        )
        session_starts_df = (
            _aggregate_activity_spans(readings_df)
            .unionByName(open_spans_df, allowMissingColumns=True)
            .withColumn(
                "started_at", F.when(is_same_session, None).otherwise(F.col("first"))
            )
            .select(
                "sensor",
                "period",
                F.max("started_at").over(_sensor_time_window()).alias("started_at"),
            )
        )
        return skew_join(readings_df, (session_starts_df, ["sensor", "period"])).drop(
            "period"
        )
