"""Streaming jobs that maintain the sensor tables: anomaly flags, running statistics and per-minute rollups."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tastewatch.functions import moments
from tastewatch.functions.clock import MICROS_PER_SECOND, minute_start
from tastewatch.functions.numbers import finite_or_null
from tastewatch.operators.anomalies import (
    Band,
    is_within_time_tolerance,
    filter_timestamped_readings,
    filter_valid_latencies,
)
from tastewatch.sources.batches import BatchLog
from tastewatch.sources.tables import READING_ARRIVAL_ORDER, READING_SCHEMA
from tastewatch.streaming.copies import deduplicate_stream
from tastewatch.streaming.job import MicroBatch, StreamJob, foreach_batch, upsert_writer
from tastewatch.streaming.state import SensorHistoryState, get_watermark
from tastewatch.workspace import cached, run_in_parallel

FLAG_SCHEMA = "sensor bigint, latency double, n_before bigint, abnormal int"
MEASUREMENT_SCHEMA = "sensor bigint, measured_at timestamp, latency double"
STATISTICS_SCHEMA = "sensor bigint, n bigint, total double, total_squares double, mean double, stddev double, warmed_up boolean"
MINUTE_ROLLUP_SCHEMA = (
    "sensor bigint, minute_start timestamp, n_readings bigint, "
    "avg_latency double, min_latency double, max_latency double"
)


class LatencyFlagger(StreamJob):
    """Appends each reading with a non-null sensor to ``flags``, with its prior reading count and anomaly flag.

    The stream must contain ``sensor``, ``latency`` and the ``arrival`` columns. Null or non-finite
    latencies are never flagged as abnormal and are excluded from the history.
    """

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        band: Band = Band(),
        arrival: Sequence[str] = READING_ARRIVAL_ORDER,
    ):
        super().__init__(spark, output)
        self.arrival = arrival
        self.flags = BatchLog.found_at(spark, (self.output / "flags").path) or self.log(
            "flags", FLAG_SCHEMA
        )
        self.histories = SensorHistoryState(self, band)

    def warm_up(self, readings: DataFrame) -> None:
        """Initialize each sensor's state from historical latencies, unless the job already has state."""
        self.histories.start_from(filter_valid_latencies(readings))

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        latency = finite_or_null("latency").alias("latency")
        readings = stream.filter("sensor IS NOT NULL").select(
            *self.arrival, "sensor", latency
        )
        self.flags.schema = (
            f"{stream.select(*self.arrival).schema.toNullable().toDDL()}, {FLAG_SCHEMA}"
        )
        return {"flags": foreach_batch(readings, self._process)}

    def _process(self, batch: MicroBatch) -> None:
        def append_flags() -> None:
            self.flags.write(
                self.histories.flag(batch.rows, self.arrival, batch.id), batch.id
            )

        run_in_parallel(
            self.spark,
            [append_flags, partial(self.histories.add, batch.rows, batch.id)],
        )


class SensorStatisticsJob(StreamJob):
    """Maintains each sensor's running count, sums, mean and standard deviation in the ``statistics`` table."""

    def __init__(self, spark: SparkSession, output: str, band: Band = Band()):
        super().__init__(spark, output)
        self.band = band
        self.statistics = self.log("statistics", STATISTICS_SCHEMA, key=["sensor"])

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        statistics = (
            filter_valid_latencies(stream)
            .groupBy("sensor")
            .agg(
                F.sum("latency").alias("total"),
                F.sum(F.col("latency") * F.col("latency")).alias("total_squares"),
                moments.aggregate_moments("latency").alias("history"),
            )
            .select(
                "sensor",
                "history.n",
                "total",
                "total_squares",
                "history.mean",
                moments.stddev("history").alias("stddev"),
                self.band.is_warm().alias("warmed_up"),
            )
        )
        return {"statistics": upsert_writer(statistics, self.statistics)}


class MinuteRollup(StreamJob):
    """Deduplicates readings and maintains aggregates per sensor and event-time minute in ``minutes``.

    Readings whose event and arrival times differ by more than ``tolerance_seconds`` are quarantined; see :meth:`late`.
    """

    def __init__(self, spark: SparkSession, output: str, tolerance_seconds: int = 60):
        super().__init__(spark, output)
        self.tolerance_seconds = tolerance_seconds
        self.measurements = self.log("measurements", MEASUREMENT_SCHEMA)
        self.minutes = self.log(
            "minutes", MINUTE_ROLLUP_SCHEMA, key=["sensor", "minute_start"]
        )
        self.open = self.snapshots("open_minutes", MINUTE_ROLLUP_SCHEMA)
        self._late_path = f"{self.output.path}/late"

    def late(self) -> DataFrame:
        """Return the readings quarantined for exceeding the time tolerance."""
        return self.spark.read.schema(READING_SCHEMA).parquet(self._late_path)

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        timestamped_df = filter_timestamped_readings(stream)
        is_on_time = is_within_time_tolerance(self.tolerance_seconds)
        readings = timestamped_df.filter(is_on_time).select(
            "sensor", "measured_at", "latency"
        )
        return {
            "measurements": deduplicate_stream(
                readings, self.measurements, readings.columns, "measured_at"
            ),
            "minutes": foreach_batch(
                self.measurements.watch(), self._process, "measured_at"
            ),
            "late": timestamped_df.filter(~is_on_time)
            .writeStream.format("parquet")
            .option("path", self._late_path),
        }

    def _process(self, batch: MicroBatch) -> None:
        """Upsert a batch's aggregates. Recent minutes are kept in state; only older data triggers a table read."""
        previous_state = self.open.before(batch.id)
        watermark = max(
            get_watermark(previous_state),
            batch.newest_second - 2 * self.tolerance_seconds,
        )
        existing_df = previous_state.rows
        min_event_second = batch.oldest // MICROS_PER_SECOND
        if min_event_second < get_watermark(previous_state):
            existing_df = self.minutes.read(before_batch=batch.id).filter(
                _is_at_or_after_minute(min_event_second)
            )
        updates_df = batch.rows.select(
            "sensor",
            minute_start("measured_at").alias("minute_start"),
            F.lit(1).alias("n_readings"),
            *(
                F.col("latency").alias(name)
                for name in ("avg_latency", "min_latency", "max_latency")
            ),
            F.lit(True).alias("is_changed"),
        )
        merged_df = (
            updates_df.unionByName(existing_df, allowMissingColumns=True)
            .groupBy(*self.minutes.key)
            .agg(
                F.sum("n_readings").alias("n_readings"),
                F.expr("sum(n_readings * avg_latency) / sum(n_readings)").alias(
                    "avg_latency"
                ),
                F.min("min_latency").alias("min_latency"),
                F.max("max_latency").alias("max_latency"),
                F.max("is_changed").alias("is_changed"),
            )
        )
        with cached(merged_df):
            self.minutes.write(
                merged_df.filter("is_changed").drop("is_changed"), batch.id
            )
            self.open.write(
                merged_df.filter(_is_at_or_after_minute(watermark)).drop("is_changed"),
                batch.id,
                {"clock": watermark},
            )


def _is_at_or_after_minute(epoch_second: int) -> Column:
    return F.col("minute_start") >= minute_start(
        F.timestamp_seconds(F.lit(epoch_second))
    )
