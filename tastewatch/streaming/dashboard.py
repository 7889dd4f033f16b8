"""Expose the most recent seconds of the latency stream as a view for dashboards to query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tastewatch.functions.numbers import floor_div
from tastewatch.operators.latency_reports import DASHBOARD_SECONDS, to_dashboard_rows
from tastewatch.sources.batches import BATCH_ID_COLUMN, Snapshot
from tastewatch.sources.folder import OwnedPath
from tastewatch.sources.topics import decode_messages
from tastewatch.streaming.job import MicroBatch, StreamJob, foreach_batch
from tastewatch.streaming.state import get_watermark

# The view that dashboards query, and how long rows are retained for in-flight queries.
VIEW_NAME = "sensor_data"
RETENTION_SECONDS = 60
# Rows are partitioned and expired in periods of this length.
PERIOD_SECONDS = 5

DASHBOARD_SCHEMA = "sensor bigint, latency double, timestamp bigint, time string"


class RecentLatencies:
    """Retains roughly the last ``kept_seconds`` in ``recent`` and exposes the last ``shown_seconds`` as a view.

    Each row is written once, to ``period=<n>/batch_id=<n>``, and partitions expire after the retention period. A job
    deletes only its own writes, so expired partitions from a previous run are moved to ``_expired`` instead.
    """

    def __init__(
        self,
        job: StreamJob,
        view: str = VIEW_NAME,
        shown_seconds: int = DASHBOARD_SECONDS,
        kept_seconds: int = RETENTION_SECONDS,
    ):
        if not 0 < shown_seconds <= kept_seconds:
            raise ValueError(
                f"cannot show {shown_seconds} seconds while keeping {kept_seconds}"
            )
        self.spark = job.spark
        self.folder = job.output / "recent"
        self.state = job.snapshots("recent/_clock", DASHBOARD_SCHEMA)
        self.view = view
        self.shown_seconds = shown_seconds
        self.kept_seconds = kept_seconds
        self._own: dict[int, list[OwnedPath]] = {}

    def add(
        self, df: DataFrame, time_col: str, newest_second: int, batch_id: int
    ) -> None:
        """Append a batch of ``(sensor, latency)`` rows timestamped by ``time_col`` and refresh the view."""
        watermark = max(newest_second, get_watermark(self.state.before(batch_id)))
        retention_cutoff = watermark - self.kept_seconds + 1
        self._file(
            to_dashboard_rows(df, time_col).filter(
                F.col("timestamp") >= retention_cutoff
            ),
            batch_id,
        )
        self.state.write(None, batch_id, {"clock": watermark})
        self.publish()
        self._expire(before_period=retention_cutoff // PERIOD_SECONDS)

    def seconds_shown(self, state: Snapshot) -> range:
        return range(
            get_watermark(state) - self.shown_seconds + 1, get_watermark(state) + 1
        )

    def shown(self, state: Snapshot | None = None) -> DataFrame:
        """Return the last ``shown_seconds`` of rows as of ``state``, which defaults to the latest snapshot."""
        state = state or self.state.latest()
        start_second = self.seconds_shown(state).start
        periods = [
            period
            for period in self.folder.numbers("period")
            if period >= start_second // PERIOD_SECONDS
        ]
        if state.batch_id is None or not periods:
            return self.state.rows_of([])
        reader = self.spark.read.schema(
            f"{DASHBOARD_SCHEMA}, period bigint, {BATCH_ID_COLUMN} bigint"
        ).option("basePath", self.folder.path)
        df = reader.parquet(
            *(f"{self.folder.path}/period={period}" for period in periods)
        )
        return df.filter(
            (F.col("timestamp") >= start_second)
            & (F.col(BATCH_ID_COLUMN) <= state.batch_id)
        ).drop("period", BATCH_ID_COLUMN)

    def publish(self) -> None:
        """Refresh the temporary view with the latest rows."""
        self.shown().createOrReplaceTempView(self.view)

    def _file(self, df: DataFrame, batch_id: int) -> None:
        batch_dir = f"{BATCH_ID_COLUMN}={batch_id}"
        with_period_df = df.withColumn("period", floor_div("timestamp", PERIOD_SECONDS))
        with self.folder.draft() as staging:
            with_period_df.write.partitionBy("period").parquet(staging.path)
            for period in staging.numbers("period"):
                period_dir = f"period={period}"
                if not self.folder.has(f"{period_dir}/{batch_dir}"):
                    owned_path = OwnedPath(
                        self.folder,
                        (
                            f"{period_dir}/{batch_dir}"
                            if self.folder.has(period_dir)
                            else period_dir
                        ),
                    )
                    staging.move(period_dir, self.folder / period_dir, batch_dir)
                    self._own.setdefault(period, []).append(owned_path)

    def _expire(self, before_period: int) -> None:
        for period in self.folder.numbers("period"):
            if period < before_period:
                for owned_path in self._own.pop(period, ()):
                    owned_path.remove()
                if self.folder.has(f"period={period}"):
                    self.folder.move(f"period={period}", self.folder / "_expired")


class LatencyDashboard(StreamJob):
    """Maintains the ``sensor_data`` view from a stream of raw messages."""

    def __init__(self, spark: SparkSession, output: str, view: str = VIEW_NAME):
        super().__init__(spark, output)
        self.recent = RecentLatencies(self, view)

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        self.recent.publish()
        valid_df = (
            decode_messages(stream)
            .filter("status = 'ok'")
            .select("sensor", "latency", "appended_at")
        )
        return {"dashboard": foreach_batch(valid_df, self._process, "appended_at")}

    def _process(self, batch: MicroBatch) -> None:
        self.recent.add(batch.rows, "appended_at", batch.newest_second, batch.id)
