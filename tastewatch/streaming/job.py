"""Lifecycle management and micro-batch helpers shared by all streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from os import PathLike
from threading import Event
from time import monotonic, sleep

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tastewatch.functions.clock import MICROS_PER_SECOND
from tastewatch.sources.batches import BatchLog, SnapshotStore
from tastewatch.sources.folder import Folder
from tastewatch.sources.replay import Replay
from tastewatch.workspace import cached

BATCH_INTERVAL = "1 second"
ZERO_INTERVAL = "0 seconds"
POLL_SECONDS = 0.01


class StreamJob(ABC):
    """Base class for a group of streaming queries that store tables and checkpoints under one ``output`` folder."""

    def __init__(self, spark: SparkSession, output: str | PathLike):
        if not output or not str(output).strip():
            raise ValueError(
                "a streaming job needs a folder for its tables and checkpoints"
            )
        self.spark = spark
        self.output = Folder(spark, output)

    @abstractmethod
    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's unstarted writers by query name, with upstream queries first."""

    def log(self, name: str, schema: str, key: Sequence[str] = ()) -> BatchLog:
        """Return the batch log for the named output table."""
        return BatchLog(self.spark, f"{self.output.path}/{name}", schema, key)

    def snapshots(self, name: str, schema: str = "") -> SnapshotStore:
        """Return the named state store. Without a schema, it holds only metadata."""
        return SnapshotStore(self.spark, f"{self.output.path}/{name}", schema)

    def checkpoint(self, query_name: str) -> str:
        """Return a query's checkpoint location, which also serves as its Spark query name."""
        return f"{self.output.path}/_checkpoints/{query_name}"

    def n_finished_batches(self) -> int:
        """Return the number of batches that every query in the job has committed."""
        checkpoints = Folder(self.spark, self.checkpoint(""))
        commits = (
            (checkpoints / query_name / "commits").names()
            for query_name in checkpoints.names()
        )
        return 1 + min(
            (
                max(map(int, filter(str.isdigit, file_names)), default=-1)
                for file_names in commits
            ),
            default=-1,
        )

    def start(
        self, stream: DataFrame, every: str = BATCH_INTERVAL
    ) -> list[StreamingQuery]:
        """Stop any active run on the same folder, then resume from the checkpoints in the background."""
        return list(self._launch(stream, every))

    def _launch(self, stream: DataFrame, every: str | None) -> Iterator[StreamingQuery]:
        """Start the queries lazily, one per iteration."""
        self.stop()
        trigger = {"processingTime": every} if every else {"availableNow": True}
        for name, writer in self.writers(stream).items():
            checkpoint = self.checkpoint(name)
            yield writer.queryName(checkpoint).trigger(**trigger).start(
                checkpointLocation=checkpoint
            )

    def stop(self, patience_seconds: float = 30) -> None:
        """Stop each query after its current batch. A batch that times out is interrupted and rerun on restart."""
        for query in self.spark.streams.active:
            if (query.name or "").startswith(self.checkpoint("")):
                _await_end_of_batch(query, patience_seconds)
                query.stop()

    def run(
        self, stream: DataFrame, every: str | None = None, until: Event | None = None
    ) -> None:
        """Run until the queries terminate or ``until`` is set. If any query fails, all are stopped.

        With ``every=None``, the queries run sequentially, each terminating after it processes the available data.
        """
        try:
            queries = self._launch(stream, every)
            for active_queries in (
                [list(queries)] if every else ([query] for query in queries)
            ):
                while active_queries:
                    if until and until.is_set():
                        return
                    active_queries = [
                        query
                        for query in active_queries
                        if not query.awaitTermination(1)
                    ]
        finally:
            self.stop()

    def backfill(self, replay: Replay, stream: DataFrame | None = None) -> None:
        """Process a replay, one delivery per micro-batch. ``stream`` may be derived from ``replay.stream``."""
        try:
            queries = self.start(
                replay.stream if stream is None else stream, ZERO_INTERVAL
            )
            for _ in replay.deliver():
                for query in queries:
                    query.processAllAvailable()
        finally:
            self.stop(patience_seconds=0)


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch's cached rows, null timestamp count and timestamp range in epoch microseconds."""

    id: int
    rows: DataFrame
    n_untimed: int
    oldest: int | None
    newest_by_partition: dict[tuple, int]

    @property
    def newest(self) -> int | None:
        return max(self.newest_by_partition.values(), default=None)

    @property
    def newest_second(self) -> int:
        return self.newest // MICROS_PER_SECOND


def foreach_batch(
    stream: DataFrame,
    process: Callable[[MicroBatch], None],
    time_col: Column | str | None = None,
    partition_cols: Sequence[str] = (),
) -> DataStreamWriter:
    """Return a writer that calls ``process`` on each non-empty micro-batch.

    Each batch is cached so it is read only once. The writer uses update mode, so aggregations emit only changed rows.
    """
    micros = F.lit(None).cast("long") if time_col is None else F.unix_micros(time_col)
    null_count = F.count_if(micros.isNull())
    agg_exprs = (
        null_count.alias("n_untimed"),
        F.min(micros).alias("oldest"),
        F.max(micros).alias("newest"),
    )

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            if (
                partition_stats := batch_df.groupBy(
                    F.struct(*partition_cols).alias("partition")
                )
                .agg(*agg_exprs)
                .collect()
            ):
                timestamped_stats = [
                    row for row in partition_stats if row.newest is not None
                ]
                min_micros = min(
                    (row.oldest for row in timestamped_stats), default=None
                )
                max_by_partition = {
                    tuple(row.partition): row.newest for row in timestamped_stats
                }
                process(
                    MicroBatch(
                        batch_id,
                        batch_df,
                        sum(row.n_untimed for row in partition_stats),
                        min_micros,
                        max_by_partition,
                    )
                )

    return stream.writeStream.outputMode("update").foreachBatch(handle_batch)


def upsert_writer(aggregated_df: DataFrame, log: BatchLog) -> DataStreamWriter:
    """Return a writer that upserts the changed rows of a streaming aggregation into a keyed log."""
    return foreach_batch(aggregated_df, lambda batch: log.write(batch.rows, batch.id))


def _await_end_of_batch(query: StreamingQuery, timeout_seconds: float) -> None:
    def get_last_batch_id() -> int | None:
        progress = query.lastProgress
        return progress.batchId if progress else None

    deadline = monotonic() + timeout_seconds
    initial_batch_id = get_last_batch_id()
    while (
        monotonic() < deadline
        and query.status["isTriggerActive"]
        and get_last_batch_id() == initial_batch_id
    ):
        sleep(POLL_SECONDS)
