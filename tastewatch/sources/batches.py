"""Parquet sinks for streaming jobs, with one ``batch_id=<n>`` partition per micro-batch.

Each batch is committed by an atomic rename. Writes are idempotent: a retried batch is skipped if its partition exists.
"""

from __future__ import annotations

import json
from collections import deque
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from os import PathLike
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastewatch.operators.ordered import top_k
from tastewatch.sources.folder import Folder, OwnedPath
from tastewatch.workspace import create_literal_df

BATCH_ID_COLUMN = "batch_id"
# Sentinel batch IDs for a job's initial state and for the final flush when its stream is closed.
OPENING_BATCH, CLOSING_BATCH = -1, 2**62
BATCH_METADATA_FILE = "_notes.json"
LOG_METADATA_FILE = "_log.json"
# Each writer retains this many of its own snapshots, for batch retries and in-flight readers.
KEPT_SNAPSHOTS = 20


class _BatchFolders:
    def __init__(self, spark: SparkSession, path: str | PathLike, schema: str):
        self.spark = spark
        self.schema = schema
        self._folder = Folder(spark, path)

    def batch_ids(self) -> list[int]:
        return self._folder.numbers(BATCH_ID_COLUMN)

    def has(self, batch_id: int) -> bool:
        return self._folder.has(f"{BATCH_ID_COLUMN}={batch_id}")

    def notes(self, batch_id: int) -> dict[str, Any]:
        """Return the metadata stored with the given batch."""
        return json.loads(
            self._folder.read_text(
                f"{BATCH_ID_COLUMN}={batch_id}/{BATCH_METADATA_FILE}"
            )
        )

    def rows_of(self, batch_ids: Sequence[int]) -> DataFrame:
        if not batch_ids:
            return create_literal_df(self.spark, [], self.schema).limit(0)
        return self.spark.read.schema(self.schema).parquet(
            *(f"{self._folder.path}/{BATCH_ID_COLUMN}={n}" for n in batch_ids)
        )


class BatchLog(_BatchFolders):
    """An append-only log of micro-batch output. With a ``key``, later rows supersede earlier rows with the same key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str | PathLike,
        schema: str,
        key: Sequence[str] = (),
    ):
        super().__init__(spark, path, schema)
        self.key = list(key)

    @classmethod
    def found_at(cls, spark: SparkSession, path: str | PathLike) -> BatchLog | None:
        """Open the existing log at ``path``, or return None if there is none."""
        folder = Folder(spark, path)
        return (
            cls(spark, path, **json.loads(folder.read_text(LOG_METADATA_FILE)))
            if folder.has(LOG_METADATA_FILE)
            else None
        )

    def write(
        self, rows: DataFrame, batch_id: int, notes: Mapping[str, Any] | None = None
    ) -> None:
        """Append a batch to the log. An empty batch creates no partition."""
        if self.has(batch_id):
            return
        if not self._folder.has(LOG_METADATA_FILE):
            self._folder.publish_text(
                LOG_METADATA_FILE, json.dumps({"schema": self.schema, "key": self.key})
            )
        partition_name = f"{BATCH_ID_COLUMN}={batch_id}"
        with self._folder.draft() as staging:
            rows.withColumn(BATCH_ID_COLUMN, F.lit(batch_id)).write.partitionBy(
                BATCH_ID_COLUMN
            ).parquet(staging.path)
            if staging.has(partition_name):
                if notes:
                    (staging / partition_name).publish_text(
                        BATCH_METADATA_FILE, json.dumps(notes)
                    )
                staging.move(partition_name, self._folder)

    def read(self, before_batch: int | None = None) -> DataFrame:
        """Read all batches, or only those preceding ``before_batch``. A keyed log returns the latest row per key."""
        if not self._folder.has(LOG_METADATA_FILE):
            return self.rows_of([])
        df = self.spark.read.schema(f"{self.schema}, {BATCH_ID_COLUMN} bigint").parquet(
            self._folder.path
        )
        if before_batch is not None:
            df = df.filter(F.col(BATCH_ID_COLUMN) < before_batch)
        return (
            top_k(df, self.key, [F.desc(BATCH_ID_COLUMN)], 1).drop(
                BATCH_ID_COLUMN, "position"
            )
            if self.key
            else df.drop(BATCH_ID_COLUMN)
        )

    def watch(self) -> DataFrame:
        """Read the log as a streaming DataFrame."""
        self._folder.create()
        return (
            self.spark.readStream.schema(self.schema)
            .option("recursiveFileLookup", True)
            .parquet(self._folder.path)
        )

    def before(self, batch_id: int) -> Iterator[int]:
        """Iterate over the IDs of non-empty batches before ``batch_id``, in descending order."""
        return filter(self.has, range(batch_id - 1, -1, -1))


@dataclass(frozen=True)
class Snapshot:
    """The state saved by a batch. Before the first batch, it has no ID, rows or metadata."""

    source: SnapshotStore
    batch_id: int | None
    notes: dict[str, Any]

    @cached_property
    def rows(self) -> DataFrame:
        return self.source.rows_of([] if self.batch_id is None else [self.batch_id])


class SnapshotStore(_BatchFolders):
    """A store for small state. Each batch writes a full snapshot for the next batch to load."""

    def __init__(self, spark: SparkSession, path: str | PathLike, schema: str):
        super().__init__(spark, path, schema)
        self._own: deque[OwnedPath] = deque()

    def before(self, batch_id: int) -> Snapshot:
        """Return the latest snapshot before ``batch_id``, ignoring any written by an earlier attempt at that batch."""
        previous_id = max(
            (stored_id for stored_id in self.batch_ids() if stored_id < batch_id),
            default=None,
        )
        return Snapshot(
            self, previous_id, {} if previous_id is None else self.notes(previous_id)
        )

    def latest(self) -> Snapshot:
        return self.before(CLOSING_BATCH)

    def write(
        self,
        rows: DataFrame | None,
        batch_id: int,
        notes: Mapping[str, Any] | None = None,
    ) -> None:
        """Save the state after a batch. If ``rows`` is None, only metadata is written."""
        if self.has(batch_id):
            return
        partition_name = f"{BATCH_ID_COLUMN}={batch_id}"
        with self._folder.draft() as staging:
            if rows is not None:
                rows.write.parquet((staging / partition_name).path)
            (staging / partition_name).publish_text(
                BATCH_METADATA_FILE, json.dumps(notes or {})
            )
            staging.move(partition_name, self._folder)
        self._own.append(OwnedPath(self._folder, partition_name))
        if len(self._own) > KEPT_SNAPSHOTS:
            self._own.popleft().remove()
