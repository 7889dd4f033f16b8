"""Cluster utilities for shared scratch space, size estimates and concurrent actions."""

from __future__ import annotations

import gc
import tempfile
import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from threading import Event, Thread
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastewatch.sources.folder import Folder, OwnedPath

T = TypeVar("T")

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SLICE_ROWS_SETTING = "spark.tastewatch.sliceRows"
DEFAULT_SLICE_ROWS = 250_000
# Minimum interval between cleanups, in seconds and as a multiple of the previous cleanup's duration.
CLEANUP_SECONDS = 3.0
CLEANUP_INTERVAL_FACTOR = 20
# The JVM is notified of objects released by Python only once per second.
CLEANUP_WAIT_SECONDS = 1.5

_scoped_folders: ContextVar[list[OwnedPath] | None] = ContextVar(
    "scoped_folders", default=None
)
_is_cleaning: ContextVar[bool] = ContextVar("is_cleaning", default=False)


def get_max_rows_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows of one group that a task should process; larger groups are split."""
    return int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_default_parallelism(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate without running a job. Sources of unknown size are treated as huge."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within the session's auto-broadcast join threshold."""
    return (
        estimate_size_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless the session is local."""
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder:
        return folder
    if not context.master.startswith("local"):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="tastewatch-"))
    return context.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a subfolder of the shared folder, removed when its :func:`scratch_scope` or the application ends."""
    folder = Folder(spark, get_shared_folder(spark)).reserve(f"tastewatch-{label}")
    folder.create_temporary()
    if (scope := _scoped_folders.get()) is not None:
        scope.append(folder)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove the scratch folders created inside the block on exit. Results must be persisted elsewhere first."""
    created_folders: list[OwnedPath] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def clean_up_shuffle_files(spark: SparkSession, wait_seconds: float = 0) -> None:
    """Trigger garbage collection on the driver so that Spark removes unreferenced shuffle files."""
    gc.collect()
    time.sleep(wait_seconds)
    spark._jvm.System.gc()


@contextmanager
def steady_cleanup(spark: SparkSession) -> Iterator[None]:
    """Clean up unused shuffle files periodically during the block and at its end. Nested blocks are no-ops.

    An idle driver rarely runs garbage collection, so by default the files can remain for 30 minutes.
    """
    if _is_cleaning.get():
        yield
        return

    def run_cleanup_loop() -> None:
        elapsed_seconds = 0.0
        while not stop_event.wait(
            max(CLEANUP_SECONDS, CLEANUP_INTERVAL_FACTOR * elapsed_seconds)
        ):
            start_time = time.monotonic()
            clean_up_shuffle_files(spark)
            elapsed_seconds = time.monotonic() - start_time

    stop_event = Event()
    cleanup_thread = Thread(target=run_cleanup_loop, daemon=True)
    token = _is_cleaning.set(True)
    cleanup_thread.start()
    try:
        yield
    finally:
        _is_cleaning.reset(token)
        stop_event.set()
        cleanup_thread.join()
    clean_up_shuffle_files(spark, CLEANUP_WAIT_SECONDS)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back, which truncates the lineage and survives executor loss.

    Unlike a checkpointed RDD, a table also gives downstream steps column pruning and accurate size statistics.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, 'step')}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a small or empty DataFrame from literals without starting Python workers."""
    row_type = f"struct<{schema}>"
    structs = F.array(*(F.struct(*map(F.lit, row)).cast(row_type) for row in rows))
    return spark.range(1, numPartitions=1).select(
        F.inline(structs.cast(f"array<{row_type}>"))
    )


def run_in_parallel(
    spark: SparkSession, actions: Iterable[Callable[[], T]], max_workers: int = 8
) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order. A failure cancels queued ones."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
