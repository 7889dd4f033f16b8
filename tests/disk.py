"""Helpers for measuring the disk usage of Spark jobs."""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import SparkSession


def measure_shuffle_bytes(spark: SparkSession, action: Callable[[], object]) -> int:
    context = spark.sparkContext._jsc.sc()

    def get_total_shuffle_bytes() -> int:
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    action()
    return get_total_shuffle_bytes() - bytes_before


def get_registered_shuffle_ids(spark: SparkSession) -> set[str]:
    return set(
        spark.sparkContext._jsc.sc()
        .env()
        .mapOutputTracker()
        .shuffleStatuses()
        .keys()
        .mkString(" ")
        .split()
    )


def eventually(condition: Callable[[], bool], timeout_seconds: float = 20) -> bool:
    """Return whether ``condition`` becomes true before the timeout. Spark removes files asynchronously."""
    deadline = time.monotonic() + timeout_seconds
    while not (is_met := condition()) and time.monotonic() < deadline:
        time.sleep(0.1)
    return is_met
