"""Deduplicate an at-least-once stream, regardless of how late a row or its duplicates arrive."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tastewatch.sources.batches import BatchLog
from tastewatch.streaming.job import MicroBatch, foreach_batch


def deduplicate_stream(
    stream: DataFrame, log: BatchLog, identity: Sequence[str], time: str
) -> DataStreamWriter:
    """Return a writer that appends each distinct row to ``log`` exactly once, for downstream queries to consume.

    A watermark would silently drop late rows. Instead, since duplicates share the same ``time``, each batch is
    anti-joined against only the logged batches whose high-water mark is at or after its earliest timestamp. For
    in-order data, that is at most the previous batch.
    """
    return foreach_batch(
        stream, partial(_append_new_rows, log, list(identity), time), time
    )


def _append_new_rows(
    log: BatchLog, identity: list[str], time: str, batch: MicroBatch
) -> None:
    overlapping_batch_ids = []
    high_water_mark = batch.newest
    for prev_batch_id in log.before(batch.id):
        prev_high_water_mark = log.notes(prev_batch_id)["reached"]
        if prev_high_water_mark < batch.oldest:
            break
        overlapping_batch_ids.append(prev_batch_id)
        high_water_mark = max(high_water_mark, prev_high_water_mark)
    time_bounds = (
        F.timestamp_micros(F.lit(micros)) for micros in (batch.oldest, batch.newest)
    )
    existing_df = log.rows_of(overlapping_batch_ids).filter(
        F.col(time).between(*time_bounds)
    )
    new_df = batch.rows.distinct().join(existing_df, identity, "left_anti")
    log.write(
        new_df.select(*batch.rows.columns), batch.id, {"reached": high_water_mark}
    )
