"""Backfill streaming jobs by replaying recorded rows, unchanged and in arrival order."""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastewatch.functions.hashing import assign_shard
from tastewatch.functions.numbers import floor_div
from tastewatch.sources.folder import Folder
from tastewatch.sources.text import read_lines_stream, write_lines
from tastewatch.workspace import get_default_parallelism, create_scratch_folder

# Approximate bounds on rows per file. Each delivery has at most one file per core.
MIN_FILE_ROWS = 40_000
MAX_FILE_ROWS = 1_000_000
MIN_DELIVERIES = 2


class Replay:
    """Move staged files, one delivery at a time, into ``inbox``, the source directory of ``stream``.

    A delivery is one directory of files, so it is atomic wherever renames are, as streaming checkpoints also require.
    """

    def __init__(self, staging: Folder, inbox: Folder, stream: DataFrame):
        self.inbox = inbox.path
        self.stream = stream
        self._staged = staging
        self._inbox = inbox

    @classmethod
    def of_table(
        cls,
        df: DataFrame,
        order_cols: Sequence[str],
        deliveries: int = MIN_DELIVERIES,
        max_rows: int | None = None,
    ) -> Replay:
        """Range-partition ``df`` by ``order_cols`` into ``deliveries`` chunks, or more if one would exceed ``max_rows``."""
        spark, n_rows = df.sparkSession, df.count()
        deliveries = max(
            deliveries, math.ceil(n_rows / (max_rows or _default_max_rows(spark)))
        )
        files_per_delivery = max(
            1,
            min(get_default_parallelism(spark), n_rows // deliveries // MIN_FILE_ROWS),
        )
        staging, inbox = _create_replay_folders(spark)
        # Use a row ID as a tiebreaker so duplicates with the same sort key spread across files instead of causing skew.
        indexed_df = df.withColumn("_row", F.monotonically_increasing_id())
        partitioned_df = indexed_df.repartitionByRange(
            deliveries * files_per_delivery, *order_cols, "_row"
        ).drop("_row")
        partitioned_df = partitioned_df.withColumn(
            "delivery", _zero_pad(floor_div(F.spark_partition_id(), files_per_delivery))
        )
        partitioned_df.write.partitionBy("delivery").parquet(staging.path)
        stream = (
            spark.readStream.schema(df.schema)
            .option("recursiveFileLookup", True)
            .parquet(inbox.path)
        )
        return cls(staging, inbox, stream)

    @classmethod
    def of_text_files(
        cls, lines: DataFrame, deliveries: int = MIN_DELIVERIES
    ) -> Replay:
        """Restore archived ``(file_name, line)`` rows as text files, sharded across deliveries by file name."""
        deliveries = max(
            deliveries, math.ceil(lines.count() / _default_max_rows(lines.sparkSession))
        )
        staging, inbox = _create_replay_folders(lines.sparkSession)
        write_lines(
            lines.withColumn(
                "delivery", _zero_pad(assign_shard(deliveries, "file_name"))
            ),
            staging.path,
            "delivery",
        )
        return cls(staging, inbox, read_lines_stream(lines.sparkSession, inbox.path))

    def deliver(self) -> Iterator[str]:
        """Move one delivery into the inbox per iteration and yield its directory name."""
        for name in self._staged.names():
            if name.startswith("delivery="):
                self._staged.move(name, self._inbox)
                yield name


def _default_max_rows(spark: SparkSession) -> int:
    return MAX_FILE_ROWS * get_default_parallelism(spark)


def _zero_pad(number: Column) -> Column:
    return F.lpad(number.cast("string"), 8, "0")


def _create_replay_folders(spark: SparkSession) -> tuple[Folder, Folder]:
    root = Folder(spark, create_scratch_folder(spark, "replay"))
    inbox = root / "inbox"
    inbox.create()
    return root / "staged", inbox
