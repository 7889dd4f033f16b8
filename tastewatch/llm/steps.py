"""Steps of a long job that leave nothing on disk but their result."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps
from typing import Concatenate

from pyspark.sql import DataFrame, SparkSession

from tastewatch.workspace import create_scratch_folder, scratch_scope

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

type Step[**P] = Callable[Concatenate[DataFrame, P], DataFrame]


def stored[**P](step: Step[P]) -> Step[P]:
    """Make ``step`` compute its result at once, into a table in the shared folder that outlives lost executors.

    The scratch tables and shuffle files that the step made on the way are then removed.
    """

    @wraps(step)
    def run(rows: DataFrame, *args: P.args, **kwargs: P.kwargs) -> DataFrame:
        spark = rows.sparkSession
        path = f"{create_scratch_folder(spark, step.__name__.strip('_'))}/rows"
        with scratch_scope(), prompt_shuffle_cleanup(spark):
            result = step(rows, *args, **kwargs)
            result.write.parquet(path, compression="zstd")
        return spark.read.schema(result.schema).parquet(path)

    return run


@contextmanager
def prompt_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark drop a query's shuffle files when it ends, not at some later garbage collection."""
    before = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, before)
