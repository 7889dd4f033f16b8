"""Row numbers, running totals, running moments, consecutive runs and top-k for tables and groups of any size.

A standard window sorts an entire group in one task. Here each slice of a large group is processed independently
and then merged with an aggregate of the preceding slices. There is one aggregate per slice, and the number of
slices depends on the number of shuffle partitions, not on the data.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastewatch.functions import moments
from tastewatch.functions.columns import long_array
from tastewatch.functions.numbers import floor_div
from tastewatch.operators.skew import SLICE_COLUMN, slice_hot_groups
from tastewatch.workspace import materialize, get_max_rows_per_task

# ``monotonically_increasing_id`` stores the row index within a partition in its lower 33 bits.
ROW_INDEX_MASK = 2**33 - 1


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a 1-based global row number as ``output_col``. The result is materialized and cheap to reuse."""
    row_number = F.monotonically_increasing_id().bitwiseAND(ROW_INDEX_MASK) + 1
    sliced = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return _add_slice_offsets(
        sliced.withColumns(
            {SLICE_COLUMN: F.spark_partition_id(), output_col: row_number}
        ),
        output_col,
    )


def with_running_total(
    df: DataFrame, order_by: Sequence[Column | str], count_col: str, output_col: str
) -> DataFrame:
    """Add the inclusive global running total of ``count_col`` (non-negative integers) as ``output_col``."""
    window = (
        Window.partitionBy(SLICE_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    sliced = df.repartitionByRange(*order_by).withColumn(
        SLICE_COLUMN, F.spark_partition_id()
    )
    return _add_slice_offsets(
        sliced.withColumn(output_col, F.sum(count_col).over(window)), output_col
    )


def _add_slice_offsets(sliced: DataFrame, total_col: str) -> DataFrame:
    """Make per-slice running totals global. Materializes first, as recomputation could move the slice boundaries."""
    materialized = materialize(sliced)
    totals = dict(materialized.groupBy(SLICE_COLUMN).agg(F.max(total_col)).collect())
    offsets = long_array(
        accumulate(
            (totals.get(index, 0) for index in range(max(totals, default=0))), initial=0
        )
    )
    return materialized.withColumn(
        total_col, F.col(total_col) + offsets[F.col(SLICE_COLUMN)]
    ).drop(SLICE_COLUMN)


def with_running_moments(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column | str,
    output_col: str = "history",
    prior: DataFrame | None = None,
) -> DataFrame:
    """Add the moments of the preceding non-null values in each group as ``output_col``, by ascending ``order_by``.

    ``prior`` optionally provides each group's initial state, by key, in a ``moments`` column.
    """
    sliced, hot_rows = slice_hot_groups(df, keys, order_by)
    window = (
        Window.partitionBy(*keys, SLICE_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    result = sliced.withColumn(output_col, moments.aggregate_moments(value, window))

    initial = None
    if hot_rows is not None:
        slice_moments = hot_rows.groupBy(*keys, SLICE_COLUMN).agg(
            moments.aggregate_moments(value).alias("_start")
        )
        initial = moments.merge_preceding(
            slice_moments, "_start", Window.partitionBy(*keys).orderBy(SLICE_COLUMN)
        )
    if prior is not None:
        initial = _merge_prior_moments(prior.select(*keys, "moments"), initial, keys)
    if initial is not None:
        result = result.join(initial, [*keys, SLICE_COLUMN], "left").withColumn(
            output_col, moments.merge("_start", output_col)
        )
    return result.select(*df.columns, output_col)


def _merge_prior_moments(
    prior: DataFrame, initial: DataFrame | None, keys: Sequence[str]
) -> DataFrame:
    """Merge ``prior`` into the initial moments of each slice."""
    first_slice = prior.select(
        *keys, F.lit(0).alias(SLICE_COLUMN), F.col("moments").alias("_start")
    )
    if initial is None:
        return first_slice
    later_slices = initial.filter(F.col(SLICE_COLUMN) > 0).join(
        prior, list(keys), "left"
    )
    return first_slice.union(
        later_slices.select(*keys, SLICE_COLUMN, moments.merge("moments", "_start"))
    )


def with_preceding_count(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add the number of preceding rows in the group as ``output_col``."""
    return with_running_moments(df, keys, order_by, F.lit(0.0), output_col).withColumn(
        output_col, F.col(output_col)["n"]
    )


def find_consecutive_runs(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    measures: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Return keys, ``run_start``, ``run_end`` and measures for each run of consecutive integer positions in a group.

    Positions must be unique within a group. ``measures`` maps columns to ``F.sum``, ``F.min`` or ``F.max``.
    Gaps-and-islands detection is done per page of positions; only runs at a page boundary are then merged per group.
    """
    page_size = get_max_rows_per_task(df.sparkSession)
    aggs = [agg_func(column).alias(column) for column, agg_func in measures.items()]
    page_row_number = F.row_number().over(
        Window.partitionBy(*keys, "_page").orderBy(position_col)
    )
    partial_runs = (
        df.withColumn("_page", floor_div(position_col, page_size))
        .withColumn("_run", F.col(position_col) - page_row_number)
        .groupBy(*keys, "_page", "_run")
        .agg(
            F.min(position_col).alias("run_start"),
            F.max(position_col).alias("run_end"),
            *aggs,
        )
    )
    page_start = F.col("_page") * page_size
    is_interior = (F.col("run_start") > page_start) & (
        F.col("run_end") < page_start + (page_size - 1)
    )
    window = Window.partitionBy(*keys, "_alone").orderBy("run_start")
    cumulative_length = F.sum(F.col("run_end") - F.col("run_start") + 1).over(window)
    return (
        partial_runs.withColumn("_alone", F.when(is_interior, F.col("run_start")))
        .withColumn("_run", F.col("run_end") - cumulative_length)
        .groupBy(*keys, "_alone", "_run")
        .agg(
            F.min("run_start").alias("run_start"),
            F.max("run_end").alias("run_end"),
            *aggs,
        )
        .drop("_alone", "_run")
    )


def top_k(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows per group with a 1-based ``position``. Spark limits groups before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("position", row_number).filter(F.col("position") <= k)
