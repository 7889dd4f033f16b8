"""Anomaly detection against a baseline that excludes abnormal latencies, so persistent faults stay flagged.

Every flag depends on the previous flags, so this cannot be parallelised as a prefix sum. Hot sensors are still split
across tasks: their slices are sorted in parallel, short sequential tasks propagate the baseline from each slice to
the next, and then all slices are flagged in parallel. No row is scanned more than twice.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastewatch.kernels.bands import Baselines, Moments, final_baselines, flag_frozen
from tastewatch.operators.anomalies import (
    MEASUREMENT_ORDER,
    Band,
    filter_timestamped_readings,
)
from tastewatch.operators.skew import SLICE_COLUMN, slice_hot_groups
from tastewatch.sources.folder import Folder
from tastewatch.workspace import (
    create_scratch_folder,
    scratch_scope,
    get_shuffle_partitions,
)

BAND_FLAGS_SCHEMA = "reading_id bigint, sensor bigint, slice int, latency double, n_baseline bigint, abnormal int"
BASELINE_SCHEMA = "sensor bigint, n bigint, mean double, m2 double"


def flag_against_accepted(readings: DataFrame, band: Band = Band()) -> DataFrame:
    """Compute ``n_baseline`` and ``abnormal`` against the sensor's earlier readings, excluding abnormal ones."""
    valid_readings = filter_timestamped_readings(readings).select(
        "reading_id", "sensor", "measured_at", "latency"
    )
    sliced, hot_rows = slice_hot_groups(valid_readings, ["sensor"], MEASUREMENT_ORDER)
    initial_baselines = {} if hot_rows is None else _propagate_baselines(hot_rows, band)
    return (
        sliced.repartition(
            get_shuffle_partitions(sliced.sparkSession), "sensor", SLICE_COLUMN
        )
        .sortWithinPartitions("sensor", SLICE_COLUMN, *MEASUREMENT_ORDER)
        .select("reading_id", "sensor", F.col(SLICE_COLUMN).alias("slice"), "latency")
        .mapInArrow(
            partial(flag_frozen, band.limits(), initial_baselines), BAND_FLAGS_SCHEMA
        )
        .select("reading_id", "sensor", "n_baseline", "abnormal")
    )


@scratch_scope()
def _propagate_baselines(hot_rows: DataFrame, band: Band) -> Baselines:
    """Compute the initial baseline of each slice. Each iteration reads one slice of every hot sensor."""
    spark = hot_rows.sparkSession
    slices_dir = Folder(spark, create_scratch_folder(spark, "relay")) / "slices"
    sorted_readings = F.sort_array(
        F.collect_list(F.struct(*MEASUREMENT_ORDER, "latency"))
    )
    slices = hot_rows.groupBy("sensor", F.col(SLICE_COLUMN).alias("slice")).agg(
        sorted_readings["latency"].alias("latencies")
    )
    slices.write.partitionBy("slice").parquet(slices_dir.path)

    initial_baselines: Baselines = {}
    latest_baselines: dict[int, Moments] = {}
    for slice_id in slices_dir.numbers("slice"):
        slice_rows = spark.read.schema(slices.drop("slice").schema).parquet(
            f"{slices_dir.path}/slice={slice_id}"
        )
        for sensor, *baseline in slice_rows.mapInArrow(
            partial(final_baselines, band.limits(), latest_baselines), BASELINE_SCHEMA
        ).collect():
            initial_baselines[sensor, slice_id], latest_baselines[sensor] = (
                latest_baselines.get(sensor, Moments()),
                Moments(*baseline),
            )
    return initial_baselines
