import math
import statistics
from collections import defaultdict
from random import Random

import numpy as np
import pytest

from tastewatch.kernels import bands
from tastewatch.operators import anomalies
from tastewatch.operators.alerts import AlertRule
from tastewatch.operators.anomalies import Band
from tastewatch.operators.frozen_band import flag_against_accepted
from tastewatch.plans.latencies import backfill_alerts
from tastewatch.queries import latencies as queries
from tastewatch.queries.inputs_sql import MEASURED_READINGS
from tests.compare import assert_same_rows, rows_of, run_sql
from tests.shop import create_df, make_readings, write_test_dataset

# Eleven values with a mean of 9.91 and a band from 7.82 to 11.998.
WARM_UP = [9, 11] * 5 + [9]
FLAG_CASES = {
    "beyond the band": ([*WARM_UP, 12], [1]),
    "too low": ([*WARM_UP, 7], [1]),
    "a spike widens the band": ([*WARM_UP, 10, 12, 100, 20], [0, 1, 1, 0]),
    "the eleventh value is not looked at": ([9, 11] * 5 + [100, 10, 10], [0, 0]),
    "exactly two deviations": ([9, 11] * 5 + [10, 12], [1]),
    "a steady sensor": ([0.1] * 16, [1] * 5),
}


@pytest.mark.parametrize(
    "flag", [anomalies.flag_against_past, anomalies.flag_against_recent]
)
def test_flags_anomalies_in_known_sequences(spark, flag):
    rows, expected = [], []
    for sensor, (latencies, flags) in enumerate(FLAG_CASES.values()):
        rows += make_readings(latencies, sensor, first_id=len(rows))
        expected += [0] * 11 + flags
    assert_same_rows(
        flag(create_df(spark, rows, "sensor_readings")).select(
            "reading_id", "abnormal"
        ),
        enumerate(expected),
    )


@pytest.mark.parametrize("flag", [anomalies.flag_against_past, flag_against_accepted])
def test_min_stddev_prevents_false_positives_on_constant_readings(spark, flag):
    flags_df = flag(
        create_df(spark, make_readings([5.0] * 13 + [6.0]), "sensor_readings"),
        Band(min_stddev=0.25),
    )
    assert [row.reading_id for row in flags_df.filter("abnormal = 1").collect()] == [13]


def compute_frozen_baseline_flags(readings):
    baselines, flags = defaultdict(list), []
    for reading_id, sensor, latency, *_ in sorted(
        readings, key=lambda row: (row[3], row[0])
    ):
        baseline = baselines[sensor]
        is_abnormal = len(baseline) > 10 and abs(
            latency - statistics.mean(baseline)
        ) >= 2 * statistics.stdev(baseline)
        flags.append((reading_id, sensor, len(baseline), int(is_abnormal)))
        if not is_abnormal:
            baseline.append(latency)
    return flags


@pytest.mark.parametrize(
    "rows_per_slice", [None, 30], ids=["whole sensors", "sliced sensors"]
)
def test_frozen_band_matches_sequential_scan_per_sensor(
    spark, slice_rows, awkward_dir, rows_per_slice
):
    slice_rows(rows_per_slice)
    expected = compute_frozen_baseline_flags(
        rows_of(run_sql(awkward_dir, f"FROM {MEASURED_READINGS}"))
    )
    assert_same_rows(queries.frozen_band_flags(spark, awkward_dir), expected)


def test_frozen_band_scans_rows_at_most_twice_with_many_slices(
    spark, slice_rows, tmp_path, monkeypatch
):
    rng, original_scan = Random(3), bands.walk
    rows = make_readings([rng.gauss(10, 1) for _ in range(1_200)])
    n_rows = spark.sparkContext.accumulator(0)
    n_scans = spark.sparkContext.accumulator(0)

    def scan_spy(limits, baseline, latencies):
        n_rows.add(len(latencies))
        n_scans.add(1)
        return original_scan(limits, baseline, latencies)

    monkeypatch.setattr(bands, "walk", scan_spy)
    slice_rows(20)
    dataset_dir = write_test_dataset(tmp_path, {"sensor_readings": rows})
    assert_same_rows(
        queries.frozen_band_flags(spark, dataset_dir),
        compute_frozen_baseline_flags(rows),
    )
    assert n_scans.value >= 2 * 50 and n_rows.value <= 2 * len(rows)


def test_long_scan_matches_row_by_row_reference():
    rng = Random(4)
    latencies = [
        rng.gauss(10 + n / 500, 1) if n % 97 else 1e300 for n in range(1, 1_200)
    ]
    flags, _ = bands.walk(Band().limits(), bands.Moments(), np.array(latencies))
    assert flags.tolist() == [
        bool(row[-1]) for row in compute_frozen_baseline_flags(make_readings(latencies))
    ]


def test_only_frozen_band_keeps_flagging_sustained_fault(spark):
    readings_df = create_df(
        spark, make_readings(WARM_UP + [50] * 30), "sensor_readings"
    )
    assert flag_against_accepted(readings_df).filter("abnormal = 1").count() == 30
    assert anomalies.flag_against_past(readings_df).filter("abnormal = 1").count() == 3


def test_backfill_alerts_only_above_threshold_and_is_idempotent(spark, tmp_path):
    at_threshold = make_readings(
        [*WARM_UP, *(10**n for n in range(2, 7))], sensor=1, step=1.8
    )
    above_threshold = make_readings(
        [*WARM_UP, *(10**n for n in range(2, 8))], sensor=2, step=1.8, first_id=100
    )
    for _ in range(2):
        alerts_table = backfill_alerts(
            create_df(spark, at_threshold + above_threshold, "sensor_readings"),
            tmp_path,
        )
    assert_same_rows(
        alerts_table.read().select("sensor", "n_abnormal", "n_readings"), [(2, 6, 6)]
    )


def test_alerts_only_for_sensors_with_increased_latency(spark, tmp_path):
    rng, rows = Random(25), []
    for sensor in range(1, 6):
        rows += make_readings(
            [rng.gauss(10, 1) for _ in range(1000)], sensor, first_id=len(rows)
        )
    for sensor in (1, 2):
        rows += make_readings(
            [12 + 10 * abs(rng.gauss()) for _ in range(1000)],
            sensor,
            first_id=10 * len(rows),
        )[500:]
    alerts_df = backfill_alerts(
        create_df(spark, rows, "sensor_readings"), tmp_path
    ).read()
    assert {row.sensor for row in alerts_df.collect()} == {1, 2}


@pytest.mark.parametrize(
    "make",
    [
        lambda: Band(sigmas=0),
        lambda: Band(warm_up=0),
        lambda: AlertRule(window_seconds=0),
    ],
)
def test_rejects_invalid_rule_parameters(make):
    with pytest.raises(ValueError):
        make()


def test_approx_percentiles_are_within_rank_tolerance(spark, data_dir, awkward_dir):
    sorted_latencies_sql = f"""
        SELECT to_timestamp(floor(epoch(measured_at) / 60) * 60) AS minute, sensor, list(latency ORDER BY latency)
        FROM {MEASURED_READINGS} GROUP BY GROUPING SETS ((minute, sensor), (minute))"""
    for dataset_dir in (str(data_dir / "sf0.1"), awkward_dir):
        groups = {
            (minute, sensor): values
            for minute, sensor, values in rows_of(
                run_sql(dataset_dir, sorted_latencies_sql)
            )
        }
        for minute, sensor, n, *estimates, max_latency in rows_of(
            queries.latency_percentiles(spark, dataset_dir)
        ):
            values = groups.pop((minute, sensor))
            assert (n, max_latency) == (
                len(values),
                values[-1],
            ) and estimates == sorted(estimates)
            for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
                tolerance = 0.005 * n + 1
                assert (
                    estimate
                    in values[
                        max(0, math.ceil(quantile * n - tolerance) - 1) : math.floor(
                            quantile * n + tolerance
                        )
                    ]
                )
        assert not groups
