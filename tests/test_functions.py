import math
import statistics
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from tastewatch.functions import clock, moments, numbers
from tastewatch.functions.hashing import string_hash
from tastewatch.functions.vectors import distance, dot, l2_normalize
from tests.compare import assert_same_rows
from tests.shop import create_df


def evaluate(spark, expression, data_type, inputs):
    df = create_df(spark, enumerate(inputs), f"n int, x {data_type}")
    return [row[0] for row in df.orderBy("n").select(expression).collect()]


def test_parse_decimal_is_strict(spark):
    valid = {
        "3": 3.0,
        " 3.5 ": 3.5,
        "+.5": 0.5,
        "-2.": -2.0,
        "1E2": 100.0,
        "1e-999": 0.0,
        "-1.5e308": -1.5e308,
    }
    invalid = [
        None,
        "",
        " ",
        ".",
        "e3",
        "3,5",
        "NaN",
        "Infinity",
        "1e999",
        "3d",
        "0x1p3",
        "3\n",
        "\t3",
        "9" * 50_000 + "x",
    ]
    assert evaluate(
        spark, numbers.parse_decimal("x"), "string", [*valid, *invalid]
    ) == [*valid.values(), *[None] * len(invalid)]


def test_parse_int32_is_strict(spark):
    valid = {
        "7": 7,
        "+7": 7,
        "007": 7,
        "-2147483648": -(2**31),
        "2147483647": 2**31 - 1,
    }
    invalid = [None, "", "+", " 7", "7.0", "7\n", "2147483648", "9" * 40]
    assert evaluate(spark, numbers.parse_int32("x"), "string", [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_plain_decimal_avoids_scientific_notation(spark):
    formatted = evaluate(
        spark, numbers.plain_decimal("x"), "double", [1.0, -0.5, 1e7, 0.0001, None]
    )
    assert formatted == ["1.0", "-0.5", "10000000.0", "0.0001", None]


def test_power_of_two_floor_is_exact_for_large_counts(spark):
    buckets = evaluate(
        spark,
        numbers.power_of_two_floor("x"),
        "bigint",
        [None, 0, 1, 7, 8, 2**53 - 1, 2**62],
    )
    assert buckets == [0, 0, 1, 4, 8, 2**52, 2**62]


def test_string_hash_uses_utf16_code_units(spark):
    hashes = evaluate(
        spark,
        string_hash("x"),
        "string",
        [None, "", "Aa", "BB", "hello world", "\U0001f600"],
    )
    assert hashes == [0, 0, 2112, 2112, 1794106052, 31 * 0xD83D + 0xDE00]


def test_calendar_fields_use_utc_and_floor_pre_epoch_timestamps(spark):
    timestamps = [
        datetime(2024, 12, 31, 23, 59, 59, 999_999, UTC),
        datetime(1969, 12, 31, 23, 59, 59, 500_000, UTC),
    ]
    fields = F.struct(
        clock.utc_date("x"),
        clock.utc_month("x"),
        clock.time_of_day(clock.epoch_second("x")),
    )
    assert evaluate(spark, fields, "timestamp", timestamps) == [
        (date(2024, 12, 31), "2024-12", "23:59:59"),
        (date(1969, 12, 31), "1969-12", "23:59:59"),
    ]


@pytest.mark.parametrize("rank", [1, 20, 40])
def test_dot_and_distance_use_double_precision(spark, rank):
    left = [2.0**23 + n for n in range(1, rank + 1)]
    right = [0.5 - 2.0**22 + 3 * n for n in range(rank)]
    df = create_df(
        spark, [(left, right), (left, None)], "a array<float>, b array<float>"
    )
    expected = [(math.sumprod(left, right), math.dist(left, right)), (None, None)]
    assert_same_rows(
        df.select(dot("a", "b", rank), distance("a", "b")), expected, tolerance=1e-14
    )


def test_l2_normalize_is_scale_invariant(spark):
    scaled_vectors = [
        ([factor * value for value in (0.5, -1.25, 7.0)],) for factor in (0, 1, 3, 11)
    ]
    df = create_df(spark, scaled_vectors, "v array<float>")
    unit_vectors = [tuple(row.v) for row in l2_normalize(df, "v", 3).collect()]
    assert len(unit_vectors) == 3 and len(set(unit_vectors)) == 1
    assert math.hypot(*unit_vectors[0]) == pytest.approx(1)


@pytest.mark.parametrize(
    "values",
    [[0.1] * 7, [1e9 + step / 8 for step in range(7)]],
    ids=["steady", "far from zero"],
)
def test_merging_moments_avoids_catastrophic_cancellation(spark, values):
    df = create_df(spark, enumerate(values), "n int, x double")
    partial_moments = (
        moments.aggregate_moments(F.when(condition, F.col("x")))
        for condition in (F.col("n") < 3, F.col("n") >= 3)
    )
    merged_df = (
        df.agg(*partial_moments)
        .toDF("a", "b")
        .select(moments.merge("a", "b").alias("both"))
    )
    stddev = merged_df.select(moments.stddev("both")).first()[0]
    assert stddev == pytest.approx(statistics.stdev(values), rel=1e-6, abs=0)
