"""Check physical plans for column pruning, predicate pushdown and unnecessary shuffles."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tastewatch.operators.alerts import alert_windows
from tastewatch.queries.catalogue import QUERIES
from tastewatch.sources.tables import load_table
from tests.explain import assert_scalable, count_shuffles, get_physical_plan

EXPECTED_SHUFFLE_COUNTS = {
    "rejected_rating_lines": 0,
    "hashed_rating_ids": 0,
    "decode_sensor_messages": 0,
    "recent_latencies": 0,
    "user_rating_summary": 1,
    "latency_flags": 1,
    "frozen_band_flags": 1,
    "trailing_band_flags": 1,
    "alert_incidents": 1,
    "slow_streaks": 1,
    "dashboard_series": 1,
    "latency_percentiles": 1,
    "top_rated_keys": 2,
    "item_audiences": 2,
    "similar_items": 2,
}


@pytest.mark.parametrize(("name", "shuffles"), EXPECTED_SHUFFLE_COUNTS.items())
def test_query_has_expected_shuffle_count(spark, awkward_dir, name, shuffles):
    assert count_shuffles(QUERIES[name](spark, awkward_dir)) == shuffles


def test_flags_and_alert_windows_share_one_shuffle(spark, awkward_dir):
    assert (
        count_shuffles(alert_windows(load_table(spark, awkward_dir, "sensor_readings")))
        == 1
    )


@pytest.mark.parametrize(
    ("name", "columns", "pushed_filter"),
    [
        ("user_rating_summary", {"user_key", "rating"}, ""),
        (
            "rating_density",
            {"user_key", "item_key", "rating"},
            "LessThan(rating,Infinity)",
        ),
        ("dashboard_series", {"sensor", "latency", "measured_at"}, "IsNotNull(sensor)"),
        (
            "dashboard_pivot",
            {"sensor", "latency", "measured_at"},
            "GreaterThanOrEqual(measured_at,",
        ),
    ],
)
def test_scan_uses_column_pruning_and_predicate_pushdown(
    spark, configure, awkward_dir, name, columns, pushed_filter
):
    configure("spark.sql.maxMetadataStringLength", 1000)
    plan = get_physical_plan(QUERIES[name](spark, awkward_dir))
    ((filters, schema),) = re.findall(
        r"PushedFilters: \[(.*)\], ReadSchema: struct<(.*)>", plan
    )
    assert set(re.findall(r"(\w+):", schema)) == columns
    assert pushed_filter in filters


def test_filtering_on_parse_result_does_not_reparse_lines(spark, awkward_dir):
    plan = get_physical_plan(QUERIES["rejected_rating_lines"](spark, awkward_dir))
    assert plan.count("split(") == plan.count("RLIKE(") == 1


def test_assert_scalable_rejects_cross_joins_and_unpartitioned_windows(spark):
    df = spark.range(9)
    for unscalable_df in (
        df.crossJoin(df),
        df.select(F.row_number().over(Window.orderBy(F.desc("id")))),
    ):
        with pytest.raises(AssertionError):
            assert_scalable(unscalable_df)
