import math
from collections import defaultdict

import pytest
from tastewatch.operators.histogram import HistogramBuckets, histogram
from tastewatch.operators.ratings import with_rating_ids
from tastewatch.queries import ratings as queries
from tastewatch.queries.inputs_sql import USABLE_RATINGS
from tastewatch.sources.store import Table
from tests.compare import assert_same_rows, rows_of, run_sql
from tests.shop import timestamp_at, create_df, write_test_dataset

SUMMARY_SCHEMA = "side string, avg_rating double, min_rating double, max_rating double"


def assert_proportion_close(count, total, probability):
    assert abs(count / total - probability) <= 4 * math.sqrt(
        probability * (1 - probability) / total
    )


@pytest.mark.parametrize(
    "others",
    [[], ["bob::tea::2"], ["\ufeffann::tea::4"] * 30],
    ids=["alone", "mixed", "many"],
)
def test_import_preserves_leading_byte_order_mark_in_key(spark, tmp_path, others):
    lines = ["\ufeffann::tea::4", *others]
    dataset_dir = write_test_dataset(
        tmp_path, {"rating_lines": [("a.txt", line) for line in lines]}
    )
    assert_same_rows(
        queries.import_ratings(spark, dataset_dir).select("user_key"),
        [line.split("::")[:1] for line in lines],
    )


def test_buckets_include_lower_bound_and_last_includes_upper_bound(spark):
    summary_df = create_df(
        spark,
        [("user", mean, 1.0, 5.0) for mean in (1.0, 1.49, 1.5, 4.5, 4.999, 5.0, None)],
        SUMMARY_SCHEMA,
    )
    assert_same_rows(
        histogram(summary_df, HistogramBuckets.spanning(summary_df, 0.5)).select(
            "bucket", "label", "n_keys"
        ),
        [
            (0, "1.0 - 1.5", 2),
            (1, "1.5 - 2.0", 1),
            (7, "4.5 - 5.0", 3),
            (None, None, 1),
        ],
    )


@pytest.mark.parametrize(
    ("low", "high", "width", "whole_units", "count"),
    [
        (1.0, 4.5, 0.5, True, 8),
        (1.0, 4.5, 0.5, False, 7),
        (1.0, 5.0, 0.3, True, 14),
        (3.0, 3.0, 2, True, 1),
    ],
)
def test_buckets_cover_full_range(spark, low, high, width, whole_units, count):
    summary_df = create_df(spark, [("user", low, low, high)], SUMMARY_SCHEMA)
    assert HistogramBuckets.spanning(
        summary_df, width, whole_units
    ) == HistogramBuckets(low, width, count)


def test_approx_key_counts_are_within_tolerance(spark, data_dir, awkward_dir):
    exact_counts_sql = """
        SELECT period, count(*), count(DISTINCT user_key), count(DISTINCT item_key),
               count(DISTINCT (user_key, item_key))
        FROM ratings,
             unnest(['all', coalesce(strftime(make_timestamp(epoch_us(rated_at)), '%Y-%m'), 'unknown')]) p(period)
        WHERE user_key IS NOT NULL AND item_key IS NOT NULL GROUP BY period ORDER BY period"""
    for dataset_dir in (str(data_dir / "sf0.1"), awkward_dir):
        estimates = sorted(rows_of(queries.approx_key_counts(spark, dataset_dir)))
        for estimate, exact in zip(
            estimates, rows_of(run_sql(dataset_dir, exact_counts_sql)), strict=True
        ):
            assert estimate[:2] == exact[:2]
            assert estimate[2:] == pytest.approx(exact[2:], rel=0.03)


def test_generated_rating_ids_are_independent_of_row_order(spark):
    rows = [("b", "x", 1.0), ("a", "x", 2.0), ("b", "x", 1.0), ("a", "y", 2.0)]
    for input_rows in (rows, rows[::-1]):
        result_df = with_rating_ids(
            create_df(
                spark, input_rows, "user_key string, item_key string, rating double"
            )
        )
        assert_same_rows(
            result_df,
            [(*row, rating_id) for rating_id, row in enumerate(sorted(rows), start=1)],
        )


def assert_balanced_folds_and_scorable_flags(rows, n_folds):
    user_folds = defaultdict(set)
    item_folds = defaultdict(set)
    for row in rows:
        user_folds[row.user_key].add(row.fold)
        item_folds[row.item_key].add(row.fold)
    for fold in range(n_folds):
        assert_proportion_close(
            sum(row.fold == fold for row in rows), len(rows), 1 / n_folds
        )
    for row in rows:
        assert row.scorable == bool(
            user_folds[row.user_key] - {row.fold}
            and item_folds[row.item_key] - {row.fold}
        )


def test_cv_folds_assigns_every_usable_rating(spark, folder):
    folds_df = queries.cv_folds(spark, folder)
    expected = run_sql(
        folder, f"SELECT rating_id, user_key, item_key FROM {USABLE_RATINGS}"
    )
    assert_same_rows(folds_df.drop("fold", "scorable"), expected)
    assert_balanced_folds_and_scorable_flags(folds_df.collect(), 2)
