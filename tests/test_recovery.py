"""Test that results are unchanged when recomputed after losing executor shuffle output and cached blocks."""

import pytest

from tastewatch.queries.catalogue import QUERIES
from tests.compare import assert_same_rows


def simulate_shuffle_and_cache_loss(spark):
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(java_context.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)


# These queries cover row numbering, random sampling, salted joins, sliced windows, sharded search and model training.
@pytest.mark.parametrize(
    "name", ["indexed_ratings", "cv_folds", "latency_flags", "similar_items"]
)
def test_recomputation_is_deterministic(spark, slice_rows, awkward_dir, name):
    slice_rows(64)
    result_df = QUERIES[name](spark, awkward_dir)
    original_rows = result_df.collect()
    simulate_shuffle_and_cache_loss(spark)
    assert original_rows
    assert_same_rows(result_df.collect(), original_rows)
