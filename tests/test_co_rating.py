from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastewatch.kernels import overlap
from tastewatch.kernels.baskets import pack_codes, unpack_codes
from tastewatch.queries.recommendations import co_rated_items
from tastewatch.queries.recommendations_sql import CO_RATED_ITEMS
from tests.compare import assert_same_rows, run_sql
from tests.shop import write_test_dataset

FLAGS = st.integers(0, 1) | st.integers(0, overlap.ID_UNIT - 1)
PACKED_IDS = st.builds(
    lambda item_id, flags: item_id * overlap.ID_UNIT + flags,
    st.integers(0, 2**31 - 1),
    FLAGS,
)


def write_heavy_rater_dataset(output_dir, n_items, coverage):
    rng = Random(n_items)
    pairs = [
        (f"heavy{user}", item)
        for user in range(30)
        for item in range(n_items)
        if rng.random() < coverage
    ]
    pairs += [
        (f"light{user}", item)
        for user in range(n_items)
        for item in (0, *rng.sample(range(n_items), 3))
    ]
    output_dir.mkdir()
    return write_test_dataset(
        output_dir,
        {
            "ratings": [
                (n, user, f"i{item}", 3.0, None) for n, (user, item) in enumerate(pairs)
            ]
        },
    )


@pytest.mark.parametrize("coverage", [0.3, 1.0])
def test_neighbours_are_exact_with_heavy_raters_and_split_hot_item(
    spark, slice_rows, tmp_path, coverage
):
    slice_rows(8)
    dataset_dir = write_heavy_rater_dataset(tmp_path / "shop", 100, coverage)
    assert_same_rows(
        co_rated_items(spark, dataset_dir), run_sql(dataset_dir, CO_RATED_ITEMS)
    )


def test_pair_count_scales_linearly_with_item_count(
    spark, slice_rows, tmp_path, monkeypatch
):
    n_pairs = spark.sparkContext.accumulator(0)
    generate_pairs = overlap._meetings

    def generate_pairs_spy(visits):
        for pair_batch in generate_pairs(visits):
            n_pairs.add(len(pair_batch[0]))
            yield pair_batch

    monkeypatch.setattr(overlap, "_meetings", generate_pairs_spy)
    slice_rows(2_000)
    pair_counts = []
    for n_items in (500, 1_000):
        co_rated_items(
            spark, write_heavy_rater_dataset(tmp_path / str(n_items), n_items, 1.0)
        ).collect()
        pair_counts.append(n_pairs.value - sum(pair_counts))
    assert 1.5 < pair_counts[1] / pair_counts[0] < 2.5


@settings(deadline=None)
@given(st.lists(st.lists(PACKED_IDS, min_size=1).map(sorted), min_size=1))
def test_basket_packing_round_trips(baskets):
    packed = pack_codes(pa.array(baskets, pa.list_(pa.int64())))
    assert unpack_codes(packed).to_pylist() == baskets
    assert unpack_codes(packed[1:]).to_pylist() == baskets[1:]


def test_packed_basket_uses_under_three_bytes_per_item():
    basket = [
        item_id * overlap.ID_UNIT + item_id % 2
        for item_id in sorted(Random(0).sample(range(10**6), 200))
    ]
    assert len(pack_codes(pa.array([basket]))[0].as_py()) < 3 * len(basket)
