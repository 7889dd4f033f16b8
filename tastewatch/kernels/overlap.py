"""Count the common raters of item pairs, one bucket of items at a time.

Baskets are shuffled many times, so each item is bit-packed into a single integer code. From the least significant
bit up, a code holds one bit per heavy rater, a flag for whether the item is split across buckets, and the item id.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastewatch.kernels.arrays import (
    expand_ranges,
    flatten_lists,
    list_lengths,
    index_within_run,
    values,
)
from tastewatch.kernels.baskets import unpack_codes

MAX_HEAVY_RATERS = 31
SPLIT_BIT = 1 << MAX_HEAVY_RATERS
ID_UNIT = SPLIT_BIT << 1
# Number of item-neighbour co-occurrences counted per tile.
PAIRS_PER_TILE = 1 << 17
# Number of baskets unpacked per tile.
BASKETS_PER_TILE = 1 << 10


class RaterCounts(NamedTuple):
    """Rater count lookup by item id. Ids are ordered by rater count, so only the first id per count is stored."""

    first_id: np.ndarray
    n_raters: np.ndarray

    def of(self, ids: np.ndarray) -> np.ndarray:
        return self.n_raters[np.searchsorted(self.first_id, ids, side="right") - 1]


def count_common_raters(
    k: int, min_common: int, rater_counts: RaterCounts, visits: pa.Table
) -> pa.Table:
    """Count co-occurrences of each ``own`` item with each item in ``others``. Each row is a packed basket.

    Only the top ``k`` neighbours are returned per item. Split items instead return partial counts for Spark to sum,
    for every neighbour that could still beat the local top ``k``. ``n_both`` is the sum of both items' rater counts.
    """
    results = []
    for item_code, neighbour_code, n_light in _meetings(visits):
        n_heavy = np.bitwise_count(item_code & neighbour_code & (SPLIT_BIT - 1)).astype(
            np.int64
        )
        is_split = (item_code & SPLIT_BIT) > 0
        candidates = np.flatnonzero(
            ((n_light + n_heavy >= min_common) | is_split)
            & (item_code != neighbour_code)
        )
        item = item_code[candidates] // ID_UNIT
        neighbour = neighbour_code[candidates] // ID_UNIT
        n_light = n_light[candidates]
        n_heavy = n_heavy[candidates]
        is_split = is_split[candidates]

        n_item_raters = rater_counts.of(item)
        n_neighbour_raters = rater_counts.of(neighbour)
        n_common = n_light + n_heavy
        n_both = n_item_raters + n_neighbour_raters
        similarity = np.where(n_common >= min_common, n_common / (n_both - n_common), 0)
        order = np.lexsort((neighbour, -n_common, -similarity, item))
        ranks_past_k = np.maximum(index_within_run(item[order]) - (k - 1), 0)
        kth_similarity = similarity[order[np.arange(len(order)) - ranks_past_k]]
        upper_bound = np.minimum(n_item_raters, n_neighbour_raters) / np.maximum(
            n_item_raters, n_neighbour_raters
        )
        selected = order[
            (ranks_past_k == 0)
            | (is_split[order] & (upper_bound[order] >= kth_similarity))
        ]
        results.append(
            (
                item[selected],
                neighbour[selected],
                n_light[selected],
                n_heavy[selected],
                n_both[selected],
            )
        )
    return pa.table(
        list(map(np.concatenate, zip(*results))),
        ["id", "neighbour_id", "n_light", "n_heavy", "n_both"],
    )


def _unpack_baskets(visits: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the basket sizes, their items as dictionary indices, and the dictionary of distinct codes."""
    baskets = pa.chunked_array(
        [unpack_codes(tile["others"]) for tile in visits.to_batches(BASKETS_PER_TILE)]
    )
    tiles = pc.dictionary_encode(pc.list_flatten(baskets)).chunks
    return (
        list_lengths(baskets),
        np.concatenate([values(tile.indices) for tile in tiles]),
        values(tiles[-1].dictionary),
    )


def _meetings(visits: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield item codes, neighbour codes and co-occurrence counts, one tile of ``own`` items at a time."""
    basket_sizes, neighbours, neighbour_codes = _unpack_baskets(visits)
    basket_starts = np.cumsum(basket_sizes) - basket_sizes
    # Pack each co-occurrence into one sort key: the item, the neighbour, then a bit for whether the basket is counted.
    neighbours *= 2
    neighbours += np.repeat(values(visits["counts"]).astype(bool), basket_sizes)
    shift = int(neighbours.max()).bit_length()

    item_codes, item = np.unique(flatten_lists(visits["own"]), return_inverse=True)
    item_order = np.argsort(item)
    item = item[item_order]
    basket = np.repeat(np.arange(len(visits)), list_lengths(visits["own"]))[item_order]
    tile = (np.cumsum(np.bincount(item, basket_sizes[basket])) // PAIRS_PER_TILE)[item]

    for span in np.split(np.arange(len(item)), np.flatnonzero(np.diff(tile)) + 1):
        first_item = item[span[0]]
        starts = basket_starts[basket[span]]
        sizes = basket_sizes[basket[span]]
        pair_keys = (
            np.repeat((item[span] - first_item) << shift, sizes)
            + neighbours[expand_ranges(starts, sizes)]
        )
        pair_keys.sort()
        run_starts = np.flatnonzero(np.diff(pair_keys >> 1, prepend=-1))
        pairs = pair_keys[run_starts]
        n_baskets = np.add.reduceat(pair_keys & 1, run_starts)
        yield item_codes[first_item + (pairs >> shift)], neighbour_codes[
            (pairs & ((1 << shift) - 1)) >> 1
        ], n_baskets
