"""Verify pairwise Hamming distances within small buckets of fingerprints."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

from tastewatch.kernels.arrays import flatten_lists, list_lengths
from tastewatch.kernels.graphs import union_components
from tastewatch.llm.kernels.strings import split_by_size

MEMBERS_PER_BATCH = 100_000


def link_buckets(
    max_distance: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield an edge from each matched fingerprint in ``members`` to the smallest in its local connected component."""
    for batch in batches:
        for buckets in split_by_size(
            batch, list_lengths(batch["members"]), MEMBERS_PER_BATCH
        ):
            yield _spanning_edges(
                flatten_lists(buckets["members"]),
                list_lengths(buckets["members"]),
                max_distance,
            )


def _spanning_edges(
    members: np.ndarray, bucket_sizes: np.ndarray, max_distance: int
) -> pa.RecordBatch:
    fingerprints, node_ids = np.unique(members, return_inverse=True)
    bits = members.view(np.uint64)
    bucket_end = np.repeat(np.cumsum(bucket_sizes), bucket_sizes)
    roots = np.arange(len(fingerprints))
    left = np.arange(len(members))
    for offset in range(1, bucket_sizes.max()):
        left = left[left + offset < bucket_end[left]]
        matches = left[
            np.bitwise_count(bits[left] ^ bits[left + offset]) <= max_distance
        ]
        roots = union_components(roots, node_ids[matches], node_ids[matches + offset])
    is_non_root = roots != np.arange(len(fingerprints))
    return pa.record_batch(
        {"a": fingerprints[is_non_root], "b": fingerprints[roots[is_non_root]]}
    )
