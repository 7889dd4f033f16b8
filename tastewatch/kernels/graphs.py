"""Graph algorithms that run locally on the edges of a single task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tastewatch.kernels.arrays import expand_ranges, values


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return each node's updated union-find root after adding the edges ``left[i]``-``right[i]``."""
    roots = roots.copy()
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def _dictionary_encode(keys: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    dictionary = pc.unique(keys)
    return dictionary, values(pc.index_in(keys, dictionary)).astype(np.int64)


def label_components(edges: pa.Table) -> pa.Table:
    """Return ``(node, label)`` for edges ``(a, b)``, where the label is the root of the connected component."""
    nodes, endpoints = _dictionary_encode(
        pa.chunked_array(edges["a"].chunks + edges["b"].chunks)
    )
    roots = union_components(
        np.arange(len(nodes)), endpoints[: len(edges)], endpoints[len(edges) :]
    )
    return pa.table({"node": nodes, "label": nodes.take(roots)})


def peel_low_degree_nodes(min_degree: int, edges: pa.Table) -> pa.Table:
    """Iteratively remove nodes below ``min_degree`` (k-core peeling) and return them as ``(side, entity_key)``.

    Each edge carries the global degrees of its endpoints. Edges outside ``edges`` are assumed to remain.
    """
    users, user_idx = _dictionary_encode(edges["user_key"])
    items, item_idx = _dictionary_encode(edges["item_key"])
    src = np.concatenate([user_idx, item_idx + len(users)])
    dst = np.concatenate([item_idx + len(users), user_idx])
    degree = np.zeros(len(users) + len(items), dtype=np.int64)
    degree[src] = np.concatenate(
        [values(edges["user_degree"]), values(edges["item_degree"])]
    )
    neighbours = dst[np.argsort(src)]
    local_degree = np.bincount(src)
    offsets = np.cumsum(local_degree) - local_degree

    removed = degree < min_degree
    frontier = np.flatnonzero(removed)
    while len(frontier):
        affected, decrements = np.unique(
            neighbours[expand_ranges(offsets[frontier], local_degree[frontier])],
            return_counts=True,
        )
        degree[affected] -= decrements
        frontier = affected[(degree[affected] < min_degree) & ~removed[affected]]
        removed[frontier] = True
    sides = pa.array(np.repeat(["user", "item"], [len(users), len(items)]))
    return pa.table(
        {"side": sides, "entity_key": pa.concat_arrays([users, items])}
    ).filter(removed)
