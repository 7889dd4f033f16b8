"""Co-partition vectors and queries by leaf and rerank the candidates with exact scores."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast

from tastewatch.kernels.arrays import (
    expand_ranges,
    flatten_lists,
    list_lengths,
    to_matrix,
    index_within_run,
    values,
)
from tastewatch.llm.kernels.forest import Forest
from tastewatch.llm.kernels.strings import lengths_to_offsets, split_by_size

MAX_BATCH_ELEMENTS = 2**20
# How far a matrix product may differ from summing in coordinate order, relative to the product of the vector norms.
ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class PartitionLayout:
    """Mapping of ``forest`` leaves to cells, one cell per task. Small leaves share a cell; large ones span several."""

    forest: Forest
    first_cell: np.ndarray
    n_cells: np.ndarray

    @classmethod
    def of(cls, forest: Forest, samples_per_cell: float) -> PartitionLayout:
        """Size cells by sampled vector count. Trees never share a cell, so a cell has no duplicate vectors."""
        sizes = np.maximum(forest.leaf_sizes, 1).reshape(forest.n_trees, -1)
        bounds = (
            np.cumsum(np.pad(sizes, ((0, 0), (1, 0))), axis=1) // samples_per_cell
        ).astype(np.int64)
        bounds += lengths_to_offsets(bounds[:, -1] + 1)[:-1, None]
        return cls(
            forest, bounds[:, :-1].ravel(), np.maximum(np.diff(bounds), 1).ravel()
        )


def _split_vector_batches(
    batches: Iterable[pa.RecordBatch], fanout: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from split_by_size(
            batch, list_lengths(batch["vector"]) * fanout, MAX_BATCH_ELEMENTS
        )


def place_vectors(
    layout: Broadcast[PartitionLayout], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield ``(cell, leaf, id, vector)`` per vector and tree. ``salt`` spreads a large leaf across its cells."""
    cells = layout.value
    for rows in _split_vector_batches(batches, cells.forest.n_trees):
        leaf = cells.forest.leaves_of(to_matrix(rows["vector"])).ravel()
        rows = rows.take(np.repeat(np.arange(rows.num_rows), cells.forest.n_trees))
        cell = cells.first_cell[leaf] + values(rows["salt"]) % cells.n_cells[leaf]
        yield pa.record_batch(
            {"cell": cell, "leaf": leaf, "id": rows["id"], "vector": rows["vector"]}
        )


def route_queries(
    layout: Broadcast[PartitionLayout],
    n_leaves: int,
    k: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield one ``(cell, leaves, id, vector)`` row per query for each cell in which it probes a leaf."""
    cells = layout.value
    for queries in _split_vector_batches(
        batches,
        min(n_leaves * cells.n_cells.max(), cells.first_cell[-1] + cells.n_cells[-1]),
    ):
        probed = [
            cells.forest.search(query, n_leaves, k + 1)
            for query in to_matrix(queries["vector"])
        ]
        query, leaf = np.repeat(
            np.arange(len(probed)), [*map(len, probed)]
        ), np.concatenate(probed)
        cell = expand_ranges(cells.first_cell[leaf], cells.n_cells[leaf])
        query, leaf = np.repeat([query, leaf], cells.n_cells[leaf], axis=1)
        query, cell, leaf = np.array([query, cell, leaf])[:, np.lexsort((cell, query))]
        starts = np.flatnonzero(index_within_run(np.column_stack([query, cell])) == 0)
        leaves = pa.ListArray.from_arrays(
            np.append(starts, len(leaf)).astype(np.int32), leaf
        )
        rows = queries.take(query[starts])
        yield pa.record_batch(
            {
                "cell": cell[starts],
                "leaves": leaves,
                "id": rows["id"],
                "vector": rows["vector"],
            }
        )


def rerank_cell(k: int, corpus: pa.Table, queries: pa.Table) -> pa.Table:
    """Return ``(query_id, vec_ids, scores)``: each query's top ``k`` vectors from its probed leaves in this cell."""
    by_leaf = np.argsort(values(corpus["leaf"]))
    leaves = flatten_lists(queries["leaves"])
    query_rows = np.repeat(
        np.arange(queries.num_rows), list_lengths(queries["leaves"])
    )[np.argsort(leaves)]
    probed, n_queries = np.unique(leaves, return_counts=True)
    starts, stops = (
        np.searchsorted(values(corpus["leaf"])[by_leaf], probed, side)
        for side in ("left", "right")
    )
    candidate_groups = (
        (query_rows[query_start:query_stop], by_leaf[start:stop])
        for (query_start, query_stop), start, stop in zip(
            pairwise(lengths_to_offsets(n_queries)), starts, stops
        )
        if stop > start
    )
    return _compute_top_k(k, corpus, queries, candidate_groups)


def scan_all(
    k: int, queries: pa.Table, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Brute-force search every vector batch for a small set of ``queries``. Same schema as :func:`rerank_cell`."""
    for batch in _split_vector_batches(batches, 1):
        yield from _compute_top_k(
            k,
            batch,
            queries,
            [(np.arange(queries.num_rows), np.arange(batch.num_rows))],
        ).to_batches()


def _compute_top_k(
    k: int,
    corpus: pa.Table | pa.RecordBatch,
    queries: pa.Table,
    groups: Iterable[tuple[np.ndarray, np.ndarray]],
) -> pa.Table:
    """Return the top ``k`` per query. Final scores are summed in coordinate order to be identical across tasks."""
    query_ids = values(queries["id"])
    ids = values(corpus["id"])
    query, row, score = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)
    if len(ids) and len(query_ids):
        query_vectors = to_matrix(queries["vector"])
        vectors = to_matrix(corpus["vector"])
        query, row = _select_top_k_candidates(
            k, query_vectors, vectors, query_ids, ids, groups
        )
        score = sum(
            left[query] * right[row] for left, right in zip(query_vectors.T, vectors.T)
        )
    order = np.lexsort((ids[row], -score, query))
    order = order[index_within_run(query[order]) < k]
    offsets = np.searchsorted(query[order], np.arange(len(query_ids) + 1)).astype(
        np.int32
    )
    vec_ids, scores = (
        pa.ListArray.from_arrays(offsets, column[order]) for column in (ids[row], score)
    )
    return pa.table({"query_id": query_ids, "vec_ids": vec_ids, "scores": scores})


def _select_top_k_candidates(
    k: int,
    query_vectors: np.ndarray,
    vectors: np.ndarray,
    query_ids: np.ndarray,
    ids: np.ndarray,
    groups: Iterable[tuple[np.ndarray, np.ndarray]],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and row indices of each query's top ``k`` candidates, within the rounding tolerance."""
    top_scores = np.full((len(query_vectors), k), np.finfo(float).min / 2)
    tolerance = (
        ROUNDING_TOLERANCE
        * np.linalg.norm(query_vectors, axis=1)
        * np.linalg.norm(vectors, axis=1).max()
    )
    candidates = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for query_rows, rows in groups:
        for chunk in np.array_split(
            query_rows, 1 + len(query_rows) * len(rows) // MAX_BATCH_ELEMENTS
        ):
            scores = np.where(
                query_ids[chunk, None] == ids[rows],
                -np.inf,
                query_vectors[chunk] @ vectors[rows].T,
            )
            top_scores[chunk] = np.partition(
                np.hstack([top_scores[chunk], scores]), -k, axis=1
            )[:, -k:]
            query, row = np.nonzero(
                scores >= (top_scores[chunk, 0] - tolerance[chunk])[:, None]
            )
            candidates.append((chunk[query], rows[row], scores[query, row]))
    query, row, score = map(np.concatenate, zip(*candidates))
    in_top_k = score >= top_scores[query, 0] - tolerance[query]
    return query[in_top_k], row[in_top_k]
