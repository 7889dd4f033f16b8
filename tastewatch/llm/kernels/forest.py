"""A random-projection forest for maximum inner product search, with one priority queue shared by all trees.

Indexed vectors are augmented with a coordinate that equalizes their norms, and queries are padded with a zero. The
largest inner product then corresponds to the smallest angle (Bachrach et al., 2014), which the trees preserve.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np


@dataclass(frozen=True)
class Forest:
    """Complete binary trees indexed by tree and node. The root is 1, and node ``n`` has children ``2n`` and ``2n + 1``.

    Leaf ids are unique across the forest. ``leaf_sizes`` holds the number of sample vectors in each leaf.
    """

    longest: float
    normals: np.ndarray
    thresholds: np.ndarray
    leaf_sizes: np.ndarray

    @classmethod
    def grow(
        cls, sample: np.ndarray, max_norm: float, n_trees: int, depth: int, seed: int
    ) -> Forest:
        """Build a forest, splitting each node at the median along the line through two of its points, chosen randomly."""
        points = _project_to_unit_sphere(sample, max_norm)
        rng = np.random.default_rng(seed)
        normals, thresholds, sizes = map(
            np.array, zip(*(_build_tree(points, depth, rng) for _ in range(n_trees)))
        )
        return cls(max_norm, normals, thresholds, sizes.ravel())

    @property
    def n_trees(self) -> int:
        return len(self.thresholds)

    @property
    def leaves_per_tree(self) -> int:
        return self.thresholds.shape[1]

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Return the leaf id of each indexed vector in each tree."""
        points = _project_to_unit_sphere(vectors, self.longest)
        nodes = np.ones((self.n_trees, len(points)), np.int64)
        for normals, thresholds, node in zip(self.normals, self.thresholds, nodes):
            for _ in range(self.leaves_per_tree.bit_length() - 1):
                node[:] = 2 * node + (
                    np.einsum("ij,ij->i", points, normals[node]) > thresholds[node]
                )
        return nodes.T + (np.arange(self.n_trees) - 1) * self.leaves_per_tree

    def visit(self, query: np.ndarray) -> Iterator[int]:
        """Yield every leaf in the forest in best-first order.

        Unexplored branches are prioritized by the sum of squared distances to the hyperplanes crossed to reach them.
        """
        direction = np.append(query / np.abs(query).max(), 0).astype(np.float32)
        margins = (
            self.normals @ (direction / np.linalg.norm(direction)) - self.thresholds
        )
        n_leaves = self.leaves_per_tree
        queue = [(0.0, tree, 1) for tree in range(self.n_trees)]
        while queue:
            cost, tree, node = heappop(queue)
            while node < n_leaves:
                margin = margins.item(tree, node)
                node = 2 * node + (margin > 0)
                heappush(queue, (cost + margin * margin, tree, node ^ 1))
            yield (tree - 1) * n_leaves + node

    def search(self, query: np.ndarray, min_leaves: int, min_vectors: int) -> list[int]:
        """Return the top ``min_leaves`` leaves, adding more until one tree contributes at least ``min_vectors``."""
        leaves = []
        vectors_per_tree = [0] * self.n_trees
        has_enough_vectors = False
        for leaf in self.visit(query):
            leaves.append(leaf)
            if not has_enough_vectors:
                vectors_per_tree[leaf // self.leaves_per_tree] += self.leaf_sizes[leaf]
                has_enough_vectors = max(vectors_per_tree) >= min_vectors
            if has_enough_vectors and len(leaves) >= min_leaves:
                break
        return leaves

    def leaves_until(self, query: np.ndarray, neighbours: np.ndarray) -> list[int]:
        """Return how many leaves a search for ``query`` visits to find each of ``neighbours``, in discovery order."""
        neighbours_by_leaf: dict[int, list[int]] = {}
        for (neighbour, _), leaf in np.ndenumerate(self.leaves_of(neighbours)):
            neighbours_by_leaf.setdefault(leaf, []).append(neighbour)
        first_seen_at: dict[int, int] = {}
        for n_visited, leaf in enumerate(self.visit(query), 1):
            for neighbour in neighbours_by_leaf.get(leaf, ()):
                first_seen_at.setdefault(neighbour, n_visited)
            if len(first_seen_at) == len(neighbours):
                break
        return list(first_seen_at.values())


def _project_to_unit_sphere(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    scaled = vectors / max_norm
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(0, 1 - (scaled * scaled).sum(axis=1)))]
    ).astype(np.float32)


def _build_tree(
    points: np.ndarray, depth: int, rng: np.random.Generator
) -> tuple[np.ndarray, ...]:
    normals = rng.standard_normal((2**depth, points.shape[1])).astype(np.float32)
    normals /= np.linalg.norm(normals, axis=1, keepdims=True)
    thresholds = np.zeros(2**depth, np.float32)
    node = np.ones(len(points), np.int64)
    for _ in range(depth):
        nodes, sizes = np.unique(node, return_counts=True)
        starts = np.cumsum(sizes) - sizes
        node_order = np.argsort(node, kind="stable")
        point_a, point_b = points[
            node_order[starts + rng.integers(0, sizes, (2, len(nodes)))]
        ]
        distances = np.linalg.norm(point_a - point_b, axis=1)
        normals[nodes[distances > 0]] = (point_a - point_b)[distances > 0] / distances[
            distances > 0, None
        ]
        projections = np.einsum("ij,ij->i", points, normals[node])
        sorted_projections = projections[np.lexsort((projections, node))]
        thresholds[nodes] = (
            sorted_projections[starts + (sizes - 1) // 2]
            + sorted_projections[starts + sizes // 2]
        ) / 2
        node = 2 * node + (projections > thresholds[node])
    return normals, thresholds, np.bincount(node - 2**depth, minlength=2**depth)
