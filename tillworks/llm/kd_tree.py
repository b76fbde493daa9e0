"""Task-local kd-tree search over projected vectors, with chi-square early termination."""

import math
from typing import NamedTuple

import numpy as np

from tillworks.llm.arrays import concat_ranges

LEAF_ROWS = 64

_MAX_LEAVES_PER_BATCH = 16


class KdTree(NamedTuple):
    """A complete kd-tree in heap order. Nodes split at the median of the highest-variance axis."""

    axes: np.ndarray
    cuts: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, min_leaves: int) -> "KdTree":
        """Split the points at the median until the tree has at least ``min_leaves`` leaves."""
        n_leaves = 1 << (max(min_leaves, 1) - 1).bit_length()
        tree = cls(np.zeros(n_leaves, int), np.zeros(n_leaves))
        points_by_node = {1: points}
        for node in range(1, n_leaves):
            if len(node_points := points_by_node.pop(node)):
                tree.axes[node] = node_points.var(axis=0).argmax()
                tree.cuts[node] = np.median(node_points[:, tree.axes[node]])
            is_right = node_points[:, tree.axes[node]] > tree.cuts[node]
            points_by_node[2 * node], points_by_node[2 * node + 1] = (
                node_points[~is_right],
                node_points[is_right],
            )
        return tree

    def leaves_of(self, points: np.ndarray) -> np.ndarray:
        """Return the zero-based leaf index of each point."""
        nodes = np.ones(len(points), int)
        rows = np.arange(len(points))
        for _ in range(len(self.axes).bit_length() - 1):
            nodes = 2 * nodes + (points[rows, self.axes[nodes]] > self.cuts[nodes])
        return nodes - len(self.axes)


class GaussianProjection(NamedTuple):
    """A Gaussian random projection that reduces maximum inner product search to distance search.

    Vectors are divided by the maximum norm (``longest``) and mapped onto the unit sphere with one
    extra coordinate. Projection multiplies a squared distance on the sphere by a chi-square
    variable, which is below ``stretch`` at the chosen confidence level.
    """

    matrix: np.ndarray
    longest: float
    stretch: float

    @classmethod
    def draw(
        cls,
        input_dim: int,
        max_norm: float,
        output_dim: int,
        confidence: float,
        seed: int,
    ):
        """Sample a random projection. ``output_dim`` must be even."""
        matrix = np.random.default_rng(seed).standard_normal(
            (input_dim + 1, output_dim)
        )
        return cls(matrix, max_norm, chi_square_quantile(confidence, output_dim))

    def of_vectors(self, vectors: np.ndarray) -> np.ndarray:
        """Project the vectors to be indexed."""
        scaled = vectors / self.longest
        extra_coord = np.sqrt((1 - (scaled**2).sum(axis=1)).clip(min=0))
        return np.column_stack([scaled, extra_coord]) @ self.matrix

    def of_queries(self, queries: np.ndarray) -> np.ndarray:
        """Normalise and project the query vectors."""
        return (
            queries / np.linalg.norm(queries, axis=1, keepdims=True) @ self.matrix[:-1]
        )

    def reach(self, queries: np.ndarray, scores: np.ndarray) -> np.ndarray:
        """Return the squared projected radius beyond which the test rules out higher scores."""
        cosines = scores / (np.linalg.norm(queries, axis=1) * self.longest)
        return self.stretch * (2 - 2 * cosines + 1e-9)


class KDTreeShard:
    """A shard of vectors and their ids, sorted by leaf of a kd-tree built on their projections."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, projection: GaussianProjection
    ):
        points = projection.of_vectors(vectors)
        leaf_ids = KdTree.fit(points, len(ids) // LEAF_ROWS).leaves_of(points)
        order = np.lexsort([ids, leaf_ids])
        # A median split cannot separate identical points, so split oversized leaves by position.
        starts = np.flatnonzero(
            concat_ranges(0, np.bincount(leaf_ids)) % (2 * LEAF_ROWS) == 0
        )
        self._leaves = [
            slice(*bounds) for bounds in zip(starts, [*starts[1:], len(ids)])
        ]
        self._lows = np.minimum.reduceat(points[order], starts)
        self._highs = np.maximum.reduceat(points[order], starts)
        self._ids = ids[order]
        self._vectors = vectors[order]
        self._projection = projection
        self.verified = 0

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, min_scores: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each query's top ``k`` matches that score at least its entry in ``min_scores``.

        The result is three arrays: query index, vector id and score. Each query visits leaves in
        order of projected distance and scores their vectors exactly, stopping when the next leaf
        is outside the search radius of its k-th best score.
        """
        distances = squared_box_distances(
            self._projection.of_queries(queries), self._lows, self._highs
        )
        leaf_order, min_scores = (
            np.argsort(distances, axis=1, kind="stable"),
            min_scores.copy(),
        )
        top_k, n_visited = (np.empty(0, int), np.empty(0, int), np.empty(0)), 0
        while True:
            next_leaves = leaf_order[
                :, n_visited : n_visited + min(max(n_visited, 1), _MAX_LEAVES_PER_BATCH)
            ]
            squared_radii = self._projection.reach(queries, min_scores)
            query_rows, offsets = np.nonzero(
                np.take_along_axis(distances, next_leaves, 1) <= squared_radii[:, None]
            )
            if not len(query_rows):
                return top_k
            leaves, n_visited = (
                next_leaves[query_rows, offsets],
                n_visited + next_leaves.shape[1],
            )
            candidates = [
                self._verify(
                    leaf, query_rows[leaves == leaf], query_ids, queries, min_scores
                )
                for leaf in np.unique(leaves)
            ]
            rows, ids, scores = (
                np.concatenate(arrays) for arrays in zip(top_k, *candidates)
            )
            order = np.lexsort([ids, -scores, rows])
            ranks = concat_ranges(0, np.bincount(rows))
            top_k = tuple(values[order[ranks < k]] for values in (rows, ids, scores))
            min_scores[rows[order[ranks == k - 1]]] = scores[order[ranks == k - 1]]

    def _verify(
        self, leaf, query_rows, query_ids, queries, min_scores
    ) -> tuple[np.ndarray, ...]:
        ids = self._ids[self._leaves[leaf]]
        vectors = self._vectors[self._leaves[leaf]]
        active_queries = queries[query_rows]
        self.verified += len(query_rows) * len(ids)
        # A matrix product may round identical vectors differently, so use it only as a prefilter.
        tolerance = (
            1e-12 * self._projection.longest * np.abs(active_queries).sum(axis=1)
        )
        rows, columns = np.nonzero(
            active_queries @ vectors.T >= (min_scores[query_rows] - tolerance)[:, None]
        )
        is_not_self = ids[columns] != query_ids[query_rows[rows]]
        rows = rows[is_not_self]
        columns = columns[is_not_self]
        return (
            query_rows[rows],
            ids[columns],
            (active_queries[rows] * vectors[columns]).sum(axis=1),
        )


def squared_box_distances(
    points: np.ndarray, lows: np.ndarray, highs: np.ndarray
) -> np.ndarray:
    """Return the squared distance from each point to each bounding box."""
    distances = np.zeros((len(points), len(lows)))
    for coords, low, high in zip(points.T[:, :, None], lows.T, highs.T):
        distances += (coords - coords.clip(low, high)) ** 2
    return distances


def chi_square_quantile(probability: float, dof: int) -> float:
    """Compute a chi-square quantile by bisection. The degrees of freedom ``dof`` must be even."""
    low, high = 0.0, 200.0 + 4 * dof
    for _ in range(60):
        half_mid = (low + high) / 4
        tail_prob = math.exp(-half_mid) * sum(
            half_mid**i / math.factorial(i) for i in range(dof // 2)
        )
        low, high = (
            (2 * half_mid, high) if 1 - tail_prob < probability else (low, 2 * half_mid)
        )
    return high
