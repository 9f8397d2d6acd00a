"""Exact maximum inner-product search in one shard, by branch and bound on a ball tree (Ram and Gray, 2012).

Scores within a ball have the upper bound `query . centre + |query| * radius`. Each query visits the child with the
higher bound first, and prunes every ball whose bound is below its current kth-best score. Queries that follow the
same path are batched, so leaves are scored by matrix multiplication.
"""

from dataclasses import dataclass

import numpy as np

LOWEST = np.iinfo(np.int64).min
HIGHEST = np.iinfo(np.int64).max
# Relative tolerance added to the bounds, well above any floating-point rounding error.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Ball:
    rows: np.ndarray
    centre: np.ndarray
    radius: float
    children: tuple["Ball", ...]

    def bound(self, queries: np.ndarray, norms: np.ndarray) -> np.ndarray:
        padded_radius = self.radius + _TOLERANCE * (
            self.radius + np.linalg.norm(self.centre)
        )
        return np.maximum(queries @ self.centre + norms * padded_radius, LOWEST)


def build_tree(points: np.ndarray, rows: np.ndarray, leaf_size: int) -> Ball:
    """Build a ball tree on `points[rows]`, bisecting along the axis between two distant pivots down to `leaf_size`."""
    node_points = points[rows]
    centre = node_points.mean(axis=0)
    distances = np.linalg.norm(node_points - centre, axis=1)
    halves = []
    if len(rows) > leaf_size:
        pivot_a = node_points[distances.argmax()]
        pivot_b = node_points[np.linalg.norm(node_points - pivot_a, axis=1).argmax()]
        halves = np.array_split(rows[np.argsort(node_points @ (pivot_a - pivot_b))], 2)
    return Ball(
        rows,
        centre,
        distances.max(),
        tuple(build_tree(points, half, leaf_size) for half in halves),
    )


class TopSearch:
    """Top-k search over `vectors` for each row of `queries`. Both are integer matrices; ties go to the smaller id.

    Each query excludes rows with its own id and rows scoring below its entry in `min_scores`. After `search`, `rows`
    and `scores` hold the results in descending score order, padded with row -1 if there are fewer than `k`.
    """

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        query_ids: np.ndarray,
        queries: np.ndarray,
        min_scores: np.ndarray,
        k: int,
    ):
        self._ids = ids
        self._vectors = vectors
        self._points = vectors.astype(np.float64)
        self._query_ids = query_ids
        self._queries = queries
        self._directions = queries.astype(np.float64)
        self._norms = np.linalg.norm(self._directions, axis=1)
        self._floors = min_scores.copy()
        self.rows = np.full((len(queries), k), -1)
        self.scores = np.full((len(queries), k), LOWEST)
        self.n_scored = 0

    def search(self, root: Ball) -> "TopSearch":
        self._visit(
            root,
            np.arange(len(self._queries)),
            root.bound(self._directions, self._norms),
        )
        return self

    def _visit(self, ball: Ball, query_idx: np.ndarray, bounds: np.ndarray) -> None:
        query_idx = query_idx[bounds >= self._floors[query_idx]]
        if not len(query_idx):
            return
        if not ball.children:
            self._offer(query_idx, ball.rows, self._exact_scores(query_idx, ball))
            return
        left, right = ball.children
        queries = self._directions[query_idx]
        norms = self._norms[query_idx]
        left_bounds = left.bound(queries, norms)
        right_bounds = right.bound(queries, norms)
        left_first = left_bounds >= right_bounds
        self._visit(left, query_idx[left_first], left_bounds[left_first])
        self._visit(right, query_idx, right_bounds)
        self._visit(left, query_idx[~left_first], left_bounds[~left_first])

    def _exact_scores(self, query_idx: np.ndarray, leaf: Ball) -> np.ndarray:
        self.n_scored += len(query_idx) * len(leaf.rows)
        # Below 2**53, every partial sum is an integer that float64 represents exactly.
        if (
            self._norms[query_idx].max() * (np.linalg.norm(leaf.centre) + leaf.radius)
            < 2**52
        ):
            return (self._directions[query_idx] @ self._points[leaf.rows].T).astype(
                np.int64
            )
        unclipped_scores = (
            self._queries[query_idx].astype(object)
            @ self._vectors[leaf.rows].astype(object).T
        )
        return np.clip(unclipped_scores, LOWEST, HIGHEST).astype(np.int64)

    def _offer(
        self, query_idx: np.ndarray, rows: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge candidates that meet a query's threshold into its top k, then raise the threshold to the kth score."""
        is_candidate = (scores >= self._floors[query_idx, None]) & (
            self._ids[rows] != self._query_ids[query_idx, None]
        )
        query_pos, row_pos = np.nonzero(is_candidate)
        updated_idx = query_idx[is_candidate.any(axis=1)]
        k = self.rows.shape[1]
        merged_query_idx = np.append(np.repeat(updated_idx, k), query_idx[query_pos])
        rows = np.append(self.rows[updated_idx], rows[row_pos])
        scores = np.append(self.scores[updated_idx], scores[query_pos, row_pos])
        order = np.lexsort((self._ids[rows], ~scores, rows < 0, merged_query_idx))
        top_k = order[
            np.searchsorted(merged_query_idx[order], updated_idx)[:, None]
            + np.arange(k)
        ]
        self.rows[updated_idx], self.scores[updated_idx] = rows[top_k], scores[top_k]
        self._floors[updated_idx] = np.maximum(
            self._floors[updated_idx], self.scores[updated_idx, -1]
        )
