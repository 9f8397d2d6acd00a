"""Exact top-k inner-product search within score bands, pruned with summary statistics of vector segments.

Over a segment of n components, x . y lies within n * (mean(x) * mean(y) +- std(x) * std(y)), by the
Cauchy-Schwarz inequality (Hwang, Han and Ahn, "A fast nearest neighbor search algorithm by nonlinear embedding", 2012).
Summing over the segments gives lower and upper bounds on the score. Pairs whose bounds fall outside every band are
pruned. The rest are retested on segments a quarter as long, and only those that pass all levels are scored exactly.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

LOWEST = np.iinfo(np.int64).min
HIGHEST = np.iinfo(np.int64).max
REFINEMENT_FACTOR = 4
MIN_SEGMENT_LENGTH = 2
ROWS_PER_TILE = 1_024
QUERIES_PER_TILE = 256
# Bounds are widened by this fraction of the product of the norms, which far exceeds any rounding error.
_TOLERANCE = 1e-9
# When more than 1 / _DENSE_RATIO of the pairs are needed, a full matrix product is cheaper than gathering them.
_DENSE_RATIO = 32


@dataclass(frozen=True)
class Summaries:
    """Integer `vectors` with their segment means and standard deviations at each level, from coarse to fine.

    Both statistics are scaled by the square root of the segment length, so their inner products are in score units.
    """

    vectors: np.ndarray
    points: np.ndarray
    levels: tuple[tuple[np.ndarray, np.ndarray], ...]

    @classmethod
    def of(cls, vectors: np.ndarray) -> Self:
        points = vectors.astype(np.float64)
        width = vectors.shape[1]
        margins = np.sqrt(_TOLERANCE) * np.linalg.norm(points, axis=1, keepdims=True)
        lengths = [MIN_SEGMENT_LENGTH]
        while lengths[-1] * REFINEMENT_FACTOR < width:
            lengths.append(lengths[-1] * REFINEMENT_FACTOR)
        levels = []
        for length in reversed(lengths):
            segments = np.pad(points, ((0, 0), (0, -width % length))).reshape(
                len(points), -1, length
            )
            means = np.sqrt(length) * segments.mean(axis=2)
            deviations = np.sqrt(length) * segments.std(axis=2)
            levels.append((means, np.hstack([deviations, margins])))
        return cls(vectors, points, tuple(levels))

    def __getitem__(self, rows: slice) -> "Summaries":
        levels = tuple(
            (means[rows], deviations[rows]) for means, deviations in self.levels
        )
        return Summaries(self.vectors[rows], self.points[rows], levels)


def score_candidates(
    queries: Summaries,
    rows: Summaries,
    allowed: np.ndarray,
    min_scores: np.ndarray,
    max_scores: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the query index, row index and exact score of each `allowed` pair that may be in its score range."""
    query_idx, row_idx = np.nonzero(allowed & (min_scores <= max_scores)[:, None])
    # Scores are clamped to the int64 range, so treat its limits as unbounded.
    min_scores = np.where(min_scores == LOWEST, -np.inf, min_scores)
    max_scores = np.where(max_scores == HIGHEST, np.inf, max_scores)
    for (query_means, query_deviations), (means, deviations) in zip(
        queries.levels, rows.levels
    ):
        estimate = _paired_inner_products(query_means, means, query_idx, row_idx)
        max_error = _paired_inner_products(
            query_deviations, deviations, query_idx, row_idx
        )
        candidate_idx = np.flatnonzero(
            (estimate + max_error >= min_scores.take(query_idx))
            & (estimate - max_error <= max_scores.take(query_idx))
        )
        query_idx = query_idx.take(candidate_idx)
        row_idx = row_idx.take(candidate_idx)
    # Below 2**53, every partial sum is an integer that float64 represents exactly.
    if np.abs(queries.points).sum(axis=1).max() * np.abs(rows.points).max() < 2**52:
        return (
            query_idx,
            row_idx,
            _paired_inner_products(
                queries.points, rows.points, query_idx, row_idx
            ).astype(np.int64),
        )
    exact_scores = (queries.vectors.astype(object) @ rows.vectors.astype(object).T)[
        query_idx, row_idx
    ]
    return query_idx, row_idx, np.clip(exact_scores, LOWEST, HIGHEST).astype(np.int64)


def _paired_inner_products(
    left: np.ndarray, right: np.ndarray, left_idx: np.ndarray, right_idx: np.ndarray
) -> np.ndarray:
    if len(left_idx) * _DENSE_RATIO > len(left) * len(right):
        return (left @ right.T).ravel().take(left_idx * len(right) + right_idx)
    return np.einsum(
        "ij,ij->i", left.take(left_idx, axis=0), right.take(right_idx, axis=0)
    )


class BandTopK:
    """Running top `k` rows for each query and score band, with ties broken by the smaller id.

    The three matrices have a row per query and a column per band. A band accepts a score up to `max_scores` if it
    exceeds `min_scores`, or equals it with an id of at most `last_ids`. The minimum scores rise as bands fill.
    """

    def __init__(
        self,
        min_scores: np.ndarray,
        last_ids: np.ndarray,
        max_scores: np.ndarray,
        k: int,
    ):
        self._floors = min_scores.copy()
        self._last_ids = last_ids.copy()
        self._ceilings = max_scores
        self._k = k
        self._bands = self._ids = self._scores = np.empty(0, np.int64)

    def reach(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum and maximum score that each query still accepts in any band."""
        return self._floors.min(axis=1), self._ceilings.max(axis=1)

    def offer(self, query_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        min_scores = self._floors[query_idx]
        score_column = scores[:, None]
        meets_threshold = (score_column > min_scores) | (score_column == min_scores) & (
            ids[:, None] <= self._last_ids[query_idx]
        )
        accepted_idx, band = np.nonzero(
            meets_threshold & (score_column <= self._ceilings[query_idx])
        )
        bands = np.append(
            self._bands, query_idx[accepted_idx] * self._floors.shape[1] + band
        )
        ids = np.append(self._ids, ids[accepted_idx])
        scores = np.append(self._scores, scores[accepted_idx])
        order = np.lexsort((ids, ~scores, bands))
        ranks = np.arange(len(order)) - np.searchsorted(bands[order], bands[order])
        top_k_idx = order[ranks < self._k]
        kth_idx = order[ranks == self._k - 1]
        self._bands, self._ids, self._scores = (
            bands[top_k_idx],
            ids[top_k_idx],
            scores[top_k_idx],
        )
        self._floors.flat[bands[kth_idx]], self._last_ids.flat[bands[kth_idx]] = (
            scores[kth_idx],
            ids[kth_idx],
        )

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the query index, band, id and score of each retained row."""
        return *np.divmod(self._bands, self._floors.shape[1]), self._ids, self._scores
