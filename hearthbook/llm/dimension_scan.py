"""Scan inverted lists with adaptive dimension sampling (Gao and Long, "ADSampling", 2023).

After a random rotation, the first ``d`` of ``D`` dimensions form a random sample for estimating
a squared distance. Vectors are therefore stored in column blocks. After each block, a hypothesis
test prunes candidates that are very likely farther than the query's current kth nearest neighbour.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from hearthbook.llm.arrays import expand_ranges, run_bounds

# Points have unit norm, so this tolerance covers float32 rounding error in distances.
_PRUNING_TOLERANCE = 1e-5
# Below this fraction of active pairs, gathering them individually is faster than a matrix product.
_SPARSE_FRACTION = 0.02
_VALUES_PER_CHUNK = 2**21
_NO_ID = np.iinfo(np.int64).max


@dataclass(frozen=True)
class SearchSpace:
    """Reduces maximum inner product search to nearest neighbour search on rotated unit vectors.

    Stored vectors are divided by ``largest_norm`` and augmented with one dimension that brings
    their norm to 1. Queries are L2-normalized and padded with 0 in that dimension.
    """

    rotation: np.ndarray
    largest_norm: float

    @classmethod
    def random(cls, dimensions: int, largest_norm: float, seed: int) -> SearchSpace:
        """Create a search space with a uniformly random rotation."""
        gaussian = np.random.default_rng(seed).standard_normal(
            (dimensions + 1, dimensions + 1)
        )
        rotation, upper_triangular = np.linalg.qr(gaussian)
        return cls(rotation * np.sign(np.diag(upper_triangular)), largest_norm)

    @property
    def dimensions(self) -> int:
        """Dimensionality of the original vectors."""
        return len(self.rotation) - 1

    def stored_points(self, vectors: np.ndarray) -> np.ndarray:
        """Transform indexed vectors into the search space."""
        scaled = vectors / self.largest_norm
        extra_dim = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1, keepdims=True), 0))
        return (np.hstack([scaled, extra_dim]) @ self.rotation).astype(np.float32)

    def query_points(self, vectors: np.ndarray) -> np.ndarray:
        """Transform query vectors into the search space."""
        return (normalize_rows(vectors) @ self.rotation[:-1]).astype(np.float32)


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


class TopKScan:
    """Tracks the top ``k`` results for a batch of queries as inverted lists are scanned.

    A candidate is pruned after ``d`` of ``D`` dimensions if its partial distance, scaled by
    ``sqrt(D / d)``, exceeds ``1 + epsilon / sqrt(d)`` times the current kth best distance. The
    probability of pruning a true neighbour decays exponentially in ``epsilon`` squared.
    """

    def __init__(
        self,
        space: SearchSpace,
        ids: np.ndarray,
        vectors: np.ndarray,
        k: int,
        epsilon: float,
    ):
        self._ids = ids
        self._vectors = vectors
        self._k = k
        self._epsilon = epsilon
        self._points = space.query_points(vectors)
        self._scales = np.linalg.norm(vectors, axis=1) * space.largest_norm
        self.best_scores = np.full((len(ids), k), -np.inf)
        self.best_ids = np.full((len(ids), k), _NO_ID)
        self.n_abandoned = 0

    def visit(
        self,
        query_indices: np.ndarray,
        ids: np.ndarray,
        blocks: Sequence[np.ndarray],
        vectors: np.ndarray,
    ) -> None:
        """Scan an inverted list (ids, column blocks and original vectors) for the given queries."""
        batch_size = max(_VALUES_PER_CHUNK // len(ids), 1)
        for start in range(0, len(query_indices), batch_size):
            batch = query_indices[start : start + batch_size]
            rows, columns = self._survivors(batch, ids, blocks)
            scores = _inner_products(self._vectors, batch[rows], vectors, columns)
            self._offer(batch[rows], ids[columns], scores)

    def _survivors(
        self, query_indices: np.ndarray, ids: np.ndarray, blocks: Sequence[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        points = self._points[query_indices]
        thresholds = (
            2
            - 2
            * self.best_scores[query_indices, -1:]
            / self._scales[query_indices, None]
            + _PRUNING_TOLERANCE
        )
        active = self._ids[query_indices, None] != ids
        partial_dists = np.zeros(active.shape, np.float32)
        scanned_dims = 0
        total_dims = points.shape[1]
        n_active = np.count_nonzero(active)
        for block in blocks:
            query_block = points[:, scanned_dims : scanned_dims + block.shape[1]]
            scanned_dims += block.shape[1]
            if n_active > _SPARSE_FRACTION * active.size:
                partial_dists += _squared_distances(query_block, block)
            else:
                rows, columns = np.nonzero(active)
                partial_dists[rows, columns] += (
                    (query_block[rows] - block[columns]) ** 2
                ).sum(axis=1)
            # A partial distance cannot exceed the full distance, so cap the margin at 1.
            margin = min(
                scanned_dims
                / total_dims
                * (1 + self._epsilon / np.sqrt(scanned_dims)) ** 2,
                1,
            )
            active &= partial_dists <= (
                thresholds * margin + _PRUNING_TOLERANCE
            ).astype(np.float32)
            n_before = n_active
            n_active = np.count_nonzero(active)
            self.n_abandoned += (n_before - n_active) * (scanned_dims < total_dims)

        rows_over_k = np.flatnonzero(np.count_nonzero(active, axis=1) > self._k)
        if len(rows_over_k):
            distances = np.where(
                active[rows_over_k], partial_dists[rows_over_k], np.inf
            )
            kth_distance = np.partition(distances, self._k - 1, axis=1)[
                :, [self._k - 1]
            ]
            active[rows_over_k] = distances <= kth_distance + _PRUNING_TOLERANCE
        return np.nonzero(active)

    def _offer(
        self, query_indices: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        unique_queries = np.unique(query_indices)
        query_indices = np.concatenate(
            [np.repeat(unique_queries, self._k), query_indices]
        )
        ids = np.concatenate([self.best_ids[unique_queries].ravel(), ids])
        scores = np.concatenate([self.best_scores[unique_queries].ravel(), scores])
        order = np.lexsort((ids, -scores, query_indices))
        starts = run_bounds(query_indices[order])[:-1]
        top_k = order[expand_ranges(starts, starts + self._k)[1]].reshape(-1, self._k)
        self.best_ids[unique_queries], self.best_scores[unique_queries] = (
            ids[top_k],
            scores[top_k],
        )


def _squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances in one matrix product: |a|^2 * 1 + 1 * |b|^2 - 2 a.b."""
    left_sq_norms, right_sq_norms = (
        (matrix**2).sum(axis=1, keepdims=True) for matrix in (left, right)
    )
    return (
        np.hstack([left_sq_norms, np.ones_like(left_sq_norms), -2 * left])
        @ np.hstack([np.ones_like(right_sq_norms), right_sq_norms, right]).T
    )


def _inner_products(
    left: np.ndarray,
    left_indices: np.ndarray,
    right: np.ndarray,
    right_indices: np.ndarray,
) -> np.ndarray:
    """Compute the inner product of each selected pair of vectors.

    Dimensions are summed sequentially so identical vectors tie exactly on any machine.
    """
    scores = np.empty(len(left_indices))
    batch_size = max(_VALUES_PER_CHUNK // left.shape[1], 1)
    for start in range(0, len(left_indices), batch_size):
        batch = slice(start, start + batch_size)
        scores[batch] = np.cumsum(
            left[left_indices[batch]] * right[right_indices[batch]], axis=1
        )[:, -1]
    return scores
