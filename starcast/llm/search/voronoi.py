"""Geometry for the exact kNN join: metric embeddings, pivots and Voronoi cell pruning bounds."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from starcast.functions.arrays import iter_slices

_LLOYD_STEPS = 4
_DISTANCE_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class Euclidean:
    """Euclidean distance metric (lower is better). ``longest`` is the maximum vector norm."""

    longest: float
    highest_is_best = False

    def place_data(self, vectors: np.ndarray) -> np.ndarray:
        """Map vectors into a space where a query's best matches are its nearest neighbours."""
        return vectors.astype(np.float64)

    def place_queries(self, vectors: np.ndarray) -> np.ndarray:
        return vectors.astype(np.float64)

    def scores(self, query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        return np.sqrt(np.square(vectors - query).sum(axis=1))

    @property
    def slack(self) -> float:
        """Distance tolerance that exceeds rounding error, so that ties are never pruned."""
        return 1e-6 * self.longest


class InnerProduct(Euclidean):
    """Inner product similarity (higher is better).

    An extra coordinate maps all data vectors onto a sphere, and queries are scaled to its radius.
    Distance then decreases as the inner product increases (Bachrach et al., RecSys 2014), so metric
    bounds apply.
    """

    highest_is_best = True

    def place_data(self, vectors: np.ndarray) -> np.ndarray:
        sq_norms = np.square(vectors, dtype=np.float64).sum(axis=1)
        return np.column_stack(
            [vectors, np.sqrt(np.maximum(self.longest**2 - sq_norms, 0))]
        )

    def place_queries(self, vectors: np.ndarray) -> np.ndarray:
        norms = np.sqrt(np.square(vectors, dtype=np.float64).sum(axis=1, keepdims=True))
        scaled = vectors * (self.longest / np.where(norms > 0, norms, 1))
        return np.column_stack([scaled, np.zeros(len(vectors))])

    def scores(self, query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        return (vectors * query).sum(axis=1)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances with one matrix product, which is fast but inexact."""
    sq_distances = left @ (-2 * right.T)
    sq_distances += np.square(right).sum(axis=1)
    sq_distances += np.square(left).sum(axis=1)[:, None]
    return sq_distances


def assign_to_pivots(
    points: np.ndarray, pivots: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each point's cell (the index of its nearest pivot) and its distance to that pivot."""
    cells = np.zeros(len(points), np.int32)
    for batch in iter_slices(len(points), _DISTANCE_BATCH_SIZE // len(pivots)):
        cells[batch] = squared_distances(points[batch], pivots).argmin(axis=1)
    return cells, np.linalg.norm(points - pivots[cells], axis=1)


def choose_pivots(sample: np.ndarray, n_pivots: int) -> np.ndarray:
    """Run a few k-means iterations on a shuffled sample. Pivots affect cost, never the result."""
    pivots = np.unique(sample[:n_pivots], axis=0)
    for _ in range(_LLOYD_STEPS):
        cells, _ = assign_to_pivots(sample, pivots)
        pivots = np.array(
            [sample[cells == cell].mean(axis=0) for cell in np.unique(cells)]
        )
    return pivots


def group_cells(
    pivots: np.ndarray, n_queries: np.ndarray, group_size: int
) -> list[np.ndarray]:
    """Pack neighbouring cells that contain queries into groups of about ``group_size`` queries."""
    groups, pending = [], np.flatnonzero(n_queries)
    while len(pending):
        seed = pending[n_queries[pending].argmax()]
        pending = pending[
            np.argsort(
                np.linalg.norm(pivots[pending] - pivots[seed], axis=1), kind="stable"
            )
        ]
        n_cells = max(
            1, np.searchsorted(np.cumsum(n_queries[pending]), group_size, side="right")
        )
        groups.append(pending[:n_cells])
        pending = pending[n_cells:]
    return groups


def pruning_lower_bounds(
    pivots: np.ndarray,
    cell: int,
    radius: float,
    nearest: tuple[np.ndarray, np.ndarray],
    k: int,
) -> np.ndarray:
    """Return, per cell, the minimum row-to-pivot distance of a candidate for queries in ``cell``.

    ``nearest`` holds the cell and distance of the k rows closest to each pivot. By the triangle
    inequality, every query within ``radius`` of its pivot has k rows within ``knn_bound``. A row
    too close to a distant pivot cannot be within that bound of any such query and can be pruned.
    """
    pivot_distances = np.linalg.norm(pivots - pivots[cell], axis=1)
    nearest_cells, nearest_distances = nearest
    upper_bounds = radius + pivot_distances[nearest_cells] + nearest_distances
    knn_bound = (
        np.partition(upper_bounds, k - 1)[k - 1] if len(upper_bounds) >= k else np.inf
    )
    return pivot_distances - radius - knn_bound
