"""Batched ridge regression that solves for each id's vector with the opposite side held fixed.

A solution depends on the ratings only through its normal equations, which can be built from
partial sums.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np

from starcast.functions.arrays import iter_slices, stable_argsort

_ELEMENTS_PER_BATCH = 1 << 17
_MAX_PIVOTS = 1000
_GRADIENT_TOLERANCE = 1e-10
# Above this many unknowns, LAPACK's per-call overhead is small relative to the solve.
_MAX_ELIMINATION_SIZE = 12

# The solutions with non-free variables fixed at 0, and the negative gradient for those variables.
_PivotResult = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class LeastSquares:
    """Minimise the sum of squared errors plus an L2 penalty, once for each of ``penalties``.

    ``per_rating`` multiplies the penalty by the id's number of ratings.
    """

    size: int
    penalties: tuple[float, ...]
    per_rating: bool = False
    nonnegative: bool = False

    def __post_init__(self) -> None:
        if self.size < 1:
            raise ValueError("a vector needs at least one entry")
        if min(self.penalties) <= 0:
            raise ValueError(
                "a penalty must be above 0, or ids with few ratings have no solution"
            )

    def by_count(
        self,
        ids: np.ndarray,
        other_idx: np.ndarray,
        stars: np.ndarray,
        features: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches of ids with the same rating count, along with the two arguments of ``fit``.

        Ratings must be sorted by id. ``other_idx`` holds each rating's row index in ``features``.
        """
        return self.by_run(
            *np.unique(ids, return_counts=True), other_idx, stars, features
        )

    def by_run(
        self,
        unique_ids: np.ndarray,
        counts: np.ndarray,
        other_idx: np.ndarray,
        stars: np.ndarray,
        features: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield batches as in ``by_count``, given ``unique_ids`` and their rating ``counts``."""
        starts = np.cumsum(counts) - counts
        order = stable_argsort(counts)
        unique_counts, group_starts = np.unique(counts[order], return_index=True)
        for count, group in zip(
            unique_counts.tolist(), np.split(order, group_starts[1:])
        ):
            elements_per_id = len(self.penalties) * self.size * max(count, self.size)
            for batch in iter_slices(
                len(group), _ELEMENTS_PER_BATCH // elements_per_id
            ):
                rows = starts[group[batch], None] + np.arange(count)
                others = features.take(other_idx[rows], axis=0).transpose(0, 2, 3, 1)
                yield unique_ids[group[batch]], others, stars[rows].astype(float)[
                    :, None, :, None
                ]

    def fit_each(self, batches: Iterable[tuple[np.ndarray, ...]]) -> Iterator[tuple]:
        """Fit the batches from ``by_count``, yielding ids, vectors and rating counts.

        Few ids share the same high rating count, so those batches are buffered and solved together.
        """
        pending, n_elements = [], 0
        for ids, others, stars in batches:
            counts = np.full(len(ids), others.shape[-1])
            if others.shape[-1] < self.size:
                yield ids, self.fit(others, stars), counts
                continue
            pending.append((ids, normal_equations(others, stars), counts))
            n_elements += len(ids) * len(self.penalties) * self.size**2
            if n_elements >= _ELEMENTS_PER_BATCH:
                yield self._solve_pooled(pending)
                pending, n_elements = [], 0
        if pending:
            yield self._solve_pooled(pending)

    def fit(self, others: np.ndarray, stars: np.ndarray) -> np.ndarray:
        """Fit vectors ``[id, penalty, k]`` from ``[id, penalty, k, n]`` and n ratings per id."""
        n_ratings = others.shape[-1]
        if n_ratings >= self.size:
            return self.solve(normal_equations(others, stars), n_ratings)
        # Dual form: the solution is a linear combination of the n fixed vectors, an n x n system.
        if self.nonnegative:
            operands = self._side_by_side(
                len(others), others, stars, self._penalty(n_ratings)
            )
            target = np.einsum("knp,np->kp", operands[0], operands[1][:, 0])
            return self._by_id(_solve_nonnegative(_solve_free_dual, target, *operands))
        kernel = others.mT @ others + self._penalty(n_ratings) * np.eye(n_ratings)
        return (others @ self._solve(kernel, stars)[..., None])[..., 0]

    def solve(self, equations: np.ndarray, n_ratings: int | np.ndarray) -> np.ndarray:
        """Solve for ``[id, penalty, k]`` given ``[X'X | X'y]`` as ``[id, penalty, k, k + 1]``."""
        gram = equations[..., :-1] + self._penalty(n_ratings) * np.eye(self.size)
        if not self.nonnegative:
            return self._solve(gram, equations[..., -1:])
        gram, target = self._side_by_side(len(gram), gram, equations[..., -1:])
        return self._by_id(_solve_nonnegative(_solve_free_primal, target[:, 0], gram))

    def _solve_pooled(self, batches: list[tuple]) -> tuple:
        ids, equations, counts = map(np.concatenate, zip(*batches))
        return ids, self.solve(equations, counts), counts

    def _solve(self, gram: np.ndarray, target: np.ndarray) -> np.ndarray:
        if gram.shape[-1] > _MAX_ELIMINATION_SIZE:
            return np.linalg.solve(gram, target)[..., 0]
        gram, target = self._side_by_side(len(gram), gram, target)
        return self._by_id(_solve_by_elimination(gram, target[:, 0]))

    def _side_by_side(self, n_ids: int, *matrices: np.ndarray) -> list[np.ndarray]:
        """Return copies shaped ``[row, column, problem]``, with one problem per id and penalty."""
        batch_shape = n_ids, len(self.penalties)
        expanded = (
            np.broadcast_to(matrix, batch_shape + matrix.shape[-2:])
            for matrix in matrices
        )
        transposed = (
            matrix.transpose(2, 3, 0, 1).astype(float, order="C") for matrix in expanded
        )
        return [matrix.reshape(*matrix.shape[:2], -1) for matrix in transposed]

    def _by_id(self, vectors: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(vectors.T).reshape(
            -1, len(self.penalties), len(vectors)
        )

    def _penalty(self, n_ratings: int | np.ndarray) -> np.ndarray:
        scale = np.reshape(n_ratings if self.per_rating else 1, (-1, 1, 1, 1))
        return np.array(self.penalties, float)[:, None, None] * scale


def normal_equations(others: np.ndarray, stars: np.ndarray) -> np.ndarray:
    """Return the augmented matrix ``[X'X | X'y]`` for each id in a batch."""
    return np.concatenate([others @ others.mT, others @ stars], axis=-1)


def _solve_by_elimination(gram: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Solve positive definite systems stacked along the last axis, overwriting both inputs."""
    for i in range(len(gram)):
        pivot, trailing = gram[i, i], slice(i + 1, None)
        if not pivot.all():
            raise np.linalg.LinAlgError("Singular matrix")
        gram[i, trailing] /= pivot
        target[i] /= pivot
        gram[trailing, trailing] -= gram[trailing, i, None] * gram[i, trailing]
        target[trailing] -= gram[trailing, i] * target[i]
    for i in reversed(range(1, len(gram))):
        target[:i] -= gram[:i, i] * target[i]
    return target


def _solve_free_primal(
    free: np.ndarray, target: np.ndarray, gram: np.ndarray
) -> _PivotResult:
    masked_gram = gram * (free[:, None] & free)
    diagonal = np.arange(len(gram))
    masked_gram[diagonal, diagonal] += ~free
    vectors = _solve_by_elimination(masked_gram, target * free)
    return vectors, target - np.einsum("klp,lp->kp", gram, vectors)


def _solve_free_dual(
    free: np.ndarray,
    _target: np.ndarray,
    others: np.ndarray,
    stars: np.ndarray,
    ridge: np.ndarray,
) -> _PivotResult:
    kernel = np.einsum("knp,kmp->nmp", others * free[:, None], others)
    diagonal = np.arange(len(kernel))
    kernel[diagonal, diagonal] += ridge[0]
    unmasked = np.einsum(
        "knp,np->kp", others, _solve_by_elimination(kernel, stars[:, 0].copy())
    )
    return unmasked * free, ridge[0] * unmasked


def _solve_nonnegative(
    solve_free: Callable[..., _PivotResult], target: np.ndarray, *operands: np.ndarray
) -> np.ndarray:
    """Solve non-negative least squares exactly by principal pivoting.

    Variables move between the free and zero sets until none is infeasible. Block pivoting is fast
    but can cycle; pivoting only the first infeasible variable always terminates (Murty, 1974).
    """
    size, unconverged = len(target), np.arange(target.shape[-1])
    solution, free = np.zeros(target.shape), np.ones(target.shape, dtype=bool)
    for iteration in range(_MAX_PIVOTS):
        vectors, neg_grad = solve_free(free, target, *operands)
        solution[:, unconverged] = vectors
        infeasible = (vectors < 0) | ~free & (
            neg_grad > _GRADIENT_TOLERANCE * (1 + np.abs(target))
        )
        if not len(remaining := np.flatnonzero(infeasible.any(axis=0))):
            return np.maximum(solution, 0)
        free ^= (
            infeasible
            if iteration < size
            else infeasible & (infeasible.cumsum(axis=0) == 1)
        )
        target, free, unconverged, *operands = (
            array.take(remaining, axis=-1)
            for array in (target, free, unconverged, *operands)
        )
    raise np.linalg.LinAlgError(
        f"non-negative vectors still move after {_MAX_PIVOTS} steps"
    )
