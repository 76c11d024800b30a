"""Task-level logic for stratified SGD: train on one cell and merge the replicas of hot IDs."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starcast.columns import PAIR_COLUMNS, SIDES, USERS, Side
from starcast.functions.arrays import iter_slices, spans, stable_argsort, values
from starcast.models.layout import indices_by_block

_ELEMENTS_PER_BATCH = 1 << 20
# Large waves of independent updates are processed in chunks that fit in the CPU cache.
_ELEMENTS_IN_CACHE = 1 << 15


@dataclass(frozen=True)
class Schedule:
    """SGD configuration, where ``steps[p][t]`` is the learning rate for pass p of trial t.

    Biases are fitted only if ``intercept`` is set. ``start`` initializes one side's vectors from
    its IDs and their mean ratings.
    """

    size: int
    steps: Sequence[Sequence[float]]
    start: Callable[[Side, np.ndarray, np.ndarray], np.ndarray]
    intercept: float | None = None
    penalty: float = 0.0
    seed: int = 0

    @property
    def shape(self) -> tuple[int, int]:
        """The parameter shape per ID: (number of trials, vector length).

        With biases, user vectors end in (bias, 1) and movie vectors in (1, bias).
        """
        return len(self.steps[0]), self.size + 2 * (self.intercept is not None)

    def first_numbers(self, side: Side, block_ids: BlockIds) -> np.ndarray:
        params = np.zeros((len(block_ids.ids), *self.shape), np.float32)
        for batch in iter_slices(len(params), _ELEMENTS_PER_BATCH // self.shape[1]):
            vectors = self.start(side, block_ids.ids[batch], block_ids.means[batch])
            params[batch, :, : self.size] = vectors[:, None]
        params[..., ~self.learned(side)] = 1
        return params

    def learned(self, side: Side) -> np.ndarray:
        """Return a mask of trainable entries: all but the 1 multiplying the other side's bias."""
        return np.arange(self.shape[1]) != self.size + (side == USERS)

    def features(self, side: Side, params: np.ndarray) -> np.ndarray:
        return params[..., self.learned(side)]


class HotIdUpdates(NamedTuple):
    """Accumulated updates per hot ID: sums of the parameter delta, the load and exp(-load) - 1.

    The *load* of a sequence of steps is their total learning rate times the curvature of the loss.
    """

    ids: np.ndarray
    sums: np.ndarray


class BlockIds(NamedTuple):
    """The sorted IDs of one side of a block, with one entry per replica stored in that block."""

    block: int
    n_blocks: int
    ids: np.ndarray
    copies: np.ndarray
    n_copies: np.ndarray
    means: np.ndarray | None

    @classmethod
    def of(cls, rows: pa.Table, block: int, n_blocks: int) -> BlockIds:
        rows = rows.sort_by([("id", "ascending"), ("copy", "ascending")])
        replica_columns = (
            np.int32(values(rows, name)) for name in ("copy", "n_copies")
        )
        return cls(
            block, n_blocks, values(rows, "id"), *replica_columns, values(rows, "mean")
        )

    def address(self, updates: HotIdUpdates) -> Iterator[tuple[int, HotIdUpdates]]:
        """Yield each destination block with the updates for the IDs that have a replica there."""
        id_indices = self.ids.searchsorted(updates.ids)
        n_replica_blocks = self.n_copies[id_indices].clip(max=self.n_blocks)
        update_rows, blocks = spans(
            self.block - self.copies[id_indices], n_replica_blocks
        )
        for target_block, indices in indices_by_block(blocks % self.n_blocks).items():
            yield target_block, HotIdUpdates(
                updates.ids[update_rows[indices]], updates.sums[update_rows[indices]]
            )


class _CellSide(NamedTuple):
    """One side of a cell: the distinct (ID, replica) pairs and each rating's index into them."""

    ids: np.ndarray
    copies: np.ndarray
    of_rating: np.ndarray

    @classmethod
    def of(cls, ratings: pa.Table, side: Side) -> _CellSide:
        ids = values(ratings, side.key)
        replicas = values(ratings, f"{side.name}_copy")
        order = np.lexsort((replicas, ids))
        is_first = np.zeros(len(order), bool)
        is_first[:1] = True
        for sorted_column in (column[order] for column in (ids, replicas)):
            is_first[1:] |= sorted_column[1:] != sorted_column[:-1]
        codes = np.empty(len(order), np.int32)
        first_indices = order[is_first]
        codes[order] = np.cumsum(is_first, dtype=np.int32) - 1
        return cls(ids[first_indices], np.int32(replicas[first_indices]), codes)


class Cell(NamedTuple):
    """A cell's ratings, grouped into *waves*: batches in which no user or movie replica repeats.

    ``bounds`` holds the offsets of the wave boundaries.
    """

    ends: list[_CellSide]
    stars: np.ndarray
    bounds: list[int]

    @classmethod
    def of(cls, ratings: pa.Table) -> Cell:
        """Group ratings into waves so that training matches sequential SGD in ``turn`` order."""
        sort_keys = [(name, "ascending") for name in ("turn", *PAIR_COLUMNS)]
        turn_order = pc.sort_indices(ratings, sort_keys).to_numpy()
        cell_sides = [_CellSide.of(ratings, side) for side in SIDES]
        cell_sides = [
            cell_side._replace(of_rating=cell_side.of_rating[turn_order])
            for cell_side in cell_sides
        ]
        waves = _assign_waves(*cell_sides)
        wave_order = stable_argsort(waves)
        bounds = [0, *np.cumsum(np.bincount(waves)).tolist()]
        cell_sides = [
            cell_side._replace(of_rating=cell_side.of_rating[wave_order])
            for cell_side in cell_sides
        ]
        return cls(
            cell_sides,
            np.float32(values(ratings, "rating"))[turn_order[wave_order]],
            bounds,
        )

    def learn(
        self,
        ids_by_side: list[BlockIds],
        params: list[np.ndarray],
        schedule: Schedule,
        passes: Iterable[int],
    ) -> list[HotIdUpdates]:
        """Train both sides' ``params`` in place. Updates to hot IDs are returned, not applied."""
        param_rows = [
            block_ids.ids.searchsorted(cell_side.ids)
            + cell_side.copies // block_ids.n_blocks
            for block_ids, cell_side in zip(ids_by_side, self.ends)
        ]
        learning_rates = np.float32(schedule.steps)[
            [p for p in passes if p < len(schedule.steps)], :, None
        ]
        rows_per_rating = [
            rows[cell_side.of_rating] for rows, cell_side in zip(param_rows, self.ends)
        ]
        hot_masks = [
            block_ids.n_copies[rows] > 1
            for block_ids, rows in zip(ids_by_side, param_rows)
        ]
        hot_rows = [rows[is_hot] for rows, is_hot in zip(param_rows, hot_masks)]
        hot_snapshots = [
            side_params[rows] for side_params, rows in zip(params, hot_rows)
        ]
        updates = []
        # A learning rate that is too high produces NaN, which the caller reports as divergence.
        with np.errstate(over="ignore", invalid="ignore"):
            for learning_rate in learning_rates:
                self._make_pass(params, rows_per_rating, learning_rate, schedule)
            for side, is_hot in enumerate(hot_masks):
                delta = params[side][hot_rows[side]] - hot_snapshots[side]
                curvature = self._curvature(
                    side, is_hot, params[1 - side], rows_per_rating[1 - side], schedule
                )
                load = learning_rates.sum(axis=0) * curvature
                ids, first_indices = np.unique(
                    self.ends[side].ids[is_hot], return_index=True
                )
                terms = np.stack([delta, load, np.expm1(-load)], axis=1)
                updates.append(HotIdUpdates(ids, np.add.reduceat(terms, first_indices)))
        for side_params, rows, snapshot in zip(params, hot_rows, hot_snapshots):
            side_params[rows] = snapshot
        return updates

    def _make_pass(
        self,
        params: list[np.ndarray],
        rows_per_rating: list[np.ndarray],
        learning_rate: np.ndarray,
        schedule: Schedule,
    ) -> None:
        """Run one SGD pass, updating each vector by learning rate * error * the other vector."""
        (user_params, movie_params), (user_rows, movie_rows) = params, rows_per_rating
        decay = 1 - learning_rate * schedule.penalty
        targets = (self.stars - np.float32(schedule.intercept or 0))[:, None]
        batch_size = max(1, _ELEMENTS_IN_CACHE // math.prod(schedule.shape))
        starts = [s for wave in pairwise(self.bounds) for s in range(*wave, batch_size)]
        for start, stop in pairwise([*starts, len(targets)]):
            user_batch = user_rows[start:stop]
            movie_batch = movie_rows[start:stop]
            user_vectors = user_params.take(user_batch, axis=0)
            movie_vectors = movie_params.take(movie_batch, axis=0)
            scaled_errors = (
                targets[start:stop] - np.vecdot(user_vectors, movie_vectors)
            )[:, :, None] * learning_rate
            for vectors, delta in (user_vectors, scaled_errors * movie_vectors), (
                movie_vectors,
                scaled_errors * user_vectors,
            ):
                vectors *= decay
                vectors += delta
            if schedule.intercept is not None:
                user_vectors[..., -1] = movie_vectors[..., -2] = 1
            user_params[user_batch], movie_params[movie_batch] = (
                user_vectors,
                movie_vectors,
            )

    def _curvature(
        self,
        side: int,
        is_hot: np.ndarray,
        partner_params: np.ndarray,
        partner_rows: np.ndarray,
        schedule: Schedule,
    ) -> np.ndarray:
        """Return the curvature of this cell's regularized loss per hot replica and vector entry."""
        codes = self.ends[side].of_rating
        hot_rating_indices = np.flatnonzero(is_hot[codes])
        replica_indices = np.cumsum(is_hot)[codes[hot_rating_indices]] - 1
        vectors = partner_params[partner_rows[hot_rating_indices], :, : schedule.size]
        counts = np.bincount(replica_indices, minlength=is_hot.sum())[:, None, None]
        curvature = counts * np.ones(schedule.shape)
        for trial, squared_norms in enumerate(np.vecdot(vectors, vectors).T):
            curvature[:, trial, : schedule.size] = np.bincount(
                replica_indices, squared_norms, len(counts)
            )[:, None]
        return curvature + counts * schedule.penalty


def merge_replicas(
    block_ids: BlockIds, params: np.ndarray, updates: Iterable[HotIdUpdates]
) -> np.ndarray:
    """Apply the summed deltas of all replicas to each, damped to approximate sequential training.

    A load of ``a`` removes the fraction ``1 - exp(-a)`` of the error, so deltas with a small load
    are summed, while those of converged replicas are averaged.
    """
    hot_rows = np.flatnonzero(block_ids.n_copies > 1)
    hot_ids, id_indices = np.unique(block_ids.ids[hot_rows], return_inverse=True)
    sums = np.zeros((len(hot_ids), 3, *params.shape[1:]))
    with np.errstate(over="ignore", invalid="ignore"):
        for update in updates:
            sums[hot_ids.searchsorted(update.ids)] += update.sums
        delta, load, expm1_sum = sums.swapaxes(0, 1)
        damping = np.divide(
            np.expm1(-load), expm1_sum, out=np.ones_like(load), where=expm1_sum != 0
        )
        params[hot_rows] += (delta * damping)[id_indices]
    return params


def _assign_waves(users: _CellSide, movies: _CellSide) -> np.ndarray:
    """Assign each rating to the first wave after all earlier ratings of its user and its movie."""
    # Use memoryviews of arrays, because lists would hold a Python object per element.
    sizes = len(users.ids), len(movies.ids), len(users.of_rating)
    next_user_wave, next_movie_wave, waves = (
        np.zeros(size, np.int32).data for size in sizes
    )
    for rating_index, (user, movie) in enumerate(
        zip(users.of_rating.data, movies.of_rating.data)
    ):
        waves[rating_index] = wave = max(next_user_wave[user], next_movie_wave[movie])
        next_user_wave[user] = next_movie_wave[movie] = wave + 1
    return np.asarray(waves)
