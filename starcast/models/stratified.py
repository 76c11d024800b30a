"""Stratified stochastic gradient descent (SGD) on a grid of blocks (Gemulla et al., 2011).

Users and movies are each hashed into B blocks. The B cells of a *stratum* share no id, so they are
trained in parallel, and B strata make one pass. Within a cell, ratings that share no id form a
*wave*, one vectorised update. Strata and waves only fix the update order: the result is the same as
sequential SGD. B depends only on the data size, never on the cluster.

Cells and waves are computed once. Between strata each task sends its movie block to the adjacent
task as one packed array. A pass starts with the stratum on which the previous pass ended, so it
takes B - 1 stages, and several models can share those stages.

A *hot* id, one with very many ratings, would cause skew and stall all other ids. Its ratings are
split across replicas that are trained as separate ids, with their updates merged at every exchange.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager
from functools import partial, wraps
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit, pmod, xxhash64

from starcast.columns import MOVIES, PAIR_COLUMNS, SIDES, USERS, Side
from starcast.functions.arrays import to_list_array, values
from starcast.models.cells import Cell, BlockIds, Schedule, merge_replicas
from starcast.models.layout import Inbox, BlockLayout, Message, Step
from starcast.models.training import Predictor, Training, shared_while_used
from starcast.operators.keyed import lookup, union_all
from starcast.parallel import map_concurrently
from starcast.scratch import discard

# An id is hot above this many ratings in total, or a quarter of this per cell if that is larger.
RATINGS_PER_COPY = 1024

_FEWEST_BLOCKS, _PLANNED_BLOCKS = 2, 4
_SMALLEST_BLOCK_RATINGS = 40_000
_CELL_RATINGS = 400_000
_BLOCK_NUMBERS = 25_000_000
_EACH_COPY = "explode(sequence(0, n_copies - 1)) AS copy"


class Vectors(NamedTuple):
    """``(id, features)`` for each side. Per trial, ``features`` holds the vector, then any bias."""

    users: DataFrame
    movies: DataFrame


class TrainingPlan(NamedTuple):
    """A model's training schedule and the function that adds a ``prediction`` column to pairs."""

    schedule: Schedule
    predict: Callable[[Vectors, DataFrame], DataFrame]


class _GridShape(NamedTuple):
    """The settings that must match for schedules to share a grid."""

    blocks: int
    seed: int


class _Stage(NamedTuple):
    """One stage: its stratum, the passes to run on it, and the next stratum."""

    stratum: int
    passes: tuple[int, ...]
    then: int


def by_descent(plan: Callable[..., TrainingPlan]) -> Predictor:
    """Turn a plan function ``(training, ...)`` into a predictor ``(training, pairs, ...)``.

    The predictor exposes the function as ``plan``, so several models can be trained together.
    """

    @wraps(plan)
    def predict(
        training: Training, pairs: DataFrame, *args: object, **kwargs: object
    ) -> DataFrame:
        schedule, predict_fn = plan(training, *args, **kwargs)
        return predict_fn(*descend(training, [schedule]), pairs)

    predict.plan = plan
    return predict


def block_count(n_ratings: int, n_parameters: int) -> int:
    """Return a block count that gives parallelism and caps cell size and parameters per block."""
    for_parallelism = min(
        _PLANNED_BLOCKS, math.ceil(n_ratings / _SMALLEST_BLOCK_RATINGS)
    )
    for_cell_size = math.ceil(math.sqrt(n_ratings / _CELL_RATINGS))
    return max(
        _FEWEST_BLOCKS,
        for_parallelism,
        for_cell_size,
        math.ceil(n_parameters / _BLOCK_NUMBERS),
    )


def trial_capacity(training: Training, schedule: Schedule) -> tuple[int, int]:
    """Return the block count for one trial of a schedule and how many trials fit in those blocks."""
    n_parameters = _count_ids(training) * schedule.shape[1]
    blocks = block_count(training.size, n_parameters)
    return blocks, max(1, blocks * _BLOCK_NUMBERS // max(1, n_parameters))


def strata_of_pass(pass_index: int, blocks: int) -> list[int]:
    """Return the strata in the order in which the given pass processes them."""
    return [(position - pass_index) % blocks for position in range(blocks)]


def descend(training: Training, schedules: Sequence[Schedule]) -> list[Vectors]:
    """Fit and materialize each schedule's vectors. Schedules with the same grid share stages."""
    by_shape: dict[_GridShape, dict[int, Schedule]] = {}
    for model_index, schedule in enumerate(schedules):
        by_shape.setdefault(_shape_for(training, schedule), {})[model_index] = schedule

    fitted = {}
    for shape, running in by_shape.items():
        with _acquire_grid(training, shape) as grid:
            messages, n_completed = _initial_messages(grid, running), 0
            for model_index, schedule in sorted(
                running.items(), key=lambda item: len(item[1].steps)
            ):
                stages = _plan_stages(len(schedule.steps), grid.count)
                messages, n_completed = _run_stages(
                    grid, messages, stages[n_completed:], running
                ), len(stages)
                fitted[model_index] = _materialize_vectors(
                    grid, messages, model_index, schedule
                )[1]
                running = {
                    index: pending
                    for index, pending in running.items()
                    if index != model_index
                }
            discard(messages)
    return [fitted[model_index] for model_index in range(len(schedules))]


def iter_sgd_passes(training: Training, schedule: Schedule) -> Iterator[Vectors]:
    """Yield the materialized vectors after each pass. Each pass discards the previous result."""
    running = {0: schedule}
    with _acquire_grid(training, _shape_for(training, schedule)) as grid:
        messages, stale_tables = _initial_messages(grid, running), []
        for pass_index in range(len(schedule.steps)):
            strata = strata_of_pass(pass_index, grid.count)
            stages = [
                _Stage(current, (pass_index,), next_)
                for current, next_ in pairwise([*strata, strata[-1]])
            ]
            messages = _run_stages(grid, messages, stages, running)
            discard(*stale_tables)
            table, vectors = _materialize_vectors(grid, messages, 0, schedule)
            stale_tables = [table]
            yield vectors
        discard(messages)


def partition_ratings(
    training: Training, blocks: int, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Return the ratings with ``block``, ``stratum`` and ``turn``, and one row per id replica."""
    ratings = training.ratings.select(*PAIR_COLUMNS, "rating")
    id_dfs = []
    per_replica = _ratings_per_replica(blocks)
    for side_index, side in enumerate(SIDES):
        id_stats = training.of_side(side).selectExpr(
            "*", f"ceil(n_ratings / {per_replica}) n_copies"
        )
        id_columns = (
            f"{side_index} AS side",
            f"bigint({side.key}) AS id",
            f"{side.name}_mean AS mean",
        )
        id_dfs.append(id_stats.selectExpr(*id_columns, "n_copies", _EACH_COPY))
        replica = lit(0)
        if training.census(side).most_ratings > per_replica:
            hot_ids = id_stats.filter("n_copies > 1").select(side.key, "n_copies")
            ratings = lookup(
                ratings, hot_ids, side.key, n_keys=training.size // per_replica
            )
            replica = expr(
                f"int(pmod(xxhash64('copy', {side.other.key}), coalesce(n_copies, 1)))"
            )
        ratings = ratings.withColumn(f"{side.name}_copy", replica).drop("n_copies")
    row_block, column_block = (
        _replica_block(side.key, f"{side.name}_copy", blocks) for side in SIDES
    )
    partition_columns = {
        "stratum": pmod(column_block - row_block, lit(blocks)),
        "block": row_block,
    }
    ratings = ratings.withColumns(
        {**partition_columns, "turn": xxhash64(*PAIR_COLUMNS, lit(seed))}
    )
    return ratings, union_all(id_dfs).withColumn(
        "block", _replica_block("id", "copy", blocks)
    )


def _ratings_per_replica(blocks: int) -> int:
    return max(RATINGS_PER_COPY, RATINGS_PER_COPY * blocks // 4)


def _replica_block(key: str, copy: str, blocks: int) -> Column:
    """Assign the replicas of an id to consecutive blocks, so that each can locate the others."""
    return expr(f"int((pmod(xxhash64(bigint({key})), {blocks}) + {copy}) % {blocks})")


def _count_ids(training: Training) -> int:
    return sum(
        stats.n_ids
        for stats in map_concurrently(training.spark, training.census, SIDES)
    )


def _shape_for(training: Training, schedule: Schedule) -> _GridShape:
    blocks = block_count(
        training.size, _count_ids(training) * math.prod(schedule.shape)
    )
    return _GridShape(blocks, schedule.seed)


def _acquire_grid(
    training: Training, shape: _GridShape
) -> AbstractContextManager[BlockLayout]:
    """Acquire a shared grid. It copies the fold's ratings, so it is freed once no fit uses it."""
    return shared_while_used(
        training, _build_grid, *shape, free=lambda grid: discard(grid.table)
    )


def _build_grid(training: Training, blocks: int, seed: int) -> BlockLayout:
    """Build a layout with one page per stratum and a last page for the block's users and movies."""

    def pack_page(
        block: int, page: int, ratings: pa.Table, ids: pa.Table
    ) -> Cell | list[BlockIds]:
        if page < blocks:
            return Cell.of(ratings)
        ids_by_side = (
            ids.filter(values(ids, "side") == side_index)
            for side_index in range(len(SIDES))
        )
        return [BlockIds.of(rows, block, blocks) for rows in ids_by_side]

    ratings, ids = partition_ratings(training, blocks, seed)
    paged_dfs = ratings.withColumnRenamed("stratum", "page"), ids.withColumn(
        "page", lit(blocks)
    )
    return BlockLayout(
        blocks, blocks + 1, pack_page, *paged_dfs, n_sent=_count_ids(training)
    )


def _plan_stages(n_passes: int, blocks: int) -> list[_Stage]:
    """Plan the stages so that the last stratum of a pass also starts the next pass, if any."""
    if blocks == 1:
        return [_Stage(0, (pass_index,), 0) for pass_index in range(n_passes)]
    stages = []
    for stage_index in range(n_passes * (blocks - 1) + 1):
        pass_index, position = divmod(stage_index, blocks - 1)
        passes = (
            (pass_index - 1, pass_index)
            if pass_index and not position
            else (pass_index,)
        )
        stages.append(_Stage(stage_index % blocks, passes, (stage_index + 1) % blocks))
    return stages


def _initial_messages(grid: BlockLayout, running: Mapping[int, Schedule]) -> DataFrame:
    def emit_messages(ids_by_side: list[BlockIds]) -> Iterator[Message]:
        for side, block_ids in zip(SIDES, ids_by_side):
            yield block_ids.block, side, block_ids._replace(means=None)
            for model_index, schedule in running.items():
                yield block_ids.block, (side, model_index), schedule.first_numbers(
                    side, block_ids
                )

    return grid.post(grid.count, emit_messages)


def _run_stages(
    grid: BlockLayout,
    messages: DataFrame,
    stages: Sequence[_Stage],
    running: Mapping[int, Schedule],
) -> DataFrame:
    steps = [
        Step(stage.stratum, partial(_run_stage, visit=stage, running=running))
        for stage in stages
    ]
    width = sum(math.prod(schedule.shape) for schedule in running.values())
    return grid.relay(messages, steps, row_bytes=16 + 4 * width)


def _run_stage(
    cell: Cell, inbox: Inbox, visit: _Stage, running: Mapping[int, Schedule]
) -> Iterator[Message]:
    ids_by_side = [_single_message(inbox, side) for side in SIDES]

    def get_destination(side: Side, block: int) -> int:
        return (block - visit.then * (side == MOVIES)) % ids_by_side[0].n_blocks

    for side, block_ids in zip(SIDES, ids_by_side):
        yield get_destination(side, block_ids.block), side, block_ids
    for model_index, schedule in running.items():
        parameters_by_side = [
            _receive_parameters(inbox, side, model_index) for side in SIDES
        ]
        traces = cell.learn(ids_by_side, parameters_by_side, schedule, visit.passes)
        for side, block_ids, parameters, trace in zip(
            SIDES, ids_by_side, parameters_by_side, traces
        ):
            yield get_destination(side, block_ids.block), (
                side,
                model_index,
            ), parameters
            for block, sums in block_ids.address(trace):
                yield get_destination(side, block), (side, model_index, "hot"), sums


def _single_message(inbox: Inbox, topic: object) -> object:
    (payload,) = inbox[topic].values()
    return payload


def _receive_parameters(inbox: Inbox, side: Side, model_index: int) -> np.ndarray:
    """Return a block's incoming parameters, merged with the updates from all hot id replicas."""
    updates = inbox[side, model_index, "hot"].values()
    return merge_replicas(
        _single_message(inbox, side),
        _single_message(inbox, (side, model_index)),
        updates,
    )


def _materialize_vectors(
    grid: BlockLayout, messages: DataFrame, model_index: int, schedule: Schedule
) -> tuple[DataFrame, Vectors]:
    """Materialize one model's parameters and return the table and its user and movie vectors."""

    def read_vectors(_: object, inbox: Inbox) -> pa.Table:
        side_tables = []
        for side in SIDES:
            block_ids = _single_message(inbox, side)
            is_primary = block_ids.copies == 0
            features = to_list_array(
                schedule.features(
                    side, _receive_parameters(inbox, side, model_index)[is_primary]
                )
            )
            ids = block_ids.ids[is_primary]
            is_user = np.full(len(features), side == USERS)
            side_tables.append(
                pa.table({"is_user": is_user, "id": ids, "features": features})
            )
        return pa.concat_tables(side_tables)

    table = grid.unpack(
        messages,
        grid.count,
        read_vectors,
        "is_user boolean, id bigint, features array<float>",
    )
    users = table.filter("is_user").selectExpr("id AS user_id", "features")
    movies = table.filter("NOT is_user").selectExpr("id AS movie_id", "features")
    return table, Vectors(users, movies)
