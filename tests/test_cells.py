"""Test that cells are built with bounded memory and update their parameters in place."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa

from starcast.columns import SIDES
from starcast.models.cells import Cell, BlockIds, Schedule


def test_training_on_large_wave_does_not_copy_parameters():
    ids = np.arange(20_000)
    zeros = np.zeros(len(ids), np.int32)
    keys = {"user_id": ids, "movie_id": ids, "user_copy": zeros, "movie_copy": zeros}
    cell = Cell.of(pa.table({**keys, "turn": ids, "rating": zeros + 5}))
    schedule = Schedule(
        100,
        [[0.01]],
        lambda _, entity_ids, __: np.full((len(entity_ids), 100), 0.1),
        3.0,
    )
    blocks = [BlockIds(0, 1, ids, zeros, zeros + 1, zeros)] * 2
    params = [
        schedule.first_numbers(side, block_ids)
        for side, block_ids in zip(SIDES, blocks)
    ]
    tracemalloc.start()
    try:
        cell.learn(blocks, params, schedule, [0])
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()

    assert peak < params[0].nbytes / 2
    for side, side_params in zip(SIDES, params):
        assert np.allclose(schedule.features(side, side_params), [0.101] * 100 + [0.01])
        assert (side_params[..., ~schedule.learned(side)] == 1).all()


def test_cell_construction_peak_memory_is_close_to_input_size():
    rng, size = np.random.default_rng(0), 100_000
    keys = {name: rng.integers(0, 20_000, size) for name in ("user_id", "movie_id")}
    replicas = dict.fromkeys(("user_copy", "movie_copy"), np.zeros(size, np.int32))
    rows = pa.table(
        {**keys, **replicas, "turn": rng.permutation(size), "rating": np.ones(size)}
    )
    Cell.of(rows.slice(0, 10))
    tracemalloc.start()
    try:
        cell = Cell.of(rows)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()

    assert peak < 1.25 * rows.nbytes
    for side_index in cell.ends:
        assert all(
            len(set(wave)) == len(wave)
            for wave in np.split(side_index.of_rating, cell.bounds)
        )
