"""Route each rater list to a task only once, even if several of the task's tiles need it."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import chain
from tempfile import TemporaryFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starcast.functions.arrays import flatten_list_column, iter_slices, stable_argsort

ROUTING_SCHEMA = "task array<int>, tiles array<array<int>>"


def routing_columns(rater_lists: pa.RecordBatch, tasks: int) -> dict[str, pa.Array]:
    """Build the ``ROUTING_SCHEMA`` columns, assigning each list's ``tiles`` to tasks round-robin."""
    tile_ids = flatten_list_column(rater_lists, "tiles")
    route_ids = (
        pc.list_parent_indices(rater_lists["tiles"]).to_numpy() * tasks
        + tile_ids % tasks
    )
    order = stable_argsort(route_ids)
    routes, starts = np.unique(route_ids[order], return_index=True)
    tiles = pa.ListArray.from_arrays(
        np.int32(np.append(starts, len(tile_ids))), np.int32(tile_ids[order])
    )
    offsets = np.int32(routes.searchsorted(np.arange(rater_lists.num_rows + 1) * tasks))
    columns = {"task": np.int32(routes % tasks), "tiles": tiles}
    return {
        name: pa.ListArray.from_arrays(offsets, array)
        for name, array in columns.items()
    }


def rows_by_tile(
    batches: Iterable[pa.RecordBatch], memory_budget: int, at_once: int
) -> Iterator[tuple[pa.Table, pa.Table]]:
    """Yield the requests and packed rater lists for each tile in a task's ``tiles`` column.

    Batches beyond the first ``memory_budget`` bytes spill to a temporary file, which is scanned
    once for every ``at_once`` tiles. A request is a row whose ``entries`` is null.
    """
    buffered, spill_sizes, seen_tiles = [], [], set()
    with TemporaryFile() as spill_file:
        for batch in batches:
            seen_tiles.update(np.unique(flatten_list_column(batch, "tiles")).tolist())
            schema, memory_budget = batch.schema, memory_budget - batch.nbytes
            if memory_budget >= 0:
                buffered.append(batch)
            else:
                spill_sizes.append(spill_file.write(batch.serialize()))

        tiles = sorted(seen_tiles)
        for chunk in iter_slices(len(tiles), at_once if spill_sizes else 1):
            spill_file.seek(0)
            spilled = (
                pa.ipc.read_record_batch(spill_file.read(size), schema)
                for size in spill_sizes
            )
            batches_by_tile = {tile: [] for tile in tiles[chunk]}
            for batch in chain(buffered, spilled):
                tile_ids = flatten_list_column(batch, "tiles")
                row_indices = pc.list_parent_indices(batch["tiles"]).to_numpy()
                payload = batch.drop_columns("tiles")
                for tile in batches_by_tile:
                    batches_by_tile[tile].append(
                        payload.take(row_indices[tile_ids == tile])
                    )
            for tile in tiles[chunk]:
                yield _split_requests_and_lists(
                    pa.Table.from_batches(batches_by_tile.pop(tile))
                )


def _split_requests_and_lists(table: pa.Table) -> tuple[pa.Table, pa.Table]:
    return table.filter(table["entries"].is_null()), table.filter(
        table["entries"].is_valid()
    )
