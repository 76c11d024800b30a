"""Test that packing rater lists and shuffling them once per task, in batches, preserves results."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark import SparkContext

from starcast import scratch
from starcast.columns import USERS
from starcast.models.baseline import BiasSettings
from starcast.models.knn import predict_knn
from starcast.models.training import Training
from starcast.operators.neighbours.delivery import routing_columns, rows_by_tile
from starcast.operators.neighbours.overlap import TileLimits
from starcast.operators.neighbours.rater_lists import ListFormat
from tests.comparison import assert_same_table
from tests.disk import labels, track_stored_tables
from tests.tables import PAIRS_SCHEMA, make_df, make_low_rank_ratings

RATER_ID_LISTS = [
    [],
    [-(2**63), -1, 0, 2**32 - 2, 2**33 - 3, 2**63 - 1],
    [7],
    [],
    [7, 8, 7 * 10**12],
    [],
]


@pytest.mark.parametrize("n_hubs", [0, 1, 3, 5])
@pytest.mark.parametrize("whole_stars", [True, False])
def test_packing_round_trips_ids_and_ratings(n_hubs, whole_stars):
    list_format = ListFormat(n_hubs, whole_stars)
    rng = np.random.default_rng(0)
    rating_values = [1, 2, 3, 4, 5] if whole_stars else [0.0, -1 / 3, 1e300]
    columns = {"entity": RATER_ID_LISTS}
    for name in list_format.ratings:
        choices = rating_values if name == "value" else [*rating_values, None]
        columns[name] = [
            rng.choice(choices, len(ids)).tolist() for ids in RATER_ID_LISTS
        ]
    packed = pa.table(list_format.pack(pa.record_batch(columns)))

    raters = list_format.unpack(packed)
    assert raters.sizes.tolist() == list(
        map(len, RATER_ID_LISTS)
    ) and raters.ids.tolist() == sum(RATER_ID_LISTS, [])
    for name, actual in zip(
        list_format.ratings, [raters.value, *raters.hub_ratings], strict=True
    ):
        np.testing.assert_array_equal(actual, np.array(sum(columns[name], []), float))
    assert (
        list_format.unpack(packed.take([4, 2])).ids.tolist()
        == RATER_ID_LISTS[4] + RATER_ID_LISTS[2]
    )
    assert not len(list_format.unpack(packed.slice(0, 0)).ids)


def test_routing_columns_group_tiles_by_task():
    routing = routing_columns(
        pa.record_batch({"tiles": [[700, 3, 4], [], [1]]}), tasks=2
    )
    assert routing["task"].to_pylist() == [[0, 1], [], [1]]
    assert routing["tiles"].to_pylist() == [[[700, 4], [3]], [], [[1]]]


@pytest.mark.parametrize("room", [0, 60, 10**6])
def test_rows_by_tile_is_unaffected_by_spilling_to_disk(room):
    entries = [b"a", None, b"b", None, None]
    tiles = [[0, 90], [90], [90], [0], [5]]
    input_table = pa.table({"link": range(5), "entries": entries, "tiles": tiles})
    tables_by_tile = rows_by_tile(input_table.to_batches(2), room, at_once=2)
    actual = [
        [table["link"].to_pylist() for table in tile_tables]
        for tile_tables in tables_by_tile
    ]
    assert actual == [[[3], [0]], [[4], []], [[1], [0, 2]]]
    assert not list(rows_by_tile([], room, at_once=2))


def assert_same_votes_in_waves(spark, monkeypatch, limits):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 2)
    training = Training(make_df(spark, make_low_rank_ratings(40, 14, density=0.4)))
    pairs_df = make_df(
        spark, [(user << 33, user % 15) for user in range(42)], PAIRS_SCHEMA
    )

    def predict():
        biases = BiasSettings(sweeps=1)
        return predict_knn(
            training, pairs_df, USERS, 3, biases=biases, explain=True, limits=limits
        )

    unbatched = predict().toArrow()
    stored_tables = track_stored_tables(monkeypatch)
    assert max(unbatched["n_neighbours"].to_pylist()) == 3
    monkeypatch.setattr(scratch, "SHUFFLE_BYTES_PER_CORE", 1)
    assert_same_table(predict(), unbatched)
    assert labels(stored_tables).count("wave") > 1


def test_lists_exceeding_disk_budget_are_shuffled_in_batches(spark, monkeypatch):
    assert_same_votes_in_waves(spark, monkeypatch, TileLimits(matches=200))
