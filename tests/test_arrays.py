"""Test the executor-side array helpers against naive reference implementations."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from starcast.functions.arrays import (
    GroupIndex,
    argsort_by_similarity,
    lookup_indices,
    run_starts,
    stable_argsort,
)
from starcast.models.cells import BlockIds, HotIdUpdates, merge_replicas
from starcast.models.layout import indices_by_block

SMALL_KEYS = st.lists(st.integers(0, 5), min_size=1, max_size=40)
POSITIONS = st.sampled_from([0, 1, 2, 2**30])


@given(st.lists(st.sampled_from([0, 1, 7, 2**62]), max_size=40))
def test_stable_argsort(keys):
    expected = sorted(range(len(keys)), key=keys.__getitem__)
    assert stable_argsort(np.array(keys, dtype=np.int64)).tolist() == expected


@given(
    st.sets(
        st.tuples(POSITIONS, st.sampled_from([-1, 0, 1e-9, 1]), POSITIONS), min_size=1
    )
)
def test_argsort_by_similarity_handles_keys_too_large_to_pack(distinct_rows):
    rows = list(distinct_rows)
    order = argsort_by_similarity(*map(np.array, zip(*rows)))
    assert [rows[i] for i in order] == sorted(
        rows, key=lambda row: (row[0], -row[1], row[2])
    )


@given(SMALL_KEYS)
def test_run_starts(keys):
    sorted_keys = sorted(keys)
    assert run_starts(np.array(sorted_keys)).tolist() == [
        sorted_keys.index(key) for key in sorted_keys
    ]


@given(SMALL_KEYS, SMALL_KEYS)
def test_group_index_members(keys, queries):
    actual = GroupIndex(np.array(keys), 6).members(np.array(queries))
    expected = [
        (i, j)
        for i, query in enumerate(queries)
        for j, key in enumerate(keys)
        if key == query
    ]
    assert list(zip(*actual)) == expected


@given(SMALL_KEYS)
def test_indices_by_block(keys):
    actual = {
        block: indices.tolist()
        for block, indices in indices_by_block(np.array(keys)).items()
    }
    assert actual == {
        block: [i for i, key in enumerate(keys) if key == block] for block in keys
    }


@given(st.lists(st.integers(0, 5), unique=True), SMALL_KEYS)
def test_lookup_indices(keys, queries):
    expected = [keys.index(key) if key in keys else -1 for key in queries]
    assert lookup_indices(np.array(keys), np.array(queries)).tolist() == expected


@pytest.mark.parametrize(("load", "share"), [(0.0, 1), (1e-9, 1), (50.0, 1 / 4)])
def test_merge_replicas_sums_small_updates_and_averages_converged_ones(load, share):
    block_ids = BlockIds(
        0, 4, np.array([3, 7]), np.array([0, 0]), np.array([1, 4]), None
    )
    replica_updates = HotIdUpdates(
        np.array([7]), np.array([1, load, np.expm1(-load)]).reshape(1, 3, 1, 1)
    )
    merged = merge_replicas(block_ids, np.zeros((2, 1, 1)), [replica_updates] * 4)
    assert merged.ravel() == pytest.approx([0, 4 * share])
