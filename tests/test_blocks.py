"""Test the serialized size of least-squares blocks and the peak memory of their tasks."""

from __future__ import annotations

import pickle
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from starcast.models import alternation, layout
from starcast.models.least_squares import LeastSquares

N_RATINGS, N_BLOCKS = 200_000, 8


def make_block_rows(n_partners, stars=(1.0, 2.0, 5.0)):
    indices = np.random.default_rng(0).permutation(N_RATINGS)
    partner = indices % n_partners
    all_false = np.zeros(N_RATINGS, bool)
    columns = {
        "id": indices // 100,
        "partner": partner,
        "rating": np.take(stars, indices % 3),
    }
    partner_blocks = np.int32(partner % N_BLOCKS)
    return pa.table(
        {
            **columns,
            "is_hot": all_false,
            "partner_is_hot": all_false,
            "partner_home": partner_blocks,
        }
    )


def packed(rows):
    return alternation._build_page(
        0, 0, rows, pa.table({"id": np.empty(0, np.int64)}), N_BLOCKS
    )


def measure_peak_memory(func):
    """Run ``func`` and return peak NumPy memory plus total Arrow allocations, in bytes."""
    arrow_bytes_before = pa.default_memory_pool().total_bytes_allocated()
    tracemalloc.start()
    try:
        func()
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    return peak + pa.default_memory_pool().total_bytes_allocated() - arrow_bytes_before


def test_integer_ratings_serialize_compactly():
    assert len(pickle.dumps(packed(make_block_rows(1000)))) < 7 * N_RATINGS


@pytest.mark.parametrize(
    "stars", [(1.0, 2.0, 5.0), (1.0, 2.0, 1 / 3), (1.0, 2.0, 257.0)]
)
def test_packing_ratings_is_lossless(stars):
    rows = make_block_rows(1000, stars)
    ratings = packed(rows).ratings
    actual = pa.table(
        {
            "id": ratings.ids,
            "partner": ratings.partners[ratings.partner],
            "rating": ratings.stars,
        }
    )
    expected = rows.sort_by([("id", "ascending"), ("partner", "ascending")])
    assert actual.to_pydict() == expected.select(actual.column_names).to_pydict()


def test_packing_peak_memory_is_below_three_times_input_size():
    rows = make_block_rows(1000)
    packed(rows.slice(0, 10))
    assert measure_peak_memory(lambda: packed(rows)) < 3 * rows.nbytes


def test_packing_peak_memory_is_close_to_input_size():
    rows = make_block_rows(1000)
    packed(rows.slice(0, 10))
    assert measure_peak_memory(lambda: packed(rows)) < 1.25 * rows.nbytes


def test_solve_holds_single_copy_of_received_vectors():
    page = packed(make_block_rows(N_RATINGS))
    problem = LeastSquares(20, (19.0,))
    ids_by_sender = (
        np.arange(sender, N_RATINGS, N_BLOCKS) for sender in range(N_BLOCKS)
    )
    payloads = (
        alternation._Vectors(ids, np.ones((len(ids), 1, 20))) for ids in ids_by_sender
    )
    messages = layout._packed(
        (0, sender, {"vectors": vectors}) for sender, vectors in enumerate(payloads)
    )
    peak = measure_peak_memory(
        lambda: alternation._solve(page, layout.Inbox(messages), problem)
    )
    assert peak < 1.5 * messages.nbytes


def test_inbox_take_consumes_only_requested_topic():
    messages = [(0, 2, {"a": "late", "b": 2}), (0, 1, {"a": "early"}), (0, 0, {"b": 0})]
    inbox = layout.Inbox(layout._packed(messages))
    assert list(inbox.take("a")) == ["early", "late"]
    assert list(inbox["b"].items()) == [(0, 0), (2, 2)] and not inbox["a"]


def test_concatenating_page_batches_does_not_double_memory():
    rows = make_block_rows(1000, stars=(1.0, 2.0, 1 / 3))
    default_pool = pa.default_memory_pool()
    tracking_pool = pa.proxy_memory_pool(default_pool)
    pa.set_memory_pool(tracking_pool)
    try:
        batches = [
            batch.take(np.arange(len(batch))) for batch in rows.to_batches(10_000)
        ]
        is_equal = layout._joined(batches).equals(rows)
    finally:
        batches = None
        pa.set_memory_pool(default_pool)
    assert is_equal and tracking_pool.max_memory() < 1.4 * rows.nbytes
