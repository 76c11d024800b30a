"""Test the packed cache against uncached computation."""

from __future__ import annotations

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starcast.llm.packed_cache import PackedCache


def doubled(keys: pa.Array) -> pa.Array:
    return pa.array([2 * key.encode() for key in keys.to_pylist()], pa.binary())


@settings(deadline=None)
@given(
    st.integers(1, 12),
    st.lists(st.lists(st.text("aé\0", max_size=3) | st.text(max_size=80))),
)
def test_collisions_and_overflow_do_not_affect_results(capacity, batches):
    cache = PackedCache(capacity)
    for batch in batches * 2:
        keys = pa.array(batch, pa.string())
        assert cache.values(keys, doubled).equals(doubled(keys))


def test_computes_only_cache_misses_and_oversized_keys():
    cache = PackedCache(1000)
    calls = []
    long_key = "x" * 100

    def record_and_compute(keys: pa.Array) -> pa.Array:
        calls.append(keys.to_pylist())
        return doubled(keys)

    for batch in (["a", "", long_key], ["b", "a", long_key], ["", "b"]):
        cache.values(pa.array(batch), record_and_compute)
    assert calls == [["a", "", long_key], ["b", long_key]]
