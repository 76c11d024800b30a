"""Test that a task does not keep two copies of its messages in memory."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa

from starcast.models import layout


def test_messages_are_freed_during_serialization():
    messages = ((block, "vectors", np.ones(1 << 17)) for block in range(20))
    sender_table = pa.table({"address": [0]})
    tracemalloc.start()
    try:
        serialized = layout._serialize_messages(list(range(20)), sender_table, messages)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 1.3 * serialized.nbytes
