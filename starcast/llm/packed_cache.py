"""A fixed-size cache from short strings to bytes, with vectorized lookups.

A dict costs over a hundred bytes per entry in every Python worker of an executor. This cache stores
keys and values contiguously in Arrow's layout, with a hash table mapping slots to entry indices.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starcast.llm.batches import string_buffers
from starcast.llm.words import hash_strings

# Longer keys rarely recur, so they are not cached.
_MAX_KEY_LENGTH = 64
_SLOTS_PER_ENTRY = 4
# Average bytes reserved per key and per value.
_KEY_BYTES, _VALUE_BYTES = 10, 16


class PackedCache:
    """A direct-mapped cache of up to ``capacity`` entries, using 50 bytes per entry.

    A hash collision evicts the earlier key, and the cache is cleared when full. Lookups compare the
    full key, so a collision can cause a cache miss but never a wrong value.
    """

    def __init__(self, capacity: int = 600_000):
        self._entries = np.full(capacity * _SLOTS_PER_ENTRY, -1, np.int32)
        self._keys = _ArrowColumnBuffer(pa.string(), capacity, capacity * _KEY_BYTES)
        self._values = _ArrowColumnBuffer(
            pa.binary(), capacity, capacity * _VALUE_BYTES
        )

    def values(
        self, keys: pa.Array, compute: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return each key's value, calling ``compute`` for misses. It may re-enter the cache."""
        slots = hash_strings(keys) % len(self._entries)
        entries, is_missing = self._find(keys, slots)
        values = self._values.take(entries)
        if not is_missing.any():
            return values
        missing_keys = keys.filter(is_missing)
        computed_values = compute(missing_keys)
        self._remember(missing_keys, slots[is_missing], computed_values)
        return pc.replace_with_mask(values, is_missing, computed_values)

    def _find(self, keys: pa.Array, slots: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """Return each slot's entry index and a mask of misses (empty slot or different key)."""
        indices = self._entries[slots]
        entries = pa.array(indices, mask=indices < 0)
        is_missing = pc.not_equal(self._keys.take(entries), keys).fill_null(True)
        return entries, is_missing.to_numpy(zero_copy_only=False)

    def _remember(self, keys: pa.Array, slots: np.ndarray, values: pa.Array) -> None:
        _, is_missing = self._find(keys, slots)
        should_cache = is_missing & (
            pc.binary_length(keys).to_numpy() <= _MAX_KEY_LENGTH
        )
        keys = keys.filter(should_cache)
        slots = slots[should_cache]
        values = values.filter(should_cache)
        if not self._has_room(keys, values):
            self._entries.fill(-1)
            self._keys.length = self._values.length = 0
        if self._has_room(keys, values):
            self._entries[slots] = self._keys.length + np.arange(len(keys))
            self._keys.extend(keys)
            self._values.extend(values)

    def _has_room(self, keys: pa.Array, values: pa.Array) -> bool:
        return self._keys.has_room(keys) and self._values.has_room(values)


class _ArrowColumnBuffer:
    """An appendable Arrow string or binary array backed by preallocated, fixed-size buffers."""

    def __init__(self, kind: pa.DataType, max_entries: int, max_bytes: int):
        self._kind, self.length = kind, 0
        self._offsets = np.zeros(max_entries + 1, np.int32)
        self._content = np.empty(max_bytes, np.uint8)

    def take(self, indices: pa.Array) -> pa.Array:
        buffers = [None, pa.py_buffer(self._offsets), pa.py_buffer(self._content)]
        return pa.Array.from_buffers(self._kind, self.length, buffers).take(indices)

    def has_room(self, values: pa.Array) -> bool:
        required_bytes = int(self._offsets[self.length]) + len(
            string_buffers(values)[0]
        )
        return self.length + len(values) < len(self._offsets) and required_bytes <= len(
            self._content
        )

    def extend(self, values: pa.Array) -> None:
        content, offsets = string_buffers(values)
        used_bytes = self._offsets[self.length]
        self._content[used_bytes : used_bytes + len(content)] = content
        self._offsets[self.length : self.length + len(offsets)] = used_bytes + offsets
        self.length += len(values)
