"""Compact binary encoding for rater lists, each of which is shuffled to many tasks.

Each entry is a 32-bit code holding the delta from the previous id and, in its low-order digits, the
ratings if they are whole stars. Other ratings follow the code at full precision, and deltas that
overflow the code go in a separate column, so the encoding is lossless for any ids and ratings.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starcast.functions.arrays import flatten_list_column, values
from starcast.functions.stars import MAX_STARS

PACKED_LISTS_SCHEMA = "entries binary, wide_gaps binary"

# Each digit holds a star rating, or 0 if unrated.
_BASE = MAX_STARS + 1
_MAX_DIGITS = 4


class RaterLists(NamedTuple):
    """Concatenated rater lists with lengths ``sizes``. Missing hub ratings are NaN."""

    sizes: np.ndarray
    ids: np.ndarray
    value: np.ndarray
    hub_ratings: list[np.ndarray]
    means: np.ndarray | None


class ListFormat:
    """Codec for the list columns ``entity``, ``value`` and one ``hub_<index>`` per hub.

    If ``with_means`` is set, each entry also stores the ``mean`` column at full precision.
    """

    def __init__(self, n_hubs: int, whole_stars: bool, with_means: bool = False):
        self.with_means = with_means
        self.ratings = ["value", *(f"hub_{index}" for index in range(n_hubs))]
        self.in_digits = whole_stars and len(self.ratings) <= _MAX_DIGITS
        self.unit = _BASE ** len(self.ratings) if self.in_digits else 1
        self.too_wide = 2**32 // self.unit - 1
        float_fields = (
            [] if self.in_digits else [(name, "<f8") for name in self.ratings]
        )
        self.entry = np.dtype(
            [("code", "<u4"), *float_fields, *[("mean", "<f8")] * with_means]
        )

    def pack(self, lists: pa.RecordBatch) -> dict[str, pa.Array]:
        """Encode lists as ``PACKED_LISTS_SCHEMA`` columns. Lists sorted by id compress best."""
        ids = flatten_list_column(lists, "entity").astype(np.int64).view(np.uint64)
        offsets = np.append(
            0, np.cumsum(pc.list_value_length(lists["entity"]).to_numpy())
        )
        starts = offsets[offsets < len(ids)]
        deltas = np.diff(ids, prepend=np.uint64(0))
        deltas[starts] = ids[starts]
        overflow_idx = np.flatnonzero(deltas >= self.too_wide)

        entries = np.empty(len(ids), self.entry)
        entries["code"] = np.minimum(deltas, self.too_wide) * self.unit
        for position, name in enumerate(self.ratings):
            ratings = flatten_list_column(lists, name)
            if self.in_digits:
                entries["code"] += (
                    np.nan_to_num(ratings).astype(np.uint32) * _BASE**position
                )
            else:
                entries[name] = ratings
        if self.with_means:
            entries["mean"] = flatten_list_column(lists, "mean")
        return {
            "entries": _binary_column(entries, offsets),
            "wide_gaps": _binary_column(
                deltas[overflow_idx], overflow_idx.searchsorted(offsets)
            ),
        }

    def unpack(self, lists: pa.Table) -> RaterLists:
        """Decode the columns produced by ``pack``."""
        entries = np.frombuffer(b"".join(values(lists, "entries")), self.entry)
        sizes = (
            np.int64(pc.binary_length(lists["entries"]).to_numpy())
            // self.entry.itemsize
        )
        deltas = (entries["code"] // self.unit).astype(np.uint64)
        deltas[deltas == self.too_wide] = np.frombuffer(
            b"".join(values(lists, "wide_gaps")), np.uint64
        )
        # Sums wrap around in uint64, as the deltas did. Subtracting the previous list's total
        # resets the cumulative sum at the start of each list.
        starts = (np.cumsum(sizes) - sizes)[sizes > 0]
        deltas[starts[1:]] -= np.add.reduceat(deltas, starts)[:-1]
        ids = np.cumsum(deltas, out=deltas).view(np.int64)
        means = entries["mean"] if self.with_means else None

        if not self.in_digits:
            value, *hubs = (entries[name] for name in self.ratings)
            return RaterLists(sizes, ids, value.copy(), hubs, means)
        digits = (entries["code"] % self.unit).astype(np.uint16)
        value, *hubs = (
            digits // _BASE**position % _BASE for position in range(len(self.ratings))
        )
        hubs = [np.where(hub, hub, np.float32("nan")) for hub in hubs]
        return RaterLists(sizes, ids, value.astype(np.int8), hubs, means)


def _binary_column(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array whose rows hold the bytes of ``items`` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(np.int64(offsets) * items.itemsize),
        pa.py_buffer(items.tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
