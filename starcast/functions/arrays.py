"""NumPy and Arrow helpers for functions that run on executors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starcast.functions.stars import DECIMALS

DECIMAL_SCALE = 10.0**DECIMALS

ArrowData = pa.Table | pa.RecordBatch


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def values(batch: ArrowData, name: str) -> np.ndarray:
    """Return a column as a NumPy array. Nulls in numeric columns become NaN."""
    return batch[name].to_numpy(zero_copy_only=False)


def flatten_list_column(batch: ArrowData, name: str) -> np.ndarray:
    """Flatten a list column into a one-dimensional array."""
    column = batch[name]
    list_array = (
        column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    )
    return list_array.flatten().to_numpy(zero_copy_only=False)


def to_matrix(batch: ArrowData, name: str, *shape: int) -> np.ndarray:
    """Convert a column of equal-length lists to an array of shape ``(num_rows, *shape)``."""
    return flatten_list_column(batch, name).reshape(batch.num_rows, *shape)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert an array to one flat list per row; the inverse of ``to_matrix``."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * int(
        np.prod(matrix.shape[1:])
    )
    return pa.ListArray.from_arrays(offsets, matrix.reshape(-1))


def spans(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into parallel arrays of range index and position, one entry per element."""
    range_indices = np.repeat(np.arange(len(sizes)), sizes)
    offsets = starts - (np.cumsum(sizes) - sizes)
    return range_indices, np.arange(len(range_indices)) + np.repeat(offsets, sizes)


def run_starts(sorted_keys: np.ndarray) -> np.ndarray:
    """Return, for each element, the start index of its run of equal values."""
    is_run_start = np.ones(len(sorted_keys), dtype=bool)
    is_run_start[1:] = sorted_keys[1:] != sorted_keys[:-1]
    starts = np.flatnonzero(is_run_start)
    return np.repeat(starts, np.diff(starts, append=len(sorted_keys)))


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Stably argsort non-negative integers, packing key and index into an int64 when they fit."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.argsort(keys, kind="stable")
    order = keys.astype(np.int64)
    order <<= index_bits
    order |= np.arange(len(keys), dtype=np.min_scalar_type(-len(keys) - 1))
    order.sort()
    order &= (1 << index_bits) - 1
    return order


def lookup_indices(ids: np.ndarray, query_ids: np.ndarray) -> np.ndarray:
    """Return the index of each query id in ``ids``, or -1 if absent. ``ids`` must be unique."""
    if not len(ids):
        return np.full(len(query_ids), -1)
    order = np.argsort(ids)
    indices = order[ids[order].searchsorted(query_ids).clip(max=len(ids) - 1)]
    return np.where(ids[indices] == query_ids, indices, -1)


class GroupIndex:
    """Row indices 0..n-1 grouped by a small integer key, preserving order within each group."""

    def __init__(self, keys: np.ndarray, n_keys: int):
        self.order = stable_argsort(keys)
        self.sizes = np.bincount(keys, minlength=n_keys)
        self.starts = np.cumsum(self.sizes) - self.sizes

    def members(
        self, keys: np.ndarray, most: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return indices into ``keys`` and the matching row indices, up to ``most`` per group."""
        sizes = self.sizes[keys] if most is None else np.minimum(self.sizes[keys], most)
        key_indices, positions = spans(self.starts[keys], sizes)
        return key_indices, self.order[positions]


def iter_slices(length: int, chunk_size: int) -> Iterator[slice]:
    """Yield consecutive slices of up to ``chunk_size`` elements. Sizes below 1 are treated as 1."""
    chunk_size = max(1, chunk_size)
    return (
        slice(start, min(start + chunk_size, length))
        for start in range(0, length, chunk_size)
    )


def to_fixed_point(numbers: np.ndarray) -> np.ndarray:
    """Convert to fixed point with ``DECIMALS`` places, rounding half away from zero as in SQL."""
    return np.trunc(numbers * DECIMAL_SCALE + np.copysign(0.5, numbers)) + 0.0


def round_to_precision(numbers: np.ndarray) -> np.ndarray:
    """Round to ``DECIMALS`` decimal places."""
    return to_fixed_point(numbers) / DECIMAL_SCALE


def argsort_by_similarity(
    groups: np.ndarray, similarities: np.ndarray, tiebreakers: np.ndarray
) -> np.ndarray:
    """Argsort by group, then descending similarity at ``DECIMALS`` places, then ``tiebreakers``.

    Groups and tiebreakers are indices and similarities lie in [-1, 1], so all three can usually be
    packed into one integer, which sorts much faster than three separate keys.
    """
    distances = (DECIMAL_SCALE - to_fixed_point(similarities)).astype(np.int64)
    packed_keys = (groups << 31) + distances
    radix = int(tiebreakers.max(initial=0)) + 1
    if int(packed_keys.max(initial=0)) * radix >= 2**62:
        return np.lexsort((tiebreakers, packed_keys))
    return np.argsort(packed_keys * radix + tiebreakers)
