"""Helpers for Arrow UDFs that process data in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from starcast.tasks import ship_package

# Intermediate arrays are about 50 times the size of the input text, so keep slices small.
SLICE_SIZE = 1 << 19
_ROW_BYTES = 16
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit the Arrow batch size between Spark and Python, unless the session already sets it."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "4m")


def bounded_slices(column: pa.Array) -> Iterator[slice]:
    """Split a string or list array into contiguous row slices.

    The total length of each slice's values, excluding its last row, is below ``SLICE_SIZE``.
    """
    length_fn = (
        pc.list_value_length if pa.types.is_nested(column.type) else pc.binary_length
    )
    lengths = length_fn(column).fill_null(0).to_numpy().astype(np.int64)
    slice_ids = (np.cumsum(lengths) - lengths) // SLICE_SIZE
    bounds = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(column)]
    return (slice(start, end) for start, end in pairwise(bounds))


def rebatch_by_size(
    batches: Iterable[pa.RecordBatch], column_name: str, target_bytes: int
) -> Iterator[pa.Table]:
    """Regroup batches into tables by size, preserving row order.

    Each table ends at the row where the cumulative size of ``column_name`` reaches
    ``target_bytes``. Every row adds a fixed overhead, so long runs of empty strings are also split.
    """
    buffer, buffered_bytes = [], 0
    for batch in batches:
        lengths = (
            pc.binary_length(batch[column_name])
            .fill_null(0)
            .to_numpy()
            .astype(np.int64)
        )
        start = 0
        cumulative_bytes = buffered_bytes + np.cumsum(lengths + _ROW_BYTES)
        while (
            last_row := int(np.searchsorted(cumulative_bytes, target_bytes))
        ) < batch.num_rows:
            yield pa.Table.from_batches([*buffer, batch[start : last_row + 1]])
            buffer = []
            start = last_row + 1
            cumulative_bytes = cumulative_bytes - cumulative_bytes[last_row]
        buffer.append(batch[start:])
        buffered_bytes = cumulative_bytes[-1] if batch.num_rows else buffered_bytes
    if buffered_bytes:
        yield pa.Table.from_batches(buffer)


def string_buffers(
    strings: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a string array's concatenated bytes and offsets, treating nulls as empty strings."""
    strings = strings.cast(pa.large_binary()).fill_null(b"")
    if isinstance(strings, pa.ChunkedArray):
        strings = strings.combine_chunks()
    if not len(strings):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, content = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    return (
        np.frombuffer(content or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_buffers(
    content: np.ndarray, offsets: np.ndarray
) -> pa.LargeStringArray:
    """Build a string array without copying the bytes. This is the inverse of ``string_buffers``."""
    buffers = pa.py_buffer(np.ascontiguousarray(offsets, np.int64)), pa.py_buffer(
        content
    )
    return pa.LargeStringArray.from_buffers(len(offsets) - 1, *buffers)


def make_arrow_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF from ``func``, which maps Arrow arrays to an array of the same length."""
    ship_package(spark)
    use_small_batches(spark)

    def apply_in_slices(*columns: pa.Array) -> pa.Array:
        slices = bounded_slices(columns[0])
        return pa.concat_arrays(
            [func(*(column[row_slice] for column in columns)) for row_slice in slices]
        )

    return arrow_udf(apply_in_slices, return_type)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Combine equal-length arrays into a struct array."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
