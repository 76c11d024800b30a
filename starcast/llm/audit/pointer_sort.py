"""Sort pointers to term occurrences with multikey quicksort (Bentley and Sedgewick, 1997).

Sorting pointers avoids allocating a string per occurrence. Each range of pointers is partitioned
three ways around a pivot, using the next eight bytes of each term as the key. The smaller and
larger partitions are partitioned again on the same key, while the equal partition advances to the
next eight bytes. Each step is vectorized across all ranges. Partitioning is stable, so equal terms
keep their input order.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starcast.functions.arrays import spans
from starcast.llm.batches import string_buffers, strings_from_buffers

_KEY_BYTES = 8
# Terms with a common prefix this long are rare and may be huge, so they are compared as strings.
_MAX_RADIX_DEPTH = 64
# Lowercase ASCII letters, map other ASCII bytes to 0 and leave non-ASCII bytes unchanged.
_CASE_FOLD_TABLE = bytes(
    b if b > 127 or chr(b).isalpha() else 0 for b in range(256)
).lower()
_KEY_MASKS = np.array(
    [2**64 - 256 ** (_KEY_BYTES - n) for n in range(_KEY_BYTES + 1)], np.uint64
)


class TermPointers:
    """Pointers to the terms in ``texts``. A term is a run of ASCII letters and non-ASCII characters."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray):
        content, offsets = string_buffers(texts)
        case_folded = content.tobytes().translate(_CASE_FOLD_TABLE) + bytes(_KEY_BYTES)
        self._bytes = np.frombuffer(case_folded, np.uint8)
        self._keys = np.ndarray(len(content) + 1, ">u8", case_folded, strides=1)

        is_letter = self._bytes[: len(content) + 1] != 0
        continues_term = np.append(False, is_letter[1:] & is_letter[:-1])
        continues_term[offsets] = False
        self.starts = np.flatnonzero(is_letter & ~continues_term)
        self.lengths = (
            np.flatnonzero(is_letter[:-1] & ~continues_term[1:]) + 1 - self.starts
        )
        terms_per_text = np.diff(np.searchsorted(self.starts, offsets))
        self.owners = np.repeat(np.arange(len(texts), dtype=np.int32), terms_per_text)

    def keys(self, pointers: np.ndarray, depth: int) -> np.ndarray:
        """Return eight bytes of each term at offset ``depth`` as a zero-padded integer sort key."""
        key_lengths = np.minimum(self.lengths[pointers] - depth, _KEY_BYTES)
        return self._keys[self.starts[pointers] + depth] & _KEY_MASKS[key_lengths]

    def strings(self, pointers: np.ndarray) -> pa.LargeStringArray:
        lengths = self.lengths[pointers]
        _, byte_indices = spans(self.starts[pointers], lengths)
        return strings_from_buffers(
            self._bytes[byte_indices], np.append(0, np.cumsum(lengths))
        )


class SortedPointers(NamedTuple):
    """Term indices in byte order, and a mask marking the start of each run of equal terms."""

    order: np.ndarray
    opens_run: np.ndarray


class _Ranges(NamedTuple):
    starts: np.ndarray
    sizes: np.ndarray

    def only(self, mask: np.ndarray) -> _Ranges:
        return _Ranges(self.starts[mask], self.sizes[mask])


def sort_pointers(terms: TermPointers) -> SortedPointers:
    """Sort all terms in byte order. The sort is stable."""
    n_terms = len(terms.starts)
    result = SortedPointers(np.arange(n_terms), np.zeros(n_terms, bool))
    ranges = _Ranges(np.array([0]), np.array([n_terms])).only(np.array([n_terms > 0]))
    for depth in range(0, _MAX_RADIX_DEPTH, _KEY_BYTES):
        if not len(ranges.starts):
            break
        ranges, keys = _radix_sort_ranges(terms, result.order, ranges, depth)
        result.opens_run[ranges.starts] = True
        ranges = ranges.only((ranges.sizes > 1) & ((keys & 0xFF) != 0))
    _sort_long_terms(terms, result, ranges)
    return result


def _radix_sort_ranges(
    terms: TermPointers, order: np.ndarray, ranges: _Ranges, depth: int
) -> tuple[_Ranges, np.ndarray]:
    """Sort ranges of ``order`` in place by the key at ``depth``.

    Returns the subranges of equal keys and the key of each subrange.
    """
    pointers = order[spans(*ranges)[1]]
    keys, rng, equal_ranges = (
        terms.keys(pointers, depth),
        np.random.default_rng(depth),
        [],
    )
    while len(pointers):
        ends = np.cumsum(ranges.sizes)
        a, b, c = keys[ends - 1 - rng.integers(ranges.sizes, size=(3, len(ends)))]
        pivots = np.clip(c, np.minimum(a, b), np.maximum(a, b))
        pivot_per_key = np.repeat(pivots, ranges.sizes)
        smaller, equal, larger = (
            np.flatnonzero(compare(keys, pivot_per_key))
            for compare in (np.less, np.equal, np.greater)
        )
        n_smaller, n_equal = (
            np.diff(idx.searchsorted(ends), prepend=0) for idx in (smaller, equal)
        )

        equal_starts = ranges.starts + n_smaller
        order[spans(equal_starts, n_equal)[1]] = pointers[equal]
        equal_ranges.append((equal_starts, n_equal, pivots))

        remaining = np.append(smaller, larger)
        pointers, keys = pointers[remaining], keys[remaining]
        sizes = np.append(n_smaller, ranges.sizes - n_smaller - n_equal)
        ranges = _Ranges(np.append(ranges.starts, equal_starts + n_equal), sizes).only(
            sizes > 0
        )
    starts, sizes, keys = map(np.concatenate, zip(*equal_ranges))
    return _Ranges(starts, sizes), keys


def _sort_long_terms(
    terms: TermPointers, result: SortedPointers, ranges: _Ranges
) -> None:
    positions = np.sort(spans(*ranges)[1])
    strings = terms.strings(result.order[positions])
    sort_idx = pc.sort_indices(strings).to_numpy()
    result.order[positions], strings = result.order[positions[sort_idx]], strings.take(
        sort_idx
    )
    result.opens_run[positions[1:]] = pc.not_equal(strings[1:], strings[:-1]).to_numpy(
        False
    )
