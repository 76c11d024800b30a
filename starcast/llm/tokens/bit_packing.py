"""Fixed-width bit packing of ids, least significant bit first within each id and byte."""

from __future__ import annotations

import math

import numpy as np

MAX_BITS = 32
_WORD_BITS = 64


def required_bits(n_ids: int) -> int:
    """Return the minimum bit width for ids from 0 to ``n_ids`` - 1."""
    bits = max(1, (n_ids - 1).bit_length())
    if bits > MAX_BITS:
        raise ValueError(f"{n_ids} ids do not fit {MAX_BITS} bits")
    return bits


def packed_size(n_ids: int, bits: int) -> int:
    """Return the size in bytes of ``n_ids`` packed ids."""
    return (n_ids * bits + 7) // 8


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Bit-pack ids, zero-padding the last byte. Raise ``ValueError`` if an id is out of range."""
    if len(ids) and not 0 <= int(ids.min()) <= int(ids.max()) < 1 << bits:
        raise ValueError(f"an id does not fit {bits} bits")
    # The bit layout repeats every ``period`` ids, so each position in the period is vectorized.
    period = _WORD_BITS // math.gcd(bits, _WORD_BITS)
    lanes = np.pad(ids.astype(np.uint64), (0, -len(ids) % period)).reshape(-1, period)
    words = np.zeros((len(lanes), period * bits // _WORD_BITS), "<u8")
    for lane_index, lane in enumerate(lanes.T):
        word, shift = divmod(lane_index * bits, _WORD_BITS)
        words[:, word] |= lane << shift
        if shift + bits > _WORD_BITS:
            words[:, word + 1] |= lane >> (_WORD_BITS - shift)
    return words.tobytes()[: packed_size(len(ids), bits)]


def unpack(packed: bytes, bits: int, n_ids: int, first_bit: int = 0) -> np.ndarray:
    """Unpack ``n_ids`` ids as uint32, starting at bit offset ``first_bit``."""
    if first_bit + n_ids * bits > 8 * len(packed):
        raise ValueError(f"{len(packed)} bytes do not hold {n_ids} ids of {bits} bits")
    word_at_byte = np.ndarray(len(packed), "<u8", packed + bytes(8), strides=1)
    bit_offsets = first_bit + np.arange(n_ids) * bits
    words = word_at_byte[bit_offsets >> 3] >> (bit_offsets & 7).view(np.uint64)
    return (words & ((1 << bits) - 1)).astype("<u4")
