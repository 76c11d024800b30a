"""Tokenize a batch of texts into dictionary-encoded words, and hash integers and strings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from starcast.functions.arrays import spans

# A word is a sequence of any characters except ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
NO_WORD = -1

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer, in which each output bit depends on all input bits."""
    mixed = values.astype(np.uint64) + GOLDEN_GAMMA
    mixed = (mixed ^ (mixed >> 30)) * _MULTIPLIERS[0]
    mixed = (mixed ^ (mixed >> 27)) * _MULTIPLIERS[1]
    return mixed ^ (mixed >> 31)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string by summing the hashes of its (position, byte) pairs."""
    encoded = strings.cast(pa.binary())
    lengths = pc.binary_length(encoded).to_numpy().astype(np.int64)
    joined = pc.binary_join(pa.ListArray.from_arrays([0, len(strings)], encoded), b"")[
        0
    ]
    _, positions = spans(np.zeros_like(lengths), lengths)
    prefix_sums = np.zeros(len(positions) + 1, np.uint64)
    np.cumsum(
        mix64(positions << 8 | np.frombuffer(joined.as_buffer(), np.uint8)),
        out=prefix_sums[1:],
    )
    ends = np.cumsum(lengths)
    return prefix_sums[ends] - prefix_sums[ends - lengths]


class TokenizedWords:
    """The words of a batch of texts, flattened and encoded as ``codes`` into ``vocabulary``."""

    def __init__(self, texts: pa.Array):
        trimmed = pc.ascii_trim_whitespace(texts)
        word_lists = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = word_lists.flatten().dictionary_encode()
        self.vocabulary: pa.Array = encoded.dictionary
        self.codes: np.ndarray = encoded.indices.to_numpy()
        self.counts = (
            pc.list_value_length(word_lists).fill_null(0).to_numpy().astype(np.int64)
        )

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and word codes of every shingle of ``width`` consecutive words.

        A shorter text yields one shingle padded with ``NO_WORD``. A text with no words yields none.
        """
        padded_lengths = self.counts + width
        padded = np.full(padded_lengths.sum() + width, NO_WORD, np.int32)
        padded[np.arange(len(self.codes)) + self.owners() * width] = self.codes
        n_shingles = np.maximum(self.counts - width + 1, self.counts > 0)
        text_indices, starts = spans(
            np.cumsum(padded_lengths) - padded_lengths, n_shingles
        )
        return text_indices, sliding_window_view(padded, width)[starts]
