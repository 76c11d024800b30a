"""b-bit MinHash sketches of word shingles, and pairwise comparison within a tile of documents.

Li and König, "b-Bit Minwise Hashing" (2010). Only the lowest bits of each min-hash are kept and
packed into 64-bit words. Two such fields also collide by chance, with probability ``2 ** -bits``,
so the fraction of matching fields is corrected for collisions to estimate the Jaccard similarity.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import cached_property
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starcast.functions.arrays import to_list_array, iter_slices, spans
from starcast.llm.batches import struct_array
from starcast.llm.words import GOLDEN_GAMMA, TokenizedWords, hash_strings, mix64

SKETCH_TYPE = (
    "struct<n_shingles: bigint, signature: array<bigint>, buckets: array<bigint>>"
)

_PAIR_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class MinHash:
    """MinHash parameters and operations for near-duplicate detection.

    Two texts are near duplicates if the Jaccard similarity of their ``shingle_words``-word shingles
    is at least ``threshold``. The LSH band size and the cutoff on estimated similarity are derived
    from ``miss_rate``: each misses a pair exactly at the threshold with at most that probability,
    and misses more similar pairs far less often.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    permutations: int = 192
    bits: int = 2
    miss_rate: float = 1e-6

    def __post_init__(self):
        if self.bits not in (1, 2, 4, 8) or self.permutations * self.bits % 64:
            raise ValueError(
                "the minima must fill 64-bit words with 1, 2, 4 or 8 bits each"
            )
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "the threshold must be in (0, 1] and a shingle needs a word"
            )

    @cached_property
    def band_size(self) -> int:
        """The largest LSH band size that keeps misses at the threshold within ``miss_rate``."""
        sizes = range(1, self.permutations + 1)
        miss_rates = {
            n: (1 - self.threshold**n) ** (self.permutations // n) for n in sizes
        }
        return max((n for n in sizes if miss_rates[n] <= self.miss_rate), default=1)

    @cached_property
    def lowest_estimate(self) -> float:
        """The estimate cutoff that keeps misses at the threshold within ``miss_rate``."""
        n = self.permutations
        p_match = 1 - (1 - self.threshold) * (1 - 2.0**-self.bits)
        pmf = (
            math.comb(n, k) * p_match**k * (1 - p_match) ** (n - k)
            for k in range(n + 1)
        )
        return self._corrected(sum(cdf <= self.miss_rate for cdf in accumulate(pmf)))

    @cached_property
    def exact_threshold(self) -> Fraction:
        """The threshold as a fraction, so that rounding cannot drop a pair exactly on it."""
        return Fraction(str(self.threshold)).limit_denominator(10**6)

    def shingle_hashes(self, texts: pa.Array) -> pa.ListArray:
        """Return the 64-bit hashes of each text's distinct shingles."""
        words = TokenizedWords(pc.ascii_lower(texts))
        doc_indices, shingles = words.shingles(self.shingle_words)
        word_hashes = np.append(hash_strings(words.vocabulary), np.uint64(0))
        hashes = np.zeros(len(doc_indices), np.uint64)
        for word_ids in shingles.T:
            hashes = hashes * GOLDEN_GAMMA + word_hashes[word_ids]

        doc_range = np.arange(len(texts) + 1)
        for start, end in pairwise(np.searchsorted(doc_indices, doc_range).tolist()):
            hashes[start:end].sort()
        is_first = np.ones(len(doc_indices), bool)
        is_first[1:] = (hashes[1:] != hashes[:-1]) | (
            doc_indices[1:] != doc_indices[:-1]
        )
        offsets = np.searchsorted(doc_indices[is_first], doc_range).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, hashes[is_first].view(np.int64))

    def sketch(self, texts: pa.Array) -> pa.StructArray:
        """Compute each text's distinct shingle count, packed signature and LSH bucket per band."""
        shingle_sets = self.shingle_hashes(texts)
        hashes = shingle_sets.values.to_numpy().view(np.uint64)
        offsets = shingle_sets.offsets.to_numpy()
        sizes = np.diff(offsets).astype(np.int64)

        # Multiplying by an odd number permutes the 32-bit integers.
        multipliers = mix64(np.arange(self.permutations)).astype(np.uint32) | 1
        hashes32 = (hashes >> 32).astype(np.uint32)
        starts = offsets[:-1][sizes > 0]
        min_hashes = np.zeros((len(texts), self.permutations), np.uint32)
        minima = [
            np.minimum.reduceat(hashes32 * multiplier, starts)
            for multiplier in multipliers
        ]
        min_hashes[sizes > 0] = np.transpose(minima)

        # Rehash with a different salt per permutation so that low bits collide independently.
        min_hashes = mix64(
            min_hashes + (np.arange(self.permutations, dtype=np.uint64) << 32)
        )
        return struct_array(
            n_shingles=sizes,
            signature=to_list_array(self._packed(min_hashes).view(np.int64)),
            buckets=to_list_array(self._buckets(min_hashes).view(np.int64)),
        )

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the collision-corrected similarity of packed signatures along the last axis."""
        diff_bits = (left ^ right).view(np.uint64)
        for step in range(self.bits.bit_length() - 1):
            diff_bits |= diff_bits >> (1 << step)
        low_bit_mask = np.uint64((2**64 - 1) // (2**self.bits - 1))
        n_mismatches = np.bitwise_count(diff_bits & low_bit_mask).sum(
            axis=-1, dtype=np.int64
        )
        return self._corrected(self.permutations - n_mismatches)

    def plausible(self, signatures: np.ndarray, cluster_ids: np.ndarray) -> np.ndarray:
        """Return a tile's candidate pair mask, excluding pairs already in the same cluster."""
        candidate_mask = cluster_ids[:, None] != cluster_ids
        for chunk in iter_slices(
            len(cluster_ids), _PAIR_BATCH_SIZE // max(1, len(cluster_ids))
        ):
            if candidate_mask[chunk].any():
                estimates = self.estimate(signatures[chunk, None], signatures)
                candidate_mask[chunk] &= estimates >= self.lowest_estimate
        return candidate_mask

    def linked(
        self, texts: pa.Array, candidate_mask: np.ndarray, cluster_ids: np.ndarray
    ) -> np.ndarray:
        """Verify candidate pairs by exact Jaccard similarity and return the merged cluster IDs.

        Shingles are compared by their words, not by hash. A pair is skipped once its documents are
        connected, so a cluster of near duplicates costs one comparison per document.
        """
        shingle_sets = _ShingleSets(texts, self.shingle_words)
        threshold = self.exact_threshold

        def meets_threshold(
            overlap: np.ndarray, doc: int, candidates: np.ndarray
        ) -> np.ndarray:
            union = shingle_sets.sizes[doc] + shingle_sets.sizes[candidates] - overlap
            return overlap * threshold.denominator >= union * threshold.numerator

        cluster_ids = cluster_ids.copy()
        for doc in range(1, len(cluster_ids)):
            candidates = np.flatnonzero(
                candidate_mask[doc, :doc] & (cluster_ids[:doc] != cluster_ids[doc])
            )
            max_overlap = np.minimum(
                shingle_sets.n_shared[candidates], shingle_sets.n_shared[doc]
            )
            candidates = candidates[meets_threshold(max_overlap, doc, candidates)]
            # Check one representative per cluster first: if it matches, the rest can be skipped.
            for representatives_only in (True, False):
                candidates = candidates[cluster_ids[candidates] != cluster_ids[doc]]
                to_check = candidates
                if representatives_only:
                    to_check = candidates[
                        np.unique(cluster_ids[candidates], return_index=True)[1]
                    ]
                if len(to_check):
                    matches = to_check[
                        meets_threshold(
                            shingle_sets.common(doc, to_check), doc, to_check
                        )
                    ]
                    merged_ids = np.append(cluster_ids[matches], cluster_ids[doc])
                    cluster_ids[np.isin(cluster_ids, merged_ids)] = merged_ids.min()
        return cluster_ids

    def _corrected(self, n_matches: int | np.ndarray) -> float | np.ndarray:
        p_collision = 2.0**-self.bits
        return (n_matches / self.permutations - p_collision) / (1 - p_collision)

    def _packed(self, min_hashes: np.ndarray) -> np.ndarray:
        shifts = np.arange(0, 64, self.bits, dtype=np.uint64)
        fields = min_hashes.reshape(
            len(min_hashes), self.permutations // len(shifts), len(shifts)
        )
        return np.bitwise_or.reduce((fields & (2**self.bits - 1)) << shifts, axis=2)

    def _buckets(self, min_hashes: np.ndarray) -> np.ndarray:
        n_bands = self.permutations // self.band_size
        bands = min_hashes[:, : n_bands * self.band_size]
        return bands.reshape(len(min_hashes), n_bands, self.band_size).sum(axis=2)


class _ShingleSets:
    """Exact shingle sets for a batch of texts. Stores only shingles found in two or more texts."""

    def __init__(self, texts: pa.Array, shingle_words: int):
        doc_indices, shingles = TokenizedWords(pc.ascii_lower(texts)).shingles(
            shingle_words
        )
        binary_type = pa.binary(shingles.itemsize * shingle_words)
        shingle_bytes = pa.Array.from_buffers(
            binary_type, len(doc_indices), [None, pa.py_buffer(shingles)]
        )
        keys = np.sort(
            doc_indices << 32 | shingle_bytes.dictionary_encode().indices.to_numpy()
        )
        keys = keys[np.diff(keys, prepend=-1) > 0]
        doc_indices = keys >> 32
        shingle_ids = keys & 0xFFFFFFFF
        is_shared = np.bincount(shingle_ids)[shingle_ids] > 1
        self.sizes = np.bincount(doc_indices, minlength=len(texts))
        self.n_shared = np.bincount(doc_indices[is_shared], minlength=len(texts))
        self._starts = np.cumsum(self.n_shared) - self.n_shared
        self._numbers = shingle_ids[is_shared]
        self._held_by = np.full(len(shingle_ids), -1)

    def common(self, doc: int, candidates: np.ndarray) -> np.ndarray:
        """Return the number of shingles that ``doc`` shares with each of ``candidates``."""
        start = self._starts[doc]
        self._held_by[self._numbers[start : start + self.n_shared[doc]]] = doc
        candidate_indices, positions = spans(
            self._starts[candidates], self.n_shared[candidates]
        )
        is_common = self._held_by[self._numbers[positions]] == doc
        return np.bincount(candidate_indices[is_common], minlength=len(candidates))
