"""Text encoding with the ``tokenizers`` library and a word-level cache.

A byte-level tokenizer never merges a visible character with the whitespace that follows it. Texts
can be split at those boundaries into *pieces*, roughly one word each, that encode the same alone as
in context. Most pieces repeat, so each worker caches the token ids of its most frequent ones.
Tokenizers for which splitting is not known to be safe encode whole texts instead.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from starcast.functions.arrays import iter_slices
from starcast.llm.batches import string_buffers, strings_from_buffers

PIECE_CACHE_SIZE = 1_000_000

_TOKEN_IDS_TYPE = pa.large_list(pa.uint32())
_MAX_CACHED_PIECE_LENGTH = 32
_PIECES_PER_INPUT = 256
_INPUTS_PER_CALL = 64


class TextEncoder:
    """Encodes whole texts without special tokens, truncation or padding. Nulls yield no tokens."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.n_ids = 1 + max(self.tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        chunks = [pa.array([], _TOKEN_IDS_TYPE)]
        for batch in iter_slices(len(texts), _INPUTS_PER_CALL):
            inputs = texts[batch].fill_null("").to_pylist()
            encodings = self.tokenizer.encode_batch_fast(
                inputs, add_special_tokens=False
            )
            chunks.append(
                pa.array([encoding.ids for encoding in encodings], _TOKEN_IDS_TYPE)
            )
        return pa.concat_arrays(chunks)


class PieceEncoder(TextEncoder):
    """Equivalent to ``TextEncoder`` for byte-level tokenizers, but caches up to ``kept`` pieces."""

    def __init__(self, definition: str, kept: int = PIECE_CACHE_SIZE):
        super().__init__(definition)
        self._kept = kept
        self._pieces = pa.array([], pa.large_string())
        self._ids = pa.array([], _TOKEN_IDS_TYPE)
        self._uses = np.empty(0, np.int64)
        self._token_bytes = np.zeros(self.n_ids, np.int64)
        for token, token_id in self.tokenizer.get_vocab().items():
            self._token_bytes[token_id] = len(token)
        for token_id, token in self.tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        content, offsets = string_buffers(texts)
        is_split = _safe_split_mask(content)
        is_split[offsets] = True
        piece_offsets = np.flatnonzero(is_split)
        pieces = strings_from_buffers(content, piece_offsets).dictionary_encode()
        ids = self._look_up(pieces.dictionary).take(pieces.indices)
        first_pieces = piece_offsets.searchsorted(offsets)
        return pa.LargeListArray.from_arrays(ids.offsets.take(first_pieces), ids.values)

    def _look_up(self, pieces: pa.Array) -> pa.LargeListArray:
        """Return the token ids of distinct pieces, encoding and caching any cache misses."""
        input_indices = pc.index_in(self._pieces, pieces).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(pieces), -1)
        cache_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._pieces) + np.arange(len(misses))

        uncached = pieces.take(misses)
        self._pieces = pa.concat_arrays([self._pieces, uncached])
        self._ids = pa.concat_arrays([self._ids, self._encode_pieces(uncached)])
        self._uses = np.append(
            self._uses + (input_indices >= 0), np.ones(len(misses), np.int64)
        )
        ids = self._ids.take(cache_indices)
        self._forget()
        return ids

    def _encode_pieces(self, pieces: pa.Array) -> pa.LargeListArray:
        """Encode pieces as concatenated strings, then map tokens back to pieces by byte offset."""
        content, offsets = string_buffers(pieces)
        is_boundary = ~_safe_split_mask(content)[offsets] | (
            np.arange(len(offsets)) % _PIECES_PER_INPUT == 0
        )
        ids = (
            super()
            .encode(strings_from_buffers(content, offsets[is_boundary]))
            .flatten()
        )
        token_ends = np.cumsum(self._token_bytes[ids.to_numpy()])
        return pa.LargeListArray.from_arrays(
            token_ends.searchsorted(offsets, "right"), ids
        )

    def _forget(self) -> None:
        """Evict long pieces; if still over capacity, evict the least used down to half capacity."""
        retained = np.flatnonzero(
            pc.binary_length(self._pieces).to_numpy() <= _MAX_CACHED_PIECE_LENGTH
        )
        if len(retained) > self._kept:
            retained = np.sort(
                retained[
                    np.argsort(-self._uses[retained], kind="stable")[: self._kept // 2]
                ]
            )
        if len(retained) < len(self._pieces):
            self._pieces, self._ids = self._pieces.take(retained), self._ids.take(
                retained
            )
            self._uses = self._uses[retained]


@lru_cache(maxsize=1)
def worker_encoder(definition: str) -> TextEncoder:
    """Return the encoder for a ``tokenizer.json`` string, cached per worker across tasks."""
    # Spark already runs one task per core, so the tokenizer needs no parallelism of its own.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return (
        PieceEncoder if _supports_splitting(json.loads(definition)) else TextEncoder
    )(definition)


def _supports_splitting(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    model = definition["model"]
    added = definition.get("added_tokens") or []
    return (
        not definition.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space", True)
        and model.get("type") == "BPE"
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and all(symbol in model["vocab"] for symbol in ByteLevel.alphabet())
        and not any(
            token[flag]
            for token in added
            for flag in ("single_word", "lstrip", "rstrip")
        )
        and not any(char.isspace() for token in added for char in token["content"])
    )


def _safe_split_mask(content: np.ndarray) -> np.ndarray:
    """Return a mask of the UTF-8 byte offsets where a space or newline follows a visible character.

    Non-ASCII whitespace is either two bytes starting with C2 or three bytes starting with E1 to E3.
    Skipping a split is always safe, so all characters with those lead bytes are excluded.
    """
    padded = np.pad(content, (3, 1))
    third_last = padded[:-3]
    second_last = padded[1:-2]
    last = padded[2:-1]
    following = padded[3:]
    is_visible = (
        (last > 0x20)
        & (second_last != 0xC2)
        & ((third_last < 0xE1) | (third_last > 0xE3))
    )
    return is_visible & ((following == 0x20) | (following == 0x0A))
