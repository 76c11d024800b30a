"""Byte-pair encoding and decoding with the vocabulary of a ``tokenizer.json`` file.

Each word is stored as a doubly linked list of symbols, with adjacent pairs in a priority queue
ordered by merge rank. A merge relinks the list and pushes the two new pairs. Entries invalidated
by an earlier merge are skipped when popped, so encoding a word of n bytes takes O(n log n).
Decoding concatenates the vocabulary strings.

Token ids and decoded texts match the ``tokenizers`` library without added special tokens,
truncation or padding. Tokenizer files that require an unsupported step are rejected.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession

from starcast.llm.batches import make_arrow_udf, struct_array
from starcast.llm.packed_cache import PackedCache
from starcast.llm.pretokenizer import Pretokenizer, byte_alphabet
from starcast.llm.tables import with_struct_fields

_REMOVED = -1
_UNSUPPORTED_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)


def encode(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize each full ``text`` into ``token_ids``, replacing any column of that name.

    Preserves all rows and does not shuffle. Null and empty texts produce no tokens. The tokenizer
    file is read on the driver and broadcast, so executors do not need a local copy.
    """
    encode_udf = _make_codec_udf(
        documents.sparkSession, tokenizer_path, "encode", "array<int>"
    )
    return documents.withColumn("token_ids", encode_udf("text"))


def decode(df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode each row's ``token_ids`` into ``decoded``, replacing any column of that name.

    Special tokens are kept. Null and unknown ids are skipped, and a null list is treated as empty.
    """
    decode_udf = _make_codec_udf(df.sparkSession, tokenizer_path, "decode", "string")
    return df.withColumn("decoded", decode_udf("token_ids"))


def round_trip(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Run ``encode`` then ``decode`` in one UDF, keeping the ids on the worker in between."""
    schema = "struct<token_ids: array<int>, decoded: string>"
    round_trip_udf = _make_codec_udf(
        documents.sparkSession, tokenizer_path, "round_trip", schema
    )
    return with_struct_fields(
        documents, round_trip_udf("text"), ["token_ids", "decoded"]
    )


class MergeTable:
    """BPE merge rules, given as ``(left, right, merged)`` token ids in rank order."""

    def __init__(self, merges: list[tuple[int, int, int]], n_ids: int):
        # Allocate one extra dict so that indexing with _REMOVED (-1) finds no merges.
        self._ranks: list[dict[int, int]] = [{} for _ in range(n_ids + 1)]
        self._merged = [_REMOVED, *(merged for _, _, merged in merges)]
        for rank, (left, right, _) in enumerate(merges, start=1):
            self._ranks[left][right] = rank

    def apply(self, symbols: list[int]) -> list[int]:
        """Merge adjacent pairs until no rule applies, lowest rank first and leftmost on ties."""
        ranks, n_symbols = self._ranks, len(symbols)
        # Pack the rank (high bits) and left position (low bits) so entries compare as plain ints.
        heap = [
            rank << 32 | left
            for left in range(n_symbols - 1)
            if (rank := ranks[symbols[left]].get(symbols[left + 1]))
        ]
        heapify(heap)
        # Both ends of the linked list point to a single sentinel, which never merges.
        symbols = [*symbols, _REMOVED]
        prev_pos = [*range(-1, n_symbols)]
        next_pos = [*range(1, n_symbols + 1)]
        while heap:
            entry = heappop(heap)
            left = entry & 0xFFFFFFFF
            right = next_pos[left]
            if ranks[symbols[left]].get(symbols[right]) != entry >> 32:
                continue
            symbols[left] = merged = self._merged[entry >> 32]
            symbols[right] = _REMOVED
            next_pos[left] = successor = next_pos[right]
            prev_pos[successor] = left
            if rank := ranks[symbols[prev_pos[left]]].get(merged):
                heappush(heap, rank << 32 | prev_pos[left])
            if rank := ranks[merged].get(symbols[successor]):
                heappush(heap, rank << 32 | left)
        return [symbol for symbol in symbols if symbol != _REMOVED]


class ChunkIds:
    """Encode lists of chunks as packed 32-bit token ids, caching each word on first use."""

    def __init__(self, model: dict, split_words: Callable[[str], list[str]]):
        if unsupported := [
            option for option in _UNSUPPORTED_OPTIONS if model.get(option)
        ]:
            raise ValueError(f"unsupported BPE options: {unsupported}")
        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        self._inner = [vocab[char] for char in byte_alphabet()]
        self._final = [vocab[char + suffix] for char in byte_alphabet()]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self._merges = MergeTable(merges, max(vocab.values()) + 1)
        self._words_of = split_words
        self._known = PackedCache()

    def __call__(self, chunks: list[list[str]]) -> pa.Array:
        return self._joined(chunks, self._of_chunks)

    def _joined(
        self, lists: list[list[str]], compute: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Concatenate the ids of each list's strings, calling ``compute`` only on cache misses."""
        strings = pa.array(lists, pa.list_(pa.string()))
        distinct = strings.flatten().dictionary_encode()
        packed = self._known.values(distinct.dictionary, compute).take(distinct.indices)
        return pc.binary_join(pa.ListArray.from_arrays(strings.offsets, packed), b"")

    def _of_chunks(self, chunks: pa.Array) -> pa.Array:
        return self._joined(
            list(map(self._words_of, chunks.to_pylist())), self._of_words
        )

    def _of_words(self, words: pa.Array) -> pa.Array:
        packed = []
        for word_bytes in words.cast(pa.binary()).to_pylist():
            symbols = [self._inner[byte] for byte in word_bytes]
            symbols[-1] = self._final[word_bytes[-1]]
            packed.append(array("i", self._merges.apply(symbols)).tobytes())
        return pa.array(packed, pa.binary())


class Encoder:
    """Encode texts as lists of token ids. Added tokens are split out of the raw text first."""

    def __init__(self, config: dict):
        added = config["added_tokens"]
        if any(
            token[flag]
            for token in added
            for flag in ("single_word", "lstrip", "rstrip")
        ):
            raise ValueError(
                "added tokens that depend on their surroundings are unsupported"
            )
        self._added = {
            token["content"]: array("i", [token["id"]]).tobytes() for token in added
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._cut_at_added = re.compile(f"({'|'.join(map(re.escape, longest_first))})")
        pretokenizer = Pretokenizer(config)
        self._chunks = pretokenizer.chunks
        self._ids_of = ChunkIds(config["model"], pretokenizer.words)

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        split_texts = [self._pieces(text or "") for text in texts.to_pylist()]
        chunks = [self._chunks(part) for parts in split_texts for part in parts[::2]]
        text_ids = iter(self._ids_of(chunks).to_pylist())
        packed = [
            b"".join(
                self._added[part] if i % 2 else next(text_ids)
                for i, part in enumerate(parts)
            )
            for parts in split_texts
        ]
        ids = np.frombuffer(b"".join(packed), np.int32)
        offsets = np.cumsum([0, *map(len, packed)]) // ids.itemsize
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    def _pieces(self, text: str) -> list[str]:
        """Split ``text`` into alternating plain text segments and added tokens."""
        has_added = any(token in text for token in self._added)
        return self._cut_at_added.split(text) if has_added else [text]


class Decoder:
    """Decode lists of token ids to text. If no decoder is configured, join tokens with spaces."""

    def __init__(self, config: dict):
        decoder_type = (config["decoder"] or {}).get("type")
        if decoder_type not in (None, "ByteLevel"):
            raise ValueError(f"unsupported decoder: {decoder_type}")
        id_to_token = {
            token_id: token for token, token_id in config["model"]["vocab"].items()
        }
        char_to_byte = {char: byte for byte, char in enumerate(byte_alphabet())}
        added = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        id_to_bytes = added | {
            token_id: (
                bytes(map(char_to_byte.__getitem__, token))
                if decoder_type
                else token.encode()
            )
            for token_id, token in id_to_token.items()
            if token_id not in added
        }
        # The extra entry after the last id is null and serves as the placeholder for unknown ids.
        self._strings = pa.array(
            map(id_to_bytes.get, range(max(id_to_bytes) + 2)), pa.binary()
        )
        self._separator = b"" if decoder_type else b" "

    def __call__(self, id_lists: pa.ListArray) -> pa.Array:
        unknown_id = len(self._strings) - 1
        ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
        tokens = self._strings.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        offsets = np.append(0, np.cumsum(pc.list_value_length(id_lists).fill_null(0)))
        if tokens.null_count:
            offsets = np.append(0, np.cumsum(tokens.is_valid()))[offsets]
        valid_tokens = pa.ListArray.from_arrays(
            offsets.astype(np.int32), tokens.drop_null()
        )
        joined = pc.binary_join(valid_tokens, self._separator).to_pylist()
        return pa.array([raw.decode(errors="replace") for raw in joined], pa.string())


class Codec:
    """Encoder and decoder for Arrow arrays, built from the contents of a tokenizer file."""

    def __init__(self, content: bytes):
        config = json.loads(content)
        self.encode = Encoder(config)
        self.decode = Decoder(config)

    def round_trip(self, texts: pa.Array) -> pa.StructArray:
        token_ids = self.encode(texts)
        return struct_array(token_ids=token_ids, decoded=self.decode(token_ids))


@dataclass(frozen=True)
class _CachedTokenizer:
    """Broadcast value that caches a worker's codec across tasks until a task no longer uses it."""

    content: bytes

    @cached_property
    def codec(self) -> Codec:
        return Codec(self.content)


def _make_codec_udf(
    spark: SparkSession, path: str, method: str, schema: str
) -> Callable[..., Column]:
    content = Path(path).read_bytes()
    # Validate on the driver so an unsupported file fails fast instead of in every task.
    Codec(content)
    broadcast = spark.sparkContext.broadcast(_CachedTokenizer(content))
    return make_arrow_udf(
        spark, lambda rows: getattr(broadcast.value.codec, method)(rows), schema
    )
