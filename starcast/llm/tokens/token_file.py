"""The file format for packed token ids. All numbers are little-endian.

    blocks      bit-packed token ids of all documents, concatenated; each block is byte-aligned
    block table byte offset and token offset of each block, plus a final entry for the end
    documents   id, id validity flag and exclusive end token offset of each document
    trailer     block count, document count, bits per id and the magic bytes ``STARTOK1``

The tables come last, so a file is written in one pass and is not readable until it is complete.
The block table locates any range of ids, so only that range's bytes need to be read.
"""

from __future__ import annotations

import struct
from bisect import bisect_right
from functools import cached_property

import numpy as np
import pyarrow as pa

from starcast.functions.arrays import iter_slices
from starcast.llm.tokens.bit_packing import pack, packed_size, unpack

IDS_PER_BLOCK = 1 << 16

_MAGIC = b"STARTOK1"
_TRAILER = struct.Struct("<qqB8s")
_BLOCK_DTYPE = np.dtype([("byte", "<i8"), ("position", "<i8")])
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("end", "<i8")])


class TokenFileWriter:
    """Appends documents to an empty file. Call ``finish`` to write the tables and trailer."""

    def __init__(self, file: pa.NativeFile, bits: int, block_ids: int = IDS_PER_BLOCK):
        self._file = file
        self._bits = bits
        self._block_ids = block_ids
        self._blocks = [(0, 0)]
        self._documents = bytearray()

    @property
    def n_tokens(self) -> int:
        return self._blocks[-1][1]

    @property
    def n_documents(self) -> int:
        return len(self._documents) // _DOCUMENT_DTYPE.itemsize

    @property
    def n_bytes(self) -> int:
        """Approximate size of the file if it were finished now."""
        return self._blocks[-1][0] + len(self._documents)

    def append(self, doc_ids: pa.Array, token_ids: pa.LargeListArray) -> None:
        documents = np.empty(len(doc_ids), _DOCUMENT_DTYPE)
        documents["doc_id"] = doc_ids.fill_null(0).to_numpy()
        documents["has_id"] = doc_ids.is_valid().to_numpy(zero_copy_only=False)
        documents["end"] = self.n_tokens + np.cumsum(
            token_ids.value_lengths().to_numpy()
        )
        self._documents += documents.tobytes()

        ids = token_ids.flatten().to_numpy()
        for block in iter_slices(len(ids), self._block_ids):
            byte_offset, token_offset = self._blocks[-1]
            n_written = self._file.write(pack(ids[block], self._bits))
            self._blocks.append(
                (byte_offset + n_written, token_offset + len(ids[block]))
            )

    def finish(self) -> None:
        self._file.write(np.array(self._blocks, _BLOCK_DTYPE).tobytes())
        self._file.write(self._documents)
        self._file.write(
            _TRAILER.pack(len(self._blocks) - 1, self.n_documents, self._bits, _MAGIC)
        )


class TokenFileReader:
    """Random-access reader for a complete token file."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        tables_end = max(0, file.size() - _TRAILER.size)
        trailer = file.read_at(_TRAILER.size, tables_end)
        if len(trailer) < _TRAILER.size or not trailer.endswith(_MAGIC):
            raise ValueError("this is not a complete file of packed tokens")
        n_blocks, self.n_documents, self.bits, _ = _TRAILER.unpack(trailer)
        self._documents_at = tables_end - self.n_documents * _DOCUMENT_DTYPE.itemsize
        table_bytes = (n_blocks + 1) * _BLOCK_DTYPE.itemsize
        blocks = np.frombuffer(
            file.read_at(table_bytes, self._documents_at - table_bytes), _BLOCK_DTYPE
        )
        self._bytes = blocks["byte"].tolist()
        self._positions = blocks["position"].tolist()

    @property
    def n_tokens(self) -> int:
        return self._positions[-1]

    @cached_property
    def documents(self) -> tuple[pa.Array, np.ndarray]:
        """The document ids and the token offsets of the document boundaries."""
        table = self._file.read_at(
            self.n_documents * _DOCUMENT_DTYPE.itemsize, self._documents_at
        )
        rows = np.frombuffer(table, _DOCUMENT_DTYPE)
        return pa.array(rows["doc_id"].copy(), mask=~rows["has_id"]), np.append(
            0, rows["end"]
        )

    def read(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids in the range ``[start, stop)``."""
        if not 0 <= start <= stop <= self.n_tokens:
            raise IndexError(
                f"{start} to {stop} is outside a file of {self.n_tokens} ids"
            )
        chunks = [np.empty(0, "<u4")]
        block = bisect_right(self._positions, start) - 1
        while start < stop:
            n_ids = min(stop, self._positions[block + 1]) - start
            skipped_ids = start - self._positions[block]
            skipped_bytes, first_bit = divmod(skipped_ids * self.bits, 8)
            n_bytes = packed_size(skipped_ids + n_ids, self.bits) - skipped_bytes
            packed = self._file.read_at(n_bytes, self._bytes[block] + skipped_bytes)
            chunks.append(unpack(packed, self.bits, n_ids, first_bit))
            start, block = start + n_ids, block + 1
        return np.concatenate(chunks)
