"""Locate ZIP members using the central directory and read byte ranges from them.

Record layouts follow the ZIP specification (APPNOTE), sections 4.3 and 4.5.3. Listing members only
reads the end of the file, the central directory and one local header per member.
"""

from __future__ import annotations

import io
import zlib
from collections.abc import Iterator
from struct import Struct
from typing import BinaryIO, NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8

# (signature, layout) for each record type. Layouts skip the fields that are not needed here.
_EOCD = b"PK\x05\x06", Struct("<4xH4xH4xIH")
_ZIP64_LOCATOR = b"PK\x06\x07", Struct("<8xQ4x")
_ZIP64_EOCD = b"PK\x06\x06", Struct("<16xI12xQ8xQ")
_DIRECTORY_ENTRY = b"PK\x01\x02", Struct("<8xHH8xIIHHH8xI")
_LOCAL_HEADER = b"PK\x03\x04", Struct("<26xHH")
_EXTRA_HEADER = Struct("<HH")
_ZIP64_EXTRA, _IN_ZIP64_EXTRA = 1, 0xFFFFFFFF
_MAX_COMMENT_BYTES = 0xFFFF
_IS_ENCRYPTED, _IS_UTF8 = 1, 1 << 11

_BUFFER_SIZE = 1 << 20


class ZipMember(NamedTuple):
    """A ZIP member occupying ``size`` bytes at offset ``start``, compressed with ``method``."""

    name: str
    method: int
    start: int
    size: int


def read_directory(file: pa.NativeFile) -> Iterator[ZipMember]:
    """Yield all non-directory members.

    Raises ``ValueError`` if the file is corrupt, encrypted or multi-part.
    """
    n_entries, directory_offset = _find_directory(file)
    directory = open_range(file, directory_offset, file.size() - directory_offset)
    for _ in range(n_entries):
        flags, method, size, uncompressed_size, *lengths, header_offset = _unpack(
            _DIRECTORY_ENTRY, directory.read(_DIRECTORY_ENTRY[1].size)
        )
        name, extra, _ = map(directory.read, lengths)
        name = name.decode("utf-8" if flags & _IS_UTF8 else "cp437")
        if flags & _IS_ENCRYPTED:
            raise ValueError(f"member {name} is encrypted")
        _, size, header_offset = _apply_zip64_extra(
            [uncompressed_size, size, header_offset], extra
        )
        # The local header repeats the name, and its extra fields may differ from the directory's.
        header = file.read_at(_LOCAL_HEADER[1].size, header_offset)
        start = header_offset + len(header) + sum(_unpack(_LOCAL_HEADER, header))
        if not name.endswith("/"):
            yield ZipMember(name, method, start, size)


def open_range(
    file: pa.NativeFile, start: int, size: int, method: int = STORED
) -> BinaryIO:
    """Open a byte range of the file as a stream. A deflated range must cover an entire member."""
    if method not in (STORED, DEFLATED):
        raise ValueError(f"compression method {method} is not supported")
    raw = _RangeReader(file, start, size)
    return io.BufferedReader(
        _InflateReader(raw) if method == DEFLATED else raw, _BUFFER_SIZE
    )


def _find_directory(file: pa.NativeFile) -> tuple[int, int]:
    """Return the central directory's entry count and offset, using the ZIP64 EOCD if present."""
    signature, layout = _EOCD
    locator_size = _ZIP64_LOCATOR[1].size
    tail_size = min(file.size(), locator_size + layout.size + _MAX_COMMENT_BYTES)
    tail = file.read_at(tail_size, file.size() - tail_size)
    eocd_pos = len(tail) - layout.size + 1
    # The signature may also appear in the comment. The real record's comment ends exactly at EOF.
    while (
        eocd_pos := tail.rfind(signature, 0, max(0, eocd_pos + len(signature) - 1))
    ) >= 0:
        disk_number, n_entries, directory_offset, comment_length = layout.unpack_from(
            tail, eocd_pos
        )
        if eocd_pos + layout.size + comment_length == len(tail):
            break
    else:
        raise ValueError("there is no ZIP directory at the end of the file")

    locator = tail[max(0, eocd_pos - locator_size) : eocd_pos]
    if locator.startswith(_ZIP64_LOCATOR[0]):
        (zip64_offset,) = _unpack(_ZIP64_LOCATOR, locator)
        disk_number, n_entries, directory_offset = _unpack(
            _ZIP64_EOCD, file.read_at(_ZIP64_EOCD[1].size, zip64_offset)
        )
    if disk_number:
        raise ValueError("the ZIP file has several parts")
    return n_entries, directory_offset


def _apply_zip64_extra(values: list[int], extra: bytes) -> list[int]:
    """Replace values that overflowed 32 bits with their 64-bit values from the ZIP64 extra field."""
    stream = io.BytesIO(extra)
    while (
        _IN_ZIP64_EXTRA in values
        and len(header := stream.read(4)) == _EXTRA_HEADER.size
    ):
        header_id, length = _EXTRA_HEADER.unpack(header)
        if header_id == _ZIP64_EXTRA:
            return [
                (
                    int.from_bytes(stream.read(8), "little")
                    if value == _IN_ZIP64_EXTRA
                    else value
                )
                for value in values
            ]
        stream.seek(length, io.SEEK_CUR)
    return values


def _unpack(record_type: tuple[bytes, Struct], data: bytes) -> tuple[int, ...]:
    signature, layout = record_type
    if len(data) != layout.size or not data.startswith(signature):
        raise ValueError(f"a ZIP record with the signature {signature!r} is damaged")
    return layout.unpack(data)


class _RangeReader(io.RawIOBase):
    def __init__(self, file: pa.NativeFile, start: int, size: int):
        self._file = file
        self._position = start
        self._end = start + size

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        read_size = min(len(buffer), self._end - self._position)
        data = self._file.read_at(read_size, self._position) if read_size > 0 else b""
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)


class _InflateReader(io.RawIOBase):
    def __init__(self, deflated: io.RawIOBase):
        self._deflated = deflated
        self._inflater = zlib.decompressobj(-zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._deflated.read(
                _BUFFER_SIZE
            )
            data = self._inflater.decompress(compressed, len(buffer))
            if not (compressed or data or self._inflater.eof):
                raise ValueError("a deflated member is cut short")
        buffer[: len(data)] = data
        return len(data)
