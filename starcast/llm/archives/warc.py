"""Serialize and parse WARC records (ISO 28500): header fields, a blank line and a content block."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import BinaryIO

_LINE_END = "\r\n"
_BLANK_LINE = b"\r\n\r\n"


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize one record, omitting fields set to None. Values must not contain line breaks."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = _LINE_END.join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield the header fields, keyed by lowercase name, and the content block of each record."""
    for line in iter(stream.readline, b""):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a WARC record cannot begin with {line[:20]!r}")
        fields: dict[str, str] = {}
        while line := stream.readline().decode(errors="replace").rstrip(_LINE_END):
            if line[0] in " \t" and fields:
                fields[next(reversed(fields))] += f" {line.strip()}"
            else:
                name, _, value = line.partition(":")
                fields[name.lower()] = value.strip(" \t")
        length = fields.get("content-length", "")
        if not length.isdecimal() or len(block := stream.read(int(length))) < int(
            length
        ):
            raise ValueError("a WARC record has no length or is cut short")
        yield fields, block


def split_block(fields: Mapping[str, str], block: bytes) -> tuple[str | None, bytes]:
    """Split a content block into its HTTP header (None if absent) and its undecoded payload."""
    if not fields.get("content-type", "").startswith("application/http"):
        return None, block
    http_header, _, payload = block.partition(_BLANK_LINE)
    return http_header.decode("latin-1"), payload
