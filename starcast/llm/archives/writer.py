"""Writing web pages as WARC records in ZIP packages, each repeated payload only once.

Every task writes packages of its own under names that no other attempt can have, and reports them
as rows. Only the rows of attempts that succeeded reach the returned table, so the half-written
files of a lost executor are never read.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    conv,
    count,
    length,
    lit,
    lpad,
    sha1,
    substring,
    transform,
    translate,
)

from starcast.llm.archives.warc import format_record
from starcast.llm.batches import use_small_batches
from starcast.llm.storage import create
from starcast.llm.tables import attach, stored
from starcast.sources.filesystem import qualify_path
from starcast.tasks import map_batches

PACKAGE_BYTES = 256 << 20
PAGE_ID_FIELD = "WARC-Page-ID"

_ARCHIVE_NAME = "data.warc.gz"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# The digits of base 32 as numbers are written, and as RFC 4648 writes them.
_NUMERALS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def write_packages(
    pages: DataFrame,
    folder: str,
    least_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    package_bytes: int = PACKAGE_BYTES,
) -> DataFrame:
    """Write a record per row of ``(page_id, url, html)``; return ``(package, n_records)``, stored.

    The payload is the html in UTF-8, and empty for null. Of equal payloads of at least
    ``least_revisit_bytes``, the rows with the smallest id are responses and the others are revisits
    that refer to it; a row without an id is never referred to. A null url becomes ``about:blank``,
    and white space in one is percent-encoded. Other columns are ignored, and no rows give no files.
    """
    use_small_batches(pages.sparkSession)
    folder = qualify_path(pages.sparkSession, folder)
    captured_at = (captured_at or datetime.now(UTC)).astimezone(UTC)
    rows = pages.select(
        "page_id", "url", coalesce("html", lit("")).cast("binary").alias("payload")
    ).withColumn("digest", payload_digest(col("payload")))
    originals = (
        rows.filter(length("payload") >= least_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page_id").alias("original_id"), count("*").alias("n"))
        .filter("n > 1")
    )
    records = attach(
        rows, stored(originals.drop("n"), "originals"), digest=col("digest")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = (row for batch in batches for row in batch.to_pylist())
        for first in waiting:
            path = f"{folder}/pages-{uuid.uuid4().hex}.wacz"
            n_records = _write_package(
                path, chain([first], waiting), captured_at, package_bytes
            )
            yield pa.record_batch({"package": [path], "n_records": [n_records]})

    return stored(
        map_batches(records, write, "package string, n_records bigint"), "packages"
    )


def payload_digest(payload: Column) -> Column:
    """SHA-1 in upper-case base 32, as web archives write it."""

    def in_base32(digest: Column) -> Column:
        # Ten hexadecimal digits are eight in base 32.
        parts = [
            conv(substring(digest, start, 10), 16, 32) for start in range(1, 40, 10)
        ]
        return translate(
            concat(*(lpad(part, 8, "0") for part in parts)), _NUMERALS, _BASE32
        )

    # Bound as the argument of a lambda, the hash is computed once for its four parts.
    return transform(array(sha1(payload)), in_base32)[0]


def _write_package(
    path: str, pages: Iterator[dict], captured_at: datetime, limit: int
) -> int:
    """Take pages until the archive has ``limit`` bytes. Each record is compressed on its own."""
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    stamp = f"{captured_at:%Y%m%d%H%M%S}"
    index = []
    listed = [json.dumps({"format": "json-pages-1.0", "id": "pages"}) + "\n"]
    digest, offset = hashlib.sha256(), 0
    with create(path) as file, zipfile.ZipFile(file, "w") as package:
        with package.open(f"archive/{_ARCHIVE_NAME}", "w", force_zip64=True) as archive:
            for page in pages:
                url = _escape_url(page["url"] or "about:blank")
                mime, record = _build_record(page, url, date)
                record = zlib.compress(record, 4, wbits=16 + zlib.MAX_WBITS)
                place = {
                    "filename": _ARCHIVE_NAME,
                    "offset": offset,
                    "length": len(record),
                }
                entry = {
                    "url": url,
                    "mime": mime,
                    "status": 200,
                    "digest": page["digest"],
                    **place,
                }
                index.append(f"{_surt_key(url)} {stamp} {json.dumps(entry)}\n")
                listed.append(json.dumps({"url": url, "ts": date}) + "\n")
                digest.update(record)
                offset += archive.write(record)
                if offset >= limit:
                    break
        resources = [
            _resource_descriptor(f"archive/{_ARCHIVE_NAME}", digest.hexdigest(), offset)
        ]
        for name, lines in (
            ("indexes/index.cdxj", sorted(index)),
            ("pages/pages.jsonl", listed),
        ):
            content = "".join(lines).encode()
            package.writestr(name, content, zipfile.ZIP_DEFLATED)
            resources.append(
                _resource_descriptor(
                    name, hashlib.sha256(content).hexdigest(), len(content)
                )
            )
        manifest = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        package.writestr("datapackage.json", json.dumps(manifest))
    return len(index)


def _build_record(page: dict, url: str, date: str) -> tuple[str, bytes]:
    """The media type that the index gives a page's record, and the record."""

    def record_id(page_id: int | None) -> str:
        name = f"{page_id}/{page['digest']}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    is_revisit = page["original_id"] not in (None, page["page_id"])
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        "WARC-Refers-To": record_id(page["original_id"]) if is_revisit else None,
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        PAGE_ID_FIELD: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    head = _HTTP_HEADER_TEMPLATE % len(page["payload"])
    if is_revisit:
        return "warc/revisit", format_record(fields, head)
    return "text/html", format_record(fields, head + page["payload"])


def _escape_url(url: str) -> str:
    return re.sub(r"[\x00-\x20]", lambda sign: quote(sign[0]), url)


def _surt_key(url: str) -> str:
    """The host from its last label to its first, then the rest, so that a site's pages adjoin."""
    host, rest = re.match(r"(?:\w+://)?([^/?#]*)([^#]*)", url.lower()).groups()
    return f"{','.join(reversed(host.split('.')))}){rest or '/'}"


def _resource_descriptor(path: str, sha256: str, size: int) -> dict:
    name = path.rpartition("/")[2]
    return {"name": name, "path": path, "hash": f"sha256:{sha256}", "bytes": size}
