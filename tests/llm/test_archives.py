"""Test WACZ packages against the standard library's ``zipfile``, and lossless page round trips."""

from __future__ import annotations

import gzip
import io
import json
import zipfile
from base64 import b32encode
from collections import Counter
from hashlib import sha1, sha256

import pyarrow as pa
import pytest

from starcast.llm import queries, queries_sql
from starcast.llm.archives import reader, warc
from starcast.llm.archives.writer import write_packages
from starcast.llm.archives.zip_directory import open_range, read_directory
from starcast.operators.keyed import create_small_df
from tests.comparison import assert_same_table
from tests.llm.corpus import make_text, run_sql, with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"
ARCHIVE_CONTENTS = {
    "a/stored.bin": b"PK\x05\x06" * 50,
    "é.txt": make_text(300_000, 0).encode(),
    "empty": b"",
}


def make_zip(comment: bytes = b"") -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.comment = comment
        package.mkdir("a")
        for i, (name, data) in enumerate(ARCHIVE_CONTENTS.items()):
            package.writestr(name, data, zipfile.ZIP_DEFLATED * (i % 2))
    return buffer.getvalue()


def read_zip_contents(package: bytes) -> dict[str, bytes]:
    file = pa.BufferReader(package)
    return {
        name: open_range(file, start, size, method).read()
        for name, method, start, size in read_directory(file)
    }


def resource(record_id: int) -> bytes:
    headers = {
        "WARC-Type": "resource",
        "WARC-Target-URI": f"http://example.org/{record_id}",
    }
    return warc.format_record(headers, f"body {record_id}".encode())


def test_reads_members_when_comment_contains_eocd_signature():
    assert read_zip_contents(make_zip(b"PK\x05\x06" + b"x" * 40)) == ARCHIVE_CONTENTS


def test_reads_zip64_sizes_offsets_and_counts(monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    package = make_zip()
    # Fill the standard end-of-central-directory record with ZIP64 sentinels, as in a very large file.
    package = package[:-14] + b"\xff" * 12 + package[-2:]
    assert b"PK\x06\x06" in package and read_zip_contents(package) == ARCHIVE_CONTENTS


# Packages that are deliberately corrupted for the test.
@pytest.mark.parametrize(
    "package",
    [
        b"",
        b"PK\x05\x06",
        make_zip()[:-30],
        make_zip().replace(b"PK\x01\x02", b"PK\x01\x03"),
    ],
    ids=range(4),
)
def test_corrupt_package_raises(package):
    with pytest.raises(ValueError, match="ZIP"):
        read_zip_contents(package)


def test_parses_folded_headers_and_rejects_truncated_records():
    record = b"WARC/1.0\r\nNote: one\r\n two\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    assert [
        headers["note"] for headers, _ in warc.parse_records(io.BytesIO(record * 2))
    ] == ["one two"] * 2
    with pytest.raises(ValueError, match="cut short"):
        list(warc.parse_records(io.BytesIO(record[:-6])))


def test_reads_third_party_packages_by_full_scan_or_index(spark, tmp_path):
    records = [resource(n) for n in range(30)]
    index_lines = ["!meta 0 {}"]
    offset = 0
    for i, record in enumerate(records):
        location = {
            "filename": "a.warc",
            "offset": str(offset),
            "length": str(len(record)),
        }
        index_lines += [f"key 0 {json.dumps({'url': str(i), **location})}"] * (i % 2)
        offset += len(record)
    with zipfile.ZipFile(tmp_path / "one.wacz", "w") as package:
        package.writestr("archive/a.warc", b"".join(records))
        package.writestr(
            "indexes/index.cdx.gz", gzip.compress("\n".join(index_lines).encode())
        )
        package.writestr("archive/unlisted.warc.gz", gzip.compress(resource(30)))
        package.writestr("archive/deflated.warc", resource(31), zipfile.ZIP_DEFLATED)
        package.writestr("archive/empty.warc", b"")
    packages = reader.list_packages(spark, str(tmp_path))
    all_records = reader.read_packages(
        packages.union(packages), stretch_bytes=500
    ).collect()
    assert sorted(row.payload for row in all_records) == sorted(
        b"body %d" % n for n in range(32)
    )
    index_entries = reader.read_index(reader.list_members(packages)).filter(
        "url IN ('3', '17')"
    )
    matched_records = reader.read_ranges(index_entries).collect()
    assert sorted(row.payload for row in matched_records) == [b"body 17", b"body 3"]


def test_written_packages_are_valid_and_round_trip(spark, tmp_path):
    rows = [
        (n, f"http://example.org/{n}", f"<p>é\r\n\r\nWARC/1.1 {n}") for n in range(60)
    ]
    pages = create_small_df(
        spark, [*rows, (60, "a b\r\nWARC-Type: x", "")], PAGES_SCHEMA
    ).coalesce(2)
    packages = write_packages(pages, str(tmp_path), package_bytes=3000)
    assert packages.count() > 4
    scheme, _, path = packages.first().package.partition(":")
    assert scheme == "file"
    with zipfile.ZipFile(path) as package:
        assert package.testzip() is None
        for entry in json.loads(package.read("datapackage.json"))["resources"]:
            assert (
                entry["hash"]
                == f"sha256:{sha256(package.read(entry['path'])).hexdigest()}"
            )
    actual = {
        row.url: row.payload.decode()
        for row in reader.read_packages(packages).collect()
    }
    assert actual == {url: html for _, url, html in rows} | {
        "a%20b%0D%0AWARC-Type:%20x": ""
    }


def test_round_trip_handles_edge_cases_and_revisit_records(spark, tmp_path):
    long_text = make_text(400_000, 1)
    rows = [
        (3, "u", "é"),
        (1, None, "é"),
        (1, None, "é"),
        (None, "u", "é"),
        (None, "", "own"),
    ]
    rows += [(5, "u", None), (4, "u", ""), (6, "u", long_text), (7, "u", long_text)]
    pages = with_conflicting_columns(create_small_df(spark, rows, PAGES_SCHEMA))
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    expected = Counter()
    for (page_id, _, html), original_id in zip(
        rows, [1, None, None, 1, None, 4, None, None, 6]
    ):
        payload = (html or "").encode()
        digest = b32encode(sha1(payload).digest()).decode()
        record_type = "revisit" if original_id else "response"
        expected[page_id, len(payload), digest, record_type, original_id] += 1
    result = queries.archive_round_trip(spark, str(tmp_path))
    assert Counter(map(tuple, result.collect())) == expected


def test_empty_input_returns_no_records(spark, tmp_path):
    create_small_df(spark, [], PAGES_SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    assert queries.archive_round_trip(spark, str(tmp_path)).count() == 0


def test_query_matches_reference_sql(spark, medium_dir):
    expected = run_sql(queries_sql.ARCHIVE_ROUND_TRIP, medium_dir)
    assert_same_table(queries.archive_round_trip(spark, medium_dir), expected)
