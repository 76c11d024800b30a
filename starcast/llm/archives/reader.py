"""Read WARC records directly from ZIP packages, without extracting them.

1. ``list_members`` reads each package's central directory to locate its members.
2. ``read_index`` reads the CDXJ members and joins their entries to the archives they reference.
3. ``read_ranges`` distributes the requested byte ranges across tasks and reads only those ranges.

This lets many tasks read one large package in parallel, and filtering the index avoids reading
unneeded records. ``read_packages`` runs all three steps. Corrupt data is never skipped: it raises
an error that names the package.
"""

from __future__ import annotations

import gzip
import zlib
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    expr,
    floor,
    from_json,
    get,
    inline,
    split,
    substring_index,
)

from starcast.functions.arrays import arrow_schema
from starcast.llm.archives.warc import parse_records, split_block
from starcast.llm.archives.zip_directory import STORED, open_range, read_directory
from starcast.llm.batches import use_small_batches
from starcast.llm.storage import open_random_access
from starcast.llm.tables import stored
from starcast.operators.keyed import lookup
from starcast.tasks import map_batches, task_count

# Input split size. Records that start in the same split of a package are read together.
SPLIT_BYTES = 8 << 20
_SPLITS_PER_TASK = 16
_BATCH_BYTES = 4 << 20

_MEMBER_SCHEMA = "package string, member string, method int, start bigint, size bigint"
_INDEX_ENTRY_SCHEMA = "url string, mime string, status string, filename string, offset string, length string"
_RECORD_SCHEMA = (
    "package string, member string, record_type string, record_id string, url string, "
    "fields map<string, string>, http_head string, payload binary"
)
_ARCHIVE_PATTERN = r"(?i)\.warc(\.gz)?$"
_INDEX_PATTERN = r"(?i)\.cdxj?(\.gz)?$"


def list_packages(spark: SparkSession, directory: str) -> DataFrame:
    """Return the paths of a directory's ``.wacz`` and ``.zip`` files in a ``package`` column."""
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{wacz,zip}")
        .load(directory)
    )
    return files.select(col("path").alias("package"))


def read_packages(packages: DataFrame, stretch_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read every record, indexed or not, exactly once from the paths in the ``package`` column.

    The output columns are ``package``, ``member``, ``record_type``, ``record_id``, ``url``,
    ``fields`` (all WARC headers, keyed by lowercase name), ``http_head`` and ``payload``. Indexes
    are only used to find split points. An archive that has no index, or is deflated inside the ZIP
    file, is not splittable and is streamed by a single task.
    """
    members = list_members(packages)
    archives = members.filter(col("member").rlike(_ARCHIVE_PATTERN))
    split_points = (
        read_index(members)
        .groupBy("package", "member", floor(col("start") / stretch_bytes))
        .agg(F.min("start").alias("cut"))
        .groupBy("package", "member")
        .agg(collect_list("cut").alias("cuts"))
    )
    bounds_expr = (
        "sort_array(array_union(coalesce(cuts, array()), array(start, start + size)))"
    )
    pairs_expr = (
        "arrays_zip(slice(edges, 1, size(edges) - 1), slice(edges, 2, size(edges) - 1))"
    )
    ranges = (
        archives.join(split_points, ["package", "member"], "left")
        .selectExpr("package", "member", "method", f"{bounds_expr} AS edges")
        .selectExpr(
            "package", "member", "method", f"inline({pairs_expr}) AS (start, end)"
        )
        .withColumn("size", expr("end - start"))
    )
    return read_ranges(ranges, stretch_bytes)


def list_members(packages: DataFrame) -> DataFrame:
    """Materialize ``(package, member, method, start, size)`` for each distinct non-null path."""

    def read_members(file: pa.NativeFile, rows: Iterable[dict]) -> Iterator[tuple]:
        return read_directory(file)

    paths = packages.select("package").dropna().distinct()
    n_tasks = packages.sparkSession.sparkContext.defaultParallelism
    return stored(
        _flat_map_packages(
            paths.repartition(n_tasks, "package"), read_members, _MEMBER_SCHEMA
        ),
        "members",
    )


def read_index(members: DataFrame) -> DataFrame:
    """Return the byte range, ``url``, ``mime`` and ``status`` of each indexed record.

    Lines are dropped if they are not valid CDXJ or do not reference an archive in the same package
    that uses the ZIP ``STORED`` method.
    """

    def read_lines(file: pa.NativeFile, indexes: Iterable[dict]) -> Iterator[tuple]:
        for index in indexes:
            yield from (
                (line.decode(errors="replace"),) for line in _open_member(file, index)
            )

    indexes = members.filter(col("member").rlike(_INDEX_PATTERN))
    entry = from_json(get(split("line", " ", 3), 2), _INDEX_ENTRY_SCHEMA)
    entries = (
        _flat_map_packages(indexes, read_lines, "package string, line string")
        .select("package", inline(array(entry)))
        .withColumn("filename", substring_index("filename", "/", -1))
    )
    archives = members.filter(
        col("member").rlike(_ARCHIVE_PATTERN) & (col("method") == STORED)
    )
    archive_lookup = archives.withColumn("filename", substring_index("member", "/", -1))
    # By default, Spark would estimate the entries' size from the few index rows and broadcast them.
    return lookup(
        entries, archive_lookup, ["package", "filename"], "inner", archives.count()
    ).selectExpr(
        "package",
        "member",
        "method",
        "start + bigint(offset) AS start",
        "bigint(length) AS size",
        "url",
        "mime",
        "status",
    )


def read_ranges(ranges: DataFrame, stretch_bytes: int = SPLIT_BYTES) -> DataFrame:
    """Read the records in ``ranges``, e.g. filtered ``read_index`` rows. See ``read_packages``."""

    def read_records(
        file: pa.NativeFile, byte_ranges: Iterable[dict]
    ) -> Iterator[tuple]:
        for byte_range in byte_ranges:
            for fields, block in parse_records(_open_member(file, byte_range)):
                header_values = map(
                    fields.get, ("warc-type", "warc-record-id", "warc-target-uri")
                )
                yield byte_range["member"], *header_values, list(
                    fields.items()
                ), *split_block(fields, block)

    ranges = stored(
        ranges.select("package", "member", "method", "start", "size"), "ranges"
    )
    # Spark would size partitions by the small range metadata, not by the data it refers to.
    n_splits = (ranges.agg(F.sum("size")).first()[0] or 0) / stretch_bytes
    n_tasks = task_count(ranges.sparkSession, n_splits, 1, _SPLITS_PER_TASK)
    partitioned = ranges.repartition(
        n_tasks, "package", floor(col("start") / stretch_bytes)
    )
    return _flat_map_packages(
        partitioned.sortWithinPartitions("package", "start"),
        read_records,
        _RECORD_SCHEMA,
    )


def _open_member(file: pa.NativeFile, byte_range: dict) -> BinaryIO:
    stream = open_range(
        file, byte_range["start"], byte_range["size"], byte_range["method"]
    )
    return (
        gzip.GzipFile(fileobj=stream)
        if byte_range["member"].lower().endswith(".gz")
        else stream
    )


def _flat_map_packages(
    df: DataFrame,
    read_fn: Callable[[pa.NativeFile, Iterable[dict]], Iterator[tuple]],
    schema: str,
) -> DataFrame:
    """Apply ``read_fn`` to each group of consecutive rows with the same ``package``.

    The package is opened once per group, and its path is prepended to every output row.
    """
    use_small_batches(df.sparkSession)
    output_schema = arrow_schema(schema)

    def read_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        input_rows = (row for batch in batches for row in batch.to_pylist())
        for package, package_rows in groupby(input_rows, itemgetter("package")):
            try:
                with open_random_access(package) as file:
                    yield from (
                        (package, *result) for result in read_fn(file, package_rows)
                    )
            except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
                raise ValueError(f"cannot read {package}: {error}") from error

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_bytes = [], 0
        for result in read_rows(batches):
            buffer.append(result)
            n_bytes += sum(
                len(value) for value in result if isinstance(value, (str, bytes))
            )
            if n_bytes >= _BATCH_BYTES:
                yield pa.record_batch(list(zip(*buffer)), schema=output_schema)
                buffer, n_bytes = [], 0
        if buffer:
            yield pa.record_batch(list(zip(*buffer)), schema=output_schema)

    return map_batches(df, read_partition, schema)
