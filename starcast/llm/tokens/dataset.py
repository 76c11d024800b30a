"""Store a corpus as one sequence of token ids, ordered by ``doc_id`` and split across packed files.

Each task encodes a range of documents and writes files with names unique to the task attempt. The
``manifest`` table lists the files from successful attempts and their offsets in the sequence. It is
written last, so orphaned files from a lost executor or an aborted job are never read.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, chain, groupby, islice, pairwise
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    make_valid_utf8,
    percentile_approx,
    xxhash64,
)

from starcast.llm import storage
from starcast.llm.batches import rebatch_by_size, use_small_batches
from starcast.llm.tables import attach, stored
from starcast.llm.tokens.bit_packing import required_bits
from starcast.llm.tokens.encoding import TextEncoder, worker_encoder
from starcast.llm.tokens.token_file import TokenFileReader, TokenFileWriter
from starcast.operators.keyed import lookup, create_small_df, union_all
from starcast.scratch import discard
from starcast.sources.filesystem import exists, qualify_path
from starcast.tasks import map_batches, task_count

FILE_BYTES = 256 << 20

_MANIFEST_SCHEMA = "file string, start bigint, n_tokens bigint, n_documents bigint"
_TEXT_BATCH_BYTES = 4 << 20
_ID_BATCH_SIZE = 1 << 20
_IDS_PER_TASK = 1 << 27
_IDS_PER_BUCKET = 1 << 24


@dataclass(frozen=True)
class PackedTokens:
    """Reader for the dataset that ``write_tokens`` wrote to ``folder``.

    Ids are returned in ``token_bytes`` as little-endian uint32 values that NumPy can read directly.
    """

    spark: SparkSession
    folder: str

    def manifest(self) -> DataFrame:
        """Return the manifest as ``(file, start, n_tokens, n_documents)``."""
        return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(
            f"{self.folder}/manifest"
        )

    def documents(self) -> DataFrame:
        """Return ``(doc_id, start, n_tokens, token_bytes)``; ``start`` is a global token offset."""
        folder = qualify_path(self.spark, self.folder)
        files = self.manifest()

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for row in chain.from_iterable(batch.to_pylist() for batch in batches):
                with storage.open_random_access(f"{folder}/{row['file']}") as file:
                    yield from _read_documents(TokenFileReader(file), row["start"])

        n_tokens = files.agg(F.sum("n_tokens")).first()[0] or 0
        n_tasks = task_count(self.spark, n_tokens, _ID_BATCH_SIZE, _IDS_PER_TASK)
        partitioned = files.repartitionById(
            n_tasks, expr(f"int(start div {n_tokens // n_tasks + 1})")
        )
        schema = "doc_id bigint, start bigint, n_tokens bigint, token_bytes binary"
        return map_batches(partitioned, read_partition, schema)

    def windows(self, starts: DataFrame, length: int) -> DataFrame:
        """Return ``(start, token_bytes)`` with ``length`` ids from each distinct ``start``.

        Windows may span documents, and only their byte ranges are read. A window is truncated at
        the end of the sequence, and null or out-of-range starts are dropped.
        """
        if not 0 < length <= _ID_BATCH_SIZE:
            raise ValueError(f"a window has 1 to {_ID_BATCH_SIZE} ids")
        folder = qualify_path(self.spark, self.folder)

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = chain.from_iterable(batch.to_pylist() for batch in batches)
            for (name, file_start), file_rows in groupby(
                rows, itemgetter("file", "first")
            ):
                with storage.open_random_access(f"{folder}/{name}") as file:
                    offsets = (row["start"] for row in file_rows)
                    yield from _read_windows(
                        TokenFileReader(file), file_start, offsets, length
                    )

        def explode_buckets(start: str, size: str | int) -> str:
            bounds = (
                f"({pos}) div {_IDS_PER_BUCKET}"
                for pos in (start, f"{start} + {size} - 1")
            )
            return f"explode(sequence({', '.join(bounds)})) AS bucket"

        files = self.manifest().selectExpr(
            "file", "start AS first", "n_tokens", explode_buckets("start", "n_tokens")
        )
        requested = starts.selectExpr("bigint(start) AS start").filter(
            f"start BETWEEN 0 AND {2**62}"
        )
        requested = requested.distinct().selectExpr(
            "start", explode_buckets("start", length)
        )
        overlaps = lookup(requested, files, "bucket", "inner").filter(
            f"start < first + n_tokens AND first < start + {length} "
            f"AND bucket = greatest(start, first) div {_IDS_PER_BUCKET}"
        )
        n_tasks = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        partitioned = overlaps.repartition(n_tasks, "file", "bucket")
        ordered = partitioned.sortWithinPartitions("file", "start")
        parts = map_batches(
            ordered, read_partition, "start bigint, first bigint, part binary"
        )
        concat_expr = "listagg(part) WITHIN GROUP (ORDER BY first) AS token_bytes"
        return parts.groupBy("start").agg(expr(concat_expr))


def write_tokens(
    documents: DataFrame,
    tokenizer_path: str,
    folder: str,
    end_id: int,
    file_bytes: int = FILE_BYTES,
    passes: int = 3,
) -> PackedTokens:
    """Tokenize ``(doc_id, text)``, append ``end_id`` to each document and write a new ``folder``.

    The ``doc_id`` range is sorted in ``passes`` sequential parts, so only one part's shuffle files
    exist alongside the output at a time. Neither ``passes`` nor ``file_bytes`` affects the token
    sequence.

    A null or empty text produces only ``end_id``, and long texts are not truncated. Rows with a
    null ``doc_id`` sort first. Rows with a duplicate ``doc_id`` are all written, ordered by text
    hash. Other columns are ignored, and empty input produces an empty manifest.
    """
    spark = documents.sparkSession
    folder, definition = qualify_path(spark, folder), Path(tokenizer_path).read_text(
        "utf-8"
    )
    if exists(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} holds tokens already")
    if end_id < 0:
        raise ValueError("an id cannot be negative")
    bits = required_bits(max(TextEncoder(definition).n_ids, end_id + 1))
    broadcast_definition = spark.sparkContext.broadcast(definition)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = (
            _encode_documents(rows, worker_encoder(broadcast_definition.value), end_id)
            for rows in rebatch_by_size(
                batches, "text", min(file_bytes, _TEXT_BATCH_BYTES)
            )
        )
        return _write_files(encoded, folder, bits, file_bytes)

    use_small_batches(spark)
    rows = documents.selectExpr("bigint(doc_id) AS doc_id", "text")
    manifest_parts = []
    for pass_index, range_filter in enumerate(_id_range_filters(rows, passes)):
        ordered = rows.filter(range_filter).orderBy("doc_id", xxhash64("text"))
        sanitized = ordered.withColumn("text", make_valid_utf8("text"))
        files = map_batches(
            sanitized, write_partition, f"{_MANIFEST_SCHEMA}, task bigint"
        )
        manifest_parts.append(
            stored(files.withColumn("pass", lit(pass_index)), "token-files")
        )
    _add_global_offsets(union_all(manifest_parts)).write.parquet(f"{folder}/manifest")
    discard(*manifest_parts)
    broadcast_definition.destroy()
    return PackedTokens(spark, folder)


def _id_range_filters(df: DataFrame, n_ranges: int) -> list[Column]:
    """Build filters that split rows into consecutive ``doc_id`` ranges of roughly equal size."""
    doc_id = col("doc_id")
    quantiles = [i / n_ranges for i in range(1, n_ranges)]
    bounds = quantiles and df.agg(percentile_approx(doc_id, quantiles, 1000)).first()[0]
    if not bounds:
        return [lit(True)]
    inner = [
        (doc_id > low) & (doc_id <= high)
        for low, high in pairwise(bounds)
        if low < high
    ]
    return [doc_id.isNull() | (doc_id <= bounds[0]), *inner, doc_id > bounds[-1]]


def _encode_documents(
    rows: pa.Table, encoder: TextEncoder, end_id: int
) -> tuple[pa.Array, pa.Array]:
    tokens = encoder.encode(rows["text"].combine_chunks())
    ends = np.cumsum(tokens.value_lengths().to_numpy())
    terminated = np.insert(tokens.flatten().to_numpy(), ends, end_id)
    offsets = np.append(0, ends + np.arange(1, len(ends) + 1))
    return rows["doc_id"].combine_chunks(), pa.LargeListArray.from_arrays(
        offsets, terminated
    )


def _write_files(
    encoded: Iterator[tuple[pa.Array, pa.Array]],
    folder: str,
    bits: int,
    file_bytes: int,
) -> Iterator[pa.RecordBatch]:
    """Write a task's documents and yield a manifest row per file with a task-relative ``start``."""
    task, start = TaskContext.get().partitionId(), 0
    for first_batch in encoded:
        name = f"tokens-{uuid.uuid4().hex}.bin"
        with storage.create(f"{folder}/{name}") as file:
            writer = TokenFileWriter(file, bits)
            for doc_ids, token_ids in chain([first_batch], encoded):
                writer.append(doc_ids, token_ids)
                if writer.n_bytes >= file_bytes:
                    break
            writer.finish()
        counts = {"n_tokens": writer.n_tokens, "n_documents": writer.n_documents}
        yield pa.RecordBatch.from_pylist(
            [{"file": name, "start": start, **counts, "task": task}]
        )
        start += writer.n_tokens


def _add_global_offsets(files: DataFrame) -> DataFrame:
    """Convert each task-relative ``start`` to a global offset. Collects one sum per task."""
    task_totals = sorted(files.groupBy("pass", "task").sum("n_tokens").collect())
    prefix_sums = accumulate((n_tokens for *_, n_tokens in task_totals), initial=0)
    rows = [(*task[:2], offset) for task, offset in zip(task_totals, prefix_sums)]
    offsets = create_small_df(
        files.sparkSession, rows, "pass int, task bigint, n_before bigint"
    )
    joined = attach(files, offsets, **{name: col(name) for name in ("pass", "task")})
    return joined.selectExpr(
        "file", "n_before + start AS start", "n_tokens", "n_documents"
    )


def _read_documents(
    reader: TokenFileReader, file_start: int
) -> Iterator[pa.RecordBatch]:
    doc_ids, bounds = reader.documents
    batch_starts = np.flatnonzero(np.diff(bounds[:-1] // _ID_BATCH_SIZE, prepend=-1))
    for low, high in pairwise([*batch_starts.tolist(), len(doc_ids)]):
        offsets = bounds[low : high + 1]
        ids = reader.read(int(offsets[0]), int(offsets[-1]))
        buffers = [
            None,
            pa.py_buffer((offsets - offsets[0]) * ids.itemsize),
            pa.py_buffer(ids),
        ]
        token_bytes = pa.Array.from_buffers(pa.large_binary(), high - low, buffers)
        yield pa.record_batch(
            {
                "doc_id": doc_ids[low:high],
                "start": file_start + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "token_bytes": token_bytes.cast(pa.binary()),
            }
        )


def _read_windows(
    reader: TokenFileReader, file_start: int, starts: Iterator[int], length: int
) -> Iterator[pa.RecordBatch]:
    """Read the part of each window that overlaps a file at global offset ``file_start``."""
    while batch := list(islice(starts, _ID_BATCH_SIZE // length)):
        spans = (
            (max(pos - file_start, 0), min(pos - file_start + length, reader.n_tokens))
            for pos in batch
        )
        parts = [reader.read(*span).tobytes() for span in spans]
        yield pa.record_batch(
            {"start": batch, "first": [file_start] * len(batch), "part": parts}
        )
