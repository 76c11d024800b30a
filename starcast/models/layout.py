"""Ratings partitioned once for iterative training, so that each step shuffles only parameters.

The rows of each *block* are packed into arrays and stored in a bucketed table, one bucket per
block. Each step cogroups that table with the previous step's *messages*: a few serialized payloads
per pair of blocks. The table is already partitioned, so Spark shuffles only the messages. Both are
written to shared storage, with messages checkpointed every few steps, so losing an executor
recomputes at most those steps. Checkpointing also frees their shuffle files, so larger messages
are checkpointed more often.
"""

from __future__ import annotations

import gc
import pickle
import threading
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import cache, reduce
from itertools import groupby
from operator import itemgetter
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.pandas.types import from_arrow_schema

from starcast import scratch
from starcast.functions.arrays import iter_slices, stable_argsort
from starcast.scratch import discard, materialize, materialize_bucketed
from starcast.session import iteration_session
from starcast.tasks import ship_package

# (destination block, topic, payload)
Message = tuple[int, Hashable, Any]

_FEWEST_STEPS_PER_PLAN = 2
_MOST_STEPS_PER_PLAN = 16
# Spark copies each row several times, which is fastest when the row fits in the CPU cache.
_ROW_BYTES = 64 << 10
# ``label`` is the page number in the layout table and the sending block in a message table.
_PACKED = pa.schema(
    {
        "address": pa.int32(),
        "label": pa.int32(),
        "part": pa.int32(),
        "bytes": pa.binary(),
    }
)


class Inbox:
    """Received payloads by topic and sender. Senders are sorted, so sums are deterministic."""

    def __init__(self, rows: pa.Table):
        self._unopened = _deserialize_rows(rows)
        self._opened = defaultdict(dict)

    def __getitem__(self, topic: Hashable) -> dict[int, Any]:
        return self.by_topic()[topic]

    def by_topic(self) -> dict[Hashable, dict[int, Any]]:
        for sender, payloads in self._unopened:
            self._file(sender, payloads)
        return self._opened

    def take(self, topic: Hashable) -> Iterator[Any]:
        """Yield a topic's payloads, deserializing them lazily and removing them from the inbox."""
        yield from self._opened.pop(topic, {}).values()
        for sender, payloads in self._unopened:
            self._file(sender, payloads)
            yield from self._opened.pop(topic, {}).values()

    def _file(self, sender: int, payloads: dict[Hashable, Any]) -> None:
        for topic, payload in payloads.items():
            self._opened[topic][sender] = payload


class Step(NamedTuple):
    """A function that every block applies to one of its pages and its inbox."""

    page: int
    work: Callable[[Any, Inbox], Iterable[Message]]


class BlockLayout:
    """Data partitioned into ``count`` blocks of ``n_pages`` *pages*. Each step reads one page.

    Every input table must have ``block`` and ``page`` columns. ``pack_fn`` builds a page from those
    two numbers and the remaining columns of the matching rows in each table. The caller must ensure
    that each page fits in a task's memory. ``n_sent`` is the approximate number of parameter rows
    sent per step across all blocks.
    """

    def __init__(
        self,
        count: int,
        n_pages: int,
        pack_fn: Callable[..., Any],
        *tables: DataFrame,
        n_sent: int = 0,
    ):
        self.count = count
        self.spark = tables[0].sparkSession
        self.n_sent = n_sent
        ship_package(self.spark)
        self._addresses = bucket_keys = _find_bucket_keys(self.spark, count)
        self._lock, self._n_relays = threading.Lock(), 0
        columns = [table.drop("block", "page").columns for table in tables]

        def select_source_rows(index: int, rows: pa.RecordBatch) -> pa.RecordBatch:
            selected = rows.select([f"{name}_{index}" for name in columns[index]])
            return selected.filter(pc.equal(rows["source"], index)).rename_columns(
                columns[index]
            )

        def pack_page(
            key: tuple, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            bucket_key, page = (scalar.as_py() for scalar in key)
            # Split batches by source table as they arrive, and release them once concatenated.
            buffers = [[] for _ in columns]
            for rows in batches:
                for index, buffer in enumerate(buffers):
                    buffer.append(select_source_rows(index, rows))
            source_tables = map(_joined, buffers)
            payload = pack_fn(bucket_keys.index(bucket_key), page, *source_tables)
            pa.default_memory_pool().release_unused()
            yield from _packed([(bucket_key, page, payload)]).to_batches()

        # Create empty pages too, because messages may have to pass through their blocks.
        all_pages = self.spark.range(0, count * n_pages, 1, 1)
        page = expr(f"int(id div {count}) AS page")
        rows = all_pages.select(self._address_of(f"id % {count}"), page)
        for index, table in enumerate(tables):
            # Spark transfers top-level columns to Python several times faster than struct fields.
            renamed = (table[name].alias(f"{name}_{index}") for name in columns[index])
            source = expr(f"tinyint({index}) AS source")
            keyed = table.select(self._address_of("block"), "page", source, *renamed)
            rows = rows.unionByName(keyed, allowMissingColumns=True)
        grouped = rows.repartition(count, "address").groupBy("address", "page")
        pages = grouped.applyInArrow(pack_page, from_arrow_schema(_PACKED))
        reader = iteration_session(self.spark)
        self.table = materialize_bucketed(pages, "layout", "address", count, reader)
        self._pages = cache(
            lambda page: self.table.where(f"label = {page}").groupBy("address")
        )

    def post(
        self,
        page: int,
        send_fn: Callable[..., Iterable[Message]],
        rows: DataFrame | None = None,
    ) -> DataFrame:
        """Build each block's initial messages from a page and, if given, its part of ``rows``."""
        bucket_keys = self._addresses
        if rows is None:
            return self._pages(page).applyInArrow(
                lambda page_rows: _serialize_messages(
                    bucket_keys, page_rows, send_fn(_load_page(page_rows))
                ),
                self.table.schema,
            )
        grouped = rows.select("*", self._address_of("block")).groupBy("address")
        return (
            self._pages(page)
            .cogroup(grouped)
            .applyInArrow(
                lambda page_rows, block_rows: _serialize_messages(
                    bucket_keys, page_rows, send_fn(_load_page(page_rows), block_rows)
                ),
                self.table.schema,
            )
        )

    def step(self, messages: DataFrame, step: Step) -> DataFrame:
        """Lazily apply one step and return the resulting messages."""
        bucket_keys = self._addresses

        def run_step(page_rows: pa.Table, incoming: pa.Table) -> pa.Table:
            return _serialize_messages(
                bucket_keys,
                page_rows,
                step.work(_load_page(page_rows), Inbox(incoming)),
            )

        grouped = self._pages(step.page).cogroup(messages.groupBy("address"))
        return grouped.applyInArrow(run_step, self.table.schema)

    def relay(
        self, messages: DataFrame, steps: Sequence[Step], row_bytes: int = 0
    ) -> DataFrame:
        """Run ``steps`` and return the materialized messages, discarding the input ``messages``.

        ``row_bytes`` is the size of one id's parameters.
        """
        if not steps:
            return messages
        shuffle_budget = (
            scratch.SHUFFLE_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        steps_in_budget = round(shuffle_budget / max(1, self.n_sent * row_bytes))
        steps_per_plan = min(
            max(steps_in_budget, _FEWEST_STEPS_PER_PLAN), _MOST_STEPS_PER_PLAN
        )
        with self._in_memory():
            for batch in iter_slices(len(steps), steps_per_plan):
                updated = reduce(self.step, steps[batch], messages)
                previous, messages = messages, materialize(
                    updated, "mail", wide_rows=True
                )
                discard(previous)
        return messages

    def unpack(
        self,
        messages: DataFrame,
        page: int,
        read_fn: Callable[[Any, Inbox], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``read_fn`` to each block's page and inbox, and materialize the resulting rows."""
        grouped = self._pages(page).cogroup(messages.groupBy("address"))
        rows = grouped.applyInArrow(
            lambda page_rows, incoming: read_fn(_load_page(page_rows), Inbox(incoming)),
            schema,
        )
        return materialize(rows, "parameters", reader=self.spark)

    def _address_of(self, block: str) -> Column:
        keys_sql = ", ".join(map(str, self._addresses))
        return expr(f"array({keys_sql})[int({block})] AS address")

    @contextmanager
    def _in_memory(self) -> Iterator[None]:
        """Keep the table cached while any training run that shares it is iterating."""
        with self._lock:
            self._n_relays += 1
            if self._n_relays == 1:
                self.table.persist()
        try:
            yield
        finally:
            with self._lock:
                self._n_relays -= 1
                if not self._n_relays:
                    self.table.unpersist()


def indices_by_block(blocks: np.ndarray) -> dict[int, np.ndarray]:
    """Build a routing table that maps each block to its ascending indices in ``blocks``."""
    order = stable_argsort(blocks)
    ordered = blocks[order]
    starts = np.flatnonzero(ordered[1:] != ordered[:-1]) + 1
    return dict(
        zip([*ordered[:1].tolist(), *ordered[starts].tolist()], np.split(order, starts))
    )


@cache
def _find_bucket_keys(spark: SparkSession, count: int) -> list[int]:
    """Find one key that Spark hashes to each bucket, since raw block numbers would collide."""
    candidates = spark.range(0, 64 * count, 1, 1).selectExpr("int(id) AS address")
    min_keys = candidates.groupBy(expr(f"pmod(hash(address), {count})")).min("address")
    return [bucket_key for _, bucket_key in sorted(min_keys.collect())]


def _joined(batches: list[pa.RecordBatch]) -> pa.Table:
    """Concatenate batches into a table, clearing ``batches`` and freeing memory per column."""
    names = batches[0].schema.names
    chunks = {name: [rows[name] for rows in batches] for name in names}
    batches.clear()
    columns = []
    for name in names:
        columns.append(pa.concat_arrays(chunks.pop(name)))
        pa.default_memory_pool().release_unused()
    return pa.table(columns, names)


def _packed(records: Iterable[tuple[int, int, Any]]) -> pa.Table:
    batches = []
    for bucket_key, label, payload in records:
        # Wrap the bytes without copying: Arrow never releases a memoryview that it converts.
        buffer = pa.py_buffer(pickle.dumps(payload, pickle.HIGHEST_PROTOCOL))
        bounds = np.int32([*range(0, buffer.size, _ROW_BYTES), buffer.size])
        part_ids = np.arange(len(bounds) - 1, dtype=np.int32)
        offsets = pa.py_buffer(bounds)
        parts = pa.Array.from_buffers(
            pa.binary(), len(part_ids), [None, offsets, buffer]
        )
        columns = [
            np.full_like(part_ids, bucket_key),
            np.full_like(part_ids, label),
            part_ids,
            parts,
        ]
        batches.append(pa.record_batch(columns, schema=_PACKED))
    return pa.Table.from_batches(batches, _PACKED)


def _deserialize_rows(rows: pa.Table) -> Iterator[tuple[int, Any]]:
    labels, part_ids = (rows[name].to_pylist() for name in ("label", "part"))
    sorted_parts = sorted(zip(labels, part_ids, range(rows.num_rows)))
    chunks = rows["bytes"]
    for label, parts in groupby(sorted_parts, itemgetter(0)):
        yield label, pickle.loads(
            b"".join(chunks[row].as_buffer() for *_, row in parts)
        )


@cache
def _freeze_gc() -> None:
    """Freeze the GC, which runs after each task and takes longer than a step to scan modules."""
    gc.freeze()


def _load_page(rows: pa.Table) -> Any:
    _freeze_gc()
    ((_, page),) = _deserialize_rows(rows)
    return page


def _serialize_messages(
    bucket_keys: Sequence[int], page_rows: pa.Table, messages: Iterable[Message]
) -> pa.Table:
    sender = bucket_keys.index(page_rows["address"][0].as_py())
    outgoing = defaultdict(dict)
    for receiver, topic, payload in messages:
        outgoing[receiver][topic] = payload
    # Pop each receiver's payloads as they are serialized to avoid holding two copies in memory.
    return _packed(
        (bucket_keys[dest], sender, outgoing.pop(dest)) for dest in list(outgoing)
    )
