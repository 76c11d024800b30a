"""Manage intermediate tables in the cluster's shared checkpoint folder.

Results that are reused or have a long lineage are materialized there as Parquet. They then survive
executor failures, and Spark has accurate size statistics when planning joins.
"""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from starcast.sources.filesystem import resolve_path

# Approximate shuffle budget before a job checkpoints its progress and frees its shuffle files.
SHUFFLE_BYTES_PER_CORE = 256 << 20

# By default, Parquet buffers 100 rows before checking their size, and reads them back together.
_WIDE_ROWS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(1 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}

_lock = threading.Lock()
_owned_folders: set[str] = set()
_table_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_step_folders: ContextVar[list[str]] = ContextVar("step_folders")


def get_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; a temporary one only on a local master."""
    sc = spark.sparkContext
    with _lock:
        folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        if not folder:
            if sc.master.partition("[")[0] != "local":
                raise ValueError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            folder = tempfile.mkdtemp(prefix="starcast-")
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path under the checkpoint folder and register it for cleanup."""
    folder = f"{get_checkpoint_folder(spark)}/starcast/{label}-{uuid.uuid4().hex}"
    _owned_folders.add(folder)
    return folder


def materialize(
    rows: DataFrame,
    label: str,
    *partition_by: str,
    reader: SparkSession | None = None,
    wide_rows: bool = False,
) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, using the ``reader`` session if given.

    Set ``wide_rows`` for rows with up to megabytes of packed numbers, to write them one at a time.
    """
    spark = reader or rows.sparkSession
    folder = new_folder(spark, label)
    _step_folders.get([]).append(folder)
    rows.write.options(**_WIDE_ROWS if wide_rows else {}).partitionBy(
        *partition_by
    ).parquet(folder)
    table = spark.read.schema(rows.schema).parquet(folder)
    _table_folders[table] = folder
    return table


def materialize_bucketed(
    rows: DataFrame, label: str, key: str, buckets: int, reader: SparkSession
) -> DataFrame:
    """Materialize ``rows`` bucketed by ``key``, so grouping or joining on it needs no shuffle."""
    folder = new_folder(reader, label)
    table_name = (
        f"`{rows.sparkSession.catalog.currentDatabase()}`.starcast_{uuid.uuid4().hex}"
    )
    _step_folders.get([]).append(folder)
    rows.write.bucketBy(buckets, key).saveAsTable(table_name, "parquet", path=folder)
    try:
        table = reader.table(table_name)
    finally:
        # Bucketing requires a catalog entry, which can be dropped once the table is resolved.
        reader.sql(f"DROP TABLE {table_name}")
    _table_folders[table] = folder
    return table


def discard(*tables: DataFrame) -> None:
    """Delete materialized tables that are no longer needed. Other DataFrames are ignored."""
    for table in tables:
        if table in _table_folders:
            _remove_owned_folder(table.sparkSession, _table_folders.pop(table))


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete tables materialized in this block on exit. Results must be saved elsewhere."""
    with lasting_tables() as folders:
        try:
            yield
        finally:
            for folder in folders:
                _remove_owned_folder(spark, folder)


@contextmanager
def lasting_tables() -> Iterator[list[str]]:
    """Exempt this block's tables from ``temporary_tables`` cleanup and yield their folders."""
    token = _step_folders.set([])
    try:
        yield _step_folders.get()
    finally:
        _step_folders.reset(token)


def release(spark: SparkSession) -> None:
    """Delete all scratch folders created by this process. Call this after saving the results."""
    for folder in list(_owned_folders):
        _remove_owned_folder(spark, folder)


def _remove_owned_folder(spark: SparkSession, folder: str) -> None:
    if folder in _owned_folders:
        _owned_folders.discard(folder)
        filesystem, path = resolve_path(spark, folder)
        filesystem.delete(path, True)
