"""Helpers for running NumPy code in Spark tasks, for the few steps that SQL cannot express well."""

from __future__ import annotations

import io
import math
import threading
import uuid
import zipfile
from collections.abc import Callable, Iterator, Sequence
from importlib.resources import files
from importlib.resources.abc import Traversable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starcast.scratch import get_checkpoint_folder
from starcast.sources.filesystem import create_file

_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def task_count(
    spark: SparkSession,
    total_work: float,
    min_per_task: float,
    max_per_task: float,
    cores: int | None = None,
) -> int:
    """Return the number of tasks to split ``total_work`` into.

    Uses all cores if each gets ``min_per_task`` units of work, and caps tasks at ``max_per_task``.
    Counts above the number of cores are rounded up to full waves so no core idles in the last one.
    """
    cores = cores or spark.sparkContext.defaultParallelism
    required_tasks = math.ceil(total_work / max_per_task)
    if required_tasks > cores:
        return math.ceil(required_tasks / cores) * cores
    return max(1, required_tasks, min(cores, math.ceil(total_work / min_per_task)))


def apply_per_task(
    dfs: Sequence[DataFrame],
    key: str,
    n_tasks: int,
    func: Callable[..., pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each ``key`` group of one DataFrame, or each cogroup of two.

    The key must range from 0 to ``n_tasks`` - 1. It is used directly as the partition id, so groups
    never collide in one task as they could with hash partitioning.
    """
    ship_package(dfs[0].sparkSession)
    # toDF assigns new attribute ids, avoiding ambiguous columns when the inputs share lineage.
    grouped, *other_grouped = (
        df.toDF(*df.columns).repartitionById(n_tasks, key).groupBy(key) for df in dfs
    )
    return (grouped.cogroup(*other_grouped) if other_grouped else grouped).applyInArrow(
        func, schema
    )


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition as an iterator of Arrow record batches."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per application, so they need not install it."""
    sc = spark.sparkContext
    with _lock:
        if sc.applicationId in _shipped_app_ids:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for name, source in _iter_source_files(files(__package__), __package__):
                archive.writestr(name, source)
        path = (
            f"{get_checkpoint_folder(spark)}/starcast/starcast-{uuid.uuid4().hex}.zip"
        )
        create_file(spark, path, zip_buffer.getvalue())
        sc.addPyFile(path)
        _shipped_app_ids.add(sc.applicationId)


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for child in directory.iterdir():
        if child.is_dir():
            yield from _iter_source_files(child, f"{prefix}/{child.name}")
        elif child.name.endswith(".py"):
            yield f"{prefix}/{child.name}", child.read_bytes()
