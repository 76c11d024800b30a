"""Spark session setup and performance tuning. None of these settings affects results."""

from __future__ import annotations

import os
import threading
from collections import Counter
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import lru_cache

from pyspark.sql import SparkSession

# Applied to any session that reads the tables, unless the key is already set.
RUNTIME_DEFAULTS = {
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Prefer shuffled hash join to sort-merge join when all partitions of one side are small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Let identical stages of an iterative fit reuse the same generated class.
    "spark.sql.codegen.useIdInClassName": "false",
}

STARTUP_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Clean up shuffle files and checkpoints from completed iterations during long-running fits.
    "spark.cleaner.periodicGC.interval": "3min",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state grows with the number of pairs, so it must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Enlarge the codegen cache: thirty models repeatedly run the same few hundred stages.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording call sites and formatted plans for every column and stage slows down iteration.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    # Each sort and aggregate zeroes a memory page first, and fits run thousands of small ones.
    "spark.buffer.pageSize": "2m",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Unix domain sockets have lower latency, but cluster scratch paths exceed their path length limit.
_LOCAL_SETTINGS = {"spark.python.unix.domain.socket.enabled": "true"}

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# For iterative jobs with fixed partitioning and a few large rows per partition.
_ITERATION_SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
    "spark.sql.inMemoryColumnarStorage.batchSize": "1",
    "spark.sql.parquet.columnarReaderBatchSize": "8",
    "spark.sql.execution.arrow.maxBytesPerBatch": "1m",
    _SHUFFLE_CLEANUP_KEY: "true",
}

_lock = threading.Lock()
_shuffle_cleanup_ref_counts: Counter[SparkSession] = Counter()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``settings`` override the defaults above."""
    local_settings = (
        _LOCAL_SETTINGS
        if os.name == "posix" and (master or "").startswith("local[")
        else {}
    )
    merged_settings = {
        **RUNTIME_DEFAULTS,
        **STARTUP_SETTINGS,
        **local_settings,
        **(settings or {}),
    }
    builder = SparkSession.builder.appName("starcast").config(map=merged_settings)
    return (builder.master(master) if master else builder).getOrCreate()


@lru_cache(maxsize=4)
def iteration_session(spark: SparkSession) -> SparkSession:
    """Return a copy of the session for iterative jobs, with AQE off and eager shuffle cleanup."""
    cloned_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - cloned_session.conf.getAll.items():
        cloned_session.conf.set(key, value)
    for key, value in _ITERATION_SETTINGS.items():
        cloned_session.conf.set(key, value)
    return cloned_session


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each action in this block as soon as it completes.

    Otherwise they remain until garbage collection. An explicit session setting is not overridden.
    """
    with _lock:
        owns_setting = (
            spark in _shuffle_cleanup_ref_counts
            or spark.conf.get(_SHUFFLE_CLEANUP_KEY, None) is None
        )
        if owns_setting:
            spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
            _shuffle_cleanup_ref_counts[spark] += 1
    try:
        yield
    finally:
        if owns_setting:
            with _lock:
                _shuffle_cleanup_ref_counts[spark] -= 1
                if not _shuffle_cleanup_ref_counts[spark]:
                    del _shuffle_cleanup_ref_counts[spark]
                    spark.conf.unset(_SHUFFLE_CLEANUP_KEY)


def apply_runtime_defaults(spark: SparkSession) -> None:
    """Apply ``RUNTIME_DEFAULTS`` to an existing session without overriding its settings."""
    for key, value in RUNTIME_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
