"""Run a stage in sequential *waves* of tasks when its shuffle is far larger than its output.

Each wave's output is materialized and its shuffle files are deleted before the next wave starts,
so the stage's peak disk usage scales with the number of cores rather than the data size.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from starcast import scratch
from starcast.functions.arrays import iter_slices
from starcast.operators.keyed import union_all
from starcast.session import freeing_shuffles


def plan_waves(spark: SparkSession, n_tasks: int, n_bytes: int) -> list[range]:
    """Return the task indices of each wave, given a total shuffle size of ``n_bytes``."""
    tasks_per_core = max(1, scratch.SHUFFLE_BYTES_PER_CORE * n_tasks // max(1, n_bytes))
    tasks_per_wave = tasks_per_core * spark.sparkContext.defaultParallelism
    return [
        range(n_tasks)[wave_slice]
        for wave_slice in iter_slices(n_tasks, tasks_per_wave)
    ]


def materialize_waves(
    spark: SparkSession,
    waves: Sequence[range],
    build_wave: Callable[[range], DataFrame],
    wide_rows: bool = False,
) -> DataFrame:
    """Materialize ``build_wave`` for each wave sequentially and return the union of the results."""
    with freeing_shuffles(spark):
        wave_dfs = [
            scratch.materialize(build_wave(wave), "wave", wide_rows=wide_rows)
            for wave in waves
        ]
    return union_all(wave_dfs)
