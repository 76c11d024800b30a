"""Partition ratings into bounded shards and route the required vectors to each shard.

A vector is shuffled once per shard that uses it rather than once per rating, and neither the user
nor the movie vectors have to fit on one machine.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from starcast.columns import PAIR_COLUMNS, Side
from starcast.functions.arrays import iter_slices
from starcast.tasks import apply_per_task, task_count

# A shard may need one vector per rating, so these bound its rating count times the vector width.
_FEWEST_NUMBERS = 1_500_000
_MOST_NUMBERS = 50_000_000
# Below this width, the ratings take more memory than their vectors.
_NARROWEST = 25


def shard_count(spark: SparkSession, n_ratings: int, width: int) -> int:
    """Return the number of shards for ``n_ratings`` ratings with ``width`` values per id."""
    return task_count(
        spark, n_ratings * max(width, _NARROWEST), _FEWEST_NUMBERS, _MOST_NUMBERS
    )


def group_trials(
    spark: SparkSession, n_ratings: int, size: int, trials: Sequence[float]
) -> list[Sequence[float]]:
    """Split trials into groups that are fitted together.

    The group size is enough to half fill one shard per core, with a minimum of two. Larger groups
    would need more shards, and each vector would have to be replicated to more of them.
    """
    capacity = spark.sparkContext.defaultParallelism * _MOST_NUMBERS // 2
    group_size = max(2, capacity // max(1, n_ratings * size))
    return [trials[batch] for batch in iter_slices(len(trials), group_size)]


class Shards:
    """Rows hash-partitioned on the key of ``side`` into a ``shard`` column, with hot keys salted.

    A key is hot if it has more rows than an average shard, so there are fewer hot keys than shards.
    Their rows are spread across all shards; rows of any other key stay in one shard.
    """

    def __init__(self, rows: DataFrame, side: Side, n_rows: int, width: int):
        self.count = shard_count(rows.sparkSession, n_rows, width)
        self.hot_ids = []
        if self.count > 1:
            key_counts = rows.groupBy(side.key).count()
            hot_keys = key_counts.filter(col("count") > n_rows / self.count)
            self.hot_ids = [row[side.key] for row in hot_keys.collect()]
        is_hot = col(side.key).isin(self.hot_ids)
        shard_hash = when(is_hot, xxhash64(*PAIR_COLUMNS)).otherwise(xxhash64(side.key))
        self.rows = rows.withColumn(
            "shard", pmod(shard_hash, lit(self.count)).cast("int")
        )

    def address(self, vectors: DataFrame, key: str) -> DataFrame:
        """Replicate each row of ``vectors`` to every shard that references its ``key``."""
        routes = self.rows.select("shard", key).distinct()
        # Force the join strategy, because Spark's size estimates count an array as one element.
        return routes.hint("shuffle_hash").join(vectors, key)

    def apply(
        self, func: Callable[..., pa.Table], schema: str, *routed_dfs: DataFrame
    ) -> DataFrame:
        """Run ``func`` on each shard's rows and any rows routed to it, one task per shard."""
        return apply_per_task(
            [self.rows, *routed_dfs], "shard", self.count, func, schema
        )
