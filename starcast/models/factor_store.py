"""Serving store for a factor model, bucketed so a small batch reads only the buckets it needs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcast.columns import SIDES, Side
from starcast.models.factors import Factors
from starcast.parallel import map_concurrently
from starcast.sources.keyed_table import ROWS_PER_BUCKET, KeyedTable
from starcast.sources.versioned import VersionedFolder

_SIZE_PREFIX = "size-"


class FactorStore:
    """A snapshot of the store's current version, unaffected by versions published later."""

    def __init__(self, spark: SparkSession, root: str):
        path = VersionedFolder(spark, root).current_path()
        self.spark = spark
        self.size = int(path.rpartition(_SIZE_PREFIX)[2])
        self.tables = map_concurrently(
            spark, lambda side: KeyedTable(spark, f"{path}/{side.name}s"), SIDES
        )

    @classmethod
    def publish(
        cls, factors: Factors, root: str, rows_per_bucket: int = ROWS_PER_BUCKET
    ) -> FactorStore:
        """Atomically publish the user and movie factors as a new version under ``root``."""
        spark = factors.users.sparkSession

        def write_side(side: Side, path: str) -> None:
            vectors = factors.by_side()[side].select(side.key, "features")
            KeyedTable.write(vectors, side.key, f"{path}/{side.name}s", rows_per_bucket)

        VersionedFolder(spark, root).publish(
            lambda path: map_concurrently(
                spark, lambda side: write_side(side, path), SIDES
            ),
            f"{_SIZE_PREFIX}{factors.size}",
        )
        return cls(spark, root)

    def whole(self) -> Factors:
        return Factors(*(table.all_rows() for table in self.tables), self.size)

    def only_for(self, pairs: DataFrame, n_pairs: int) -> Factors:
        """Load the factors needed to score a materialized table of ``n_pairs`` pairs."""
        factor_dfs = map_concurrently(
            self.spark, lambda table: table.rows_for(pairs, n_pairs), self.tables
        )
        return Factors(*factor_dfs, self.size)
