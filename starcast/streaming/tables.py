"""Merge-on-read Parquet tables that streams append to without reading the existing data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from starcast.operators.keyed import latest_per_key, create_small_df, union_all
from starcast.sources.versioned import Version, VersionedFolder


class BatchTable:
    """A table that appends each micro-batch exactly once and uses tiered compaction.

    Each batch is written as a level 0 version. Once a level has ``compact_after`` versions, they
    are merged into one at the next level, so a row is rewritten once per level rather than on
    every compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        keys: Sequence[str] = (),
        compact_after: int = 16,
    ):
        if compact_after < 2:
            raise ValueError("it takes at least two versions to compact")
        self.spark = spark
        self.schema = schema
        self.keys = list(keys)
        self.folder = VersionedFolder(spark, root)
        self.compact_after = compact_after

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch. Replaying the latest batch after a restart is idempotent."""
        latest_version = self.folder.current()
        last_batch_id = _parse_batch_id(latest_version) if latest_version else -1
        if batch_id < last_batch_id:
            raise ValueError(f"{self.folder.root} is ahead of the stream's checkpoint")
        if batch_id == last_batch_id:
            # Consume the replayed batch anyway, or the stream will not commit its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            self._publish(batch_df, batch_id, 0)
        self._compact(batch_id)

    def read(self) -> DataFrame:
        live_versions = self._live()
        return (
            self._fold(live_versions)
            if live_versions
            else create_small_df(self.spark, [], self.schema)
        )

    def _fold(self, versions: Sequence[Version]) -> DataFrame:
        """Merge consecutive versions, ordered newest first, into one DataFrame."""
        return self._scan(*versions)

    def _compact(self, batch_id: int) -> None:
        while True:
            live_versions = self._live()
            level = _parse_compaction_level(live_versions[0])
            candidates = [
                version
                for version in live_versions
                if _parse_compaction_level(version) == level
            ]
            if len(candidates) < self.compact_after:
                return
            self._publish(self._fold(candidates), batch_id, level + 1)

    def _live(self) -> list[Version]:
        """Return the versions not yet compacted into a higher level, newest first."""
        live_versions = []
        for version in self.folder.history(
            lambda v: not live_versions
            or _parse_compaction_level(v) >= _parse_compaction_level(live_versions[-1])
        ):
            live_versions.append(version)
        return live_versions

    def _publish(self, df: DataFrame, batch_id: int, level: int) -> None:
        self.folder.publish(df.write.parquet, f"batch-{batch_id}-level-{level}")

    def _scan(self, *versions: Version) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *(version.path for version in versions)
        )


class UpsertTable(BatchTable):
    """A table that keeps the latest row per key. Each batch has one row per changed key."""

    def _fold(self, versions: Sequence[Version]) -> DataFrame:
        *delta_versions, base_version = versions
        if not delta_versions:
            return self._scan(base_version)
        deltas_df = union_all(
            self._scan(v).withColumn("_age", lit(v.number)) for v in delta_versions
        )
        updates_df = latest_per_key(deltas_df, self.keys, "_age").drop("_age")
        return updates_df.unionByName(
            self._scan(base_version).join(updates_df, self.keys, "anti")
        )


class TotalsTable(BatchTable):
    """A table that sums increments per key. Each batch has one row per changed key."""

    def _fold(self, versions: Sequence[Version]) -> DataFrame:
        df = self._scan(*versions)
        sum_exprs = [
            F.sum(name).alias(name) for name in df.columns if name not in self.keys
        ]
        return df.groupBy(*self.keys).agg(*sum_exprs)


def _parse_batch_id(version: Version) -> int:
    return int(version.tag.split("-")[1])


def _parse_compaction_level(version: Version) -> int:
    return int(version.tag.split("-")[3])
