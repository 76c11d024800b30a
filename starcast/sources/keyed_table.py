"""A hash-bucketed Parquet table that supports key lookups without a full table scan."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from starcast.operators.keyed import collect_distinct_values, rows_for, create_small_df

ROWS_PER_BUCKET = 100_000

_FEWEST_BUCKETS, _MOST_BUCKETS = 8, 8192
_LAYOUT_SCHEMA = "key string, n_buckets int, columns string"


class KeyedTable:
    """A table partitioned by hash bucket of an integer key. Files are listed once, on open."""

    def __init__(self, spark: SparkSession, path: str):
        layout = spark.read.schema(_LAYOUT_SCHEMA).parquet(f"{path}/layout").first()
        self.key = layout.key
        self.n_buckets = layout.n_buckets
        self._rows = spark.read.schema(f"{layout.columns}, bucket int").parquet(
            f"{path}/rows"
        )

    @classmethod
    def write(
        cls, df: DataFrame, key: str, path: str, rows_per_bucket: int = ROWS_PER_BUCKET
    ) -> KeyedTable:
        """Write ``df`` to a new directory, one file per bucket. Keys must be unique."""
        spark = df.sparkSession
        required_buckets = math.ceil(df.count() / rows_per_bucket)
        n_buckets = min(max(required_buckets, _FEWEST_BUCKETS), _MOST_BUCKETS)
        bucketed_df = df.select("*", _bucket_column(key, n_buckets)).repartitionById(
            n_buckets, "bucket"
        )
        bucketed_df.write.partitionBy("bucket").parquet(f"{path}/rows")
        layout = [(key, n_buckets, df.schema.toNullable().toDDL())]
        create_small_df(spark, layout, _LAYOUT_SCHEMA).write.parquet(f"{path}/layout")
        return cls(spark, path)

    def all_rows(self) -> DataFrame:
        return self._rows.drop("bucket")

    def buckets_for(self, keys_df: DataFrame) -> DataFrame:
        """Return all rows in the buckets that the keys in ``keys_df`` hash to, pruning the rest."""
        buckets = collect_distinct_values(
            keys_df.select(_bucket_column(self.key, self.n_buckets)), "bucket"
        )
        return self._rows.filter(col("bucket").isin(buckets)).drop("bucket")

    def rows_for(self, keys_df: DataFrame, n_key_rows: int) -> DataFrame:
        """Return rows whose key is in ``keys_df``, a materialized table of ``n_key_rows`` rows."""
        return rows_for(self.buckets_for(keys_df), keys_df, self.key, n_key_rows)


def _bucket_column(key: str, n_buckets: int) -> Column:
    return expr(f"int(pmod(xxhash64(bigint({key})), {n_buckets})) AS bucket")
