"""Keyed DataFrame operations that are robust to data skew."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, expr, xxhash64

from starcast.functions.arrays import arrow_schema

# Only small results (settings, names, scores) belong on the driver; larger ones are rejected.
MAX_COLLECTED_ROWS = 10_000
# About 12 MB for rows with a key and one numeric column.
MAX_BROADCAST_KEYS = 500_000


def latest_per_key(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Return the row with the highest ``order`` per key, deduplicating before the shuffle."""
    value_columns = [name for name in rows.columns if name not in keys]
    agg_exprs = [
        expr(
            f"max({name}) AS {name}"
            if name == order
            else f"max_by({name}, {order}) AS {name}"
        )
        for name in value_columns
    ]
    return rows.groupBy(*keys).agg(*agg_exprs).select(*rows.columns)


def can_broadcast(n_keys: int | None) -> bool:
    """Return whether a narrow table's row count is known and small enough to broadcast."""
    return n_keys is not None and n_keys <= MAX_BROADCAST_KEYS


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | list[str],
    how: str = "left",
    n_keys: int | None = None,
) -> DataFrame:
    """Join a large DataFrame to a narrow lookup table, typically aggregated to one row per key.

    The table is broadcast if its row count, ``n_keys``, is given and small enough. Otherwise it is
    explicitly repartitioned, because Spark cannot split a skewed partition of a join whose other
    side ends in an aggregate. Adaptive query execution then measures the table and either
    broadcasts it or splits the skewed partitions of ``rows``.
    """
    if can_broadcast(n_keys):
        return rows.join(broadcast(table), on, how)
    # Partition by key hash rather than round-robin: a recomputed sum may differ in its last digit,
    # and that must not move its row to a partition that has already been read.
    join_keys = [on] if isinstance(on, str) else on
    return rows.join(table.repartition(xxhash64(*join_keys)), on, how)


def rows_for(table: DataFrame, keys_df: DataFrame, key: str, n_keys: int) -> DataFrame:
    """Semi-join a large table on ``key`` against ``keys_df``, which has ``n_keys`` rows."""
    return lookup(table, keys_df.select(key).distinct(), key, "left_semi", n_keys)


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name."""
    tables = list(tables)
    if not tables:
        raise ValueError("there are no tables to unite")
    if len(tables) == 1:
        return tables[0]
    mid = len(tables) // 2
    return union_all(tables[:mid]).unionByName(union_all(tables[mid:]))


def collect_bounded(
    rows: DataFrame, label: str, limit: int = MAX_COLLECTED_ROWS
) -> list[Row]:
    """Collect a small DataFrame, raising instead of truncating if it exceeds ``limit`` rows."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(f"expected at most {limit} {label}")
    return collected


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so it needs no task and Spark knows its size."""
    pa_schema = arrow_schema(schema)
    table = pa.Table.from_pylist(
        [dict(zip(pa_schema.names, row)) for row in rows], pa_schema
    )
    return spark.createDataFrame(table, schema)


def collect_distinct_values(rows: DataFrame, column: str) -> list:
    """Return the sorted distinct values of a low-cardinality column, such as model, run or fold."""
    return sorted(
        row[0] for row in collect_bounded(rows.select(column).distinct(), f"{column}s")
    )


def fingerprint(rows: DataFrame) -> str:
    """Return a short, order-independent content hash of a DataFrame of distinct rows."""
    return rows.selectExpr("hex(xxhash64(count(*), bit_xor(xxhash64(*))))").first()[0]
