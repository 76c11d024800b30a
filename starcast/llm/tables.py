"""Helpers to load corpus tables, materialize intermediates and avoid shuffling text in joins."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    count,
    lit,
    map_entries,
    octet_length,
    sha2,
    struct,
    unhex,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from starcast.operators.keyed import can_broadcast
from starcast.scratch import materialize
from starcast.session import apply_runtime_defaults
from starcast.sources.tables import get_table_path

MAX_BROADCAST_BYTES = 64 << 20
# Bytes Spark reserves per field: a fixed-width value, or a variable-length value's offset and size.
_SLOT_BYTES = 8
_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table from ``data_dir`` with all its columns, without enforcing a schema."""
    apply_runtime_defaults(spark)
    return spark.read.parquet(get_table_path(data_dir, name))


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` in the shared checkpoint directory and delete upstream shuffle files."""
    conf = rows.sparkSession.conf
    previous = conf.get(_FREE_SHUFFLES)
    conf.set(_FREE_SHUFFLES, "true")
    try:
        return materialize(rows, label)
    finally:
        conf.set(_FREE_SHUFFLES, previous)


def text_digest() -> Column:
    """Return the SHA-256 of the ``text`` column, used in place of the text in narrow tables."""
    return unhex(sha2("text", 256))


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``rows``."""
    existing = {name.lower() for name in rows.columns}
    name = f"_{base_name}"
    while name in existing:
        name = f"_{name}"
    return name


def with_struct_fields(
    rows: DataFrame, struct_col: Column, names: Sequence[str]
) -> DataFrame:
    """Add the named struct fields as columns, replacing existing columns of the same name."""
    temp_col = unique_column_name(rows, "record")
    fields = {name: col(temp_col)[name] for name in names}
    return rows.withColumn(temp_col, struct_col).withColumns(fields).drop(temp_col)


def fits_broadcast(table: DataFrame) -> bool:
    """Check whether a materialized table's row count and in-memory size allow broadcasting it."""
    row_bytes = _estimate_bytes(col("row"), table.schema)
    n_rows, n_bytes = (
        table.select(struct("*").alias("row")).agg(count("*"), F.sum(row_bytes)).first()
    )
    return can_broadcast(n_rows) and (n_bytes or 0) <= MAX_BROADCAST_BYTES


def attach(rows: DataFrame, table: DataFrame, **keys: Column) -> DataFrame:
    """Left join the non-key columns of a narrow, materialized ``table`` onto ``rows``.

    Each keyword maps a join key column of ``table`` to an expression over ``rows``. The join is
    null-safe, and unmatched rows get nulls. The table is broadcast if both its row count and its
    size are small enough, which avoids shuffling ``rows``. Otherwise both sides are shuffled and
    Spark splits the skewed keys.
    """
    temp_col = unique_column_name(rows, "attached")
    lookup_df = table.select(struct("*").alias(temp_col))
    if fits_broadcast(table):
        lookup_df = broadcast(lookup_df)
    else:
        # Force a sort-merge join, or Spark would broadcast a large table whose files compress well.
        lookup_df = lookup_df.hint("merge")
    conditions = [value.eqNullSafe(col(temp_col)[name]) for name, value in keys.items()]
    fields = {name: col(temp_col)[name] for name in table.columns if name not in keys}
    joined = rows.join(
        lookup_df, reduce(lambda acc, cond: acc & cond, conditions), "left"
    )
    return joined.withColumns(fields).drop(temp_col)


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    """Estimate a value's in-memory size, which cannot be inferred from compressed file size."""
    slot = lit(_SLOT_BYTES).cast("bigint")
    match kind:
        case StringType() | BinaryType():
            size = slot + octet_length(value)
        case ArrayType(elementType=element_type):
            size = aggregate(
                value, 2 * slot, lambda acc, x: acc + _estimate_bytes(x, element_type)
            )
        case MapType(keyType=key_type, valueType=value_type):
            entry_type = StructType().add("key", key_type).add("value", value_type)
            size = _estimate_bytes(map_entries(value), ArrayType(entry_type))
        case StructType():
            size = sum(
                (_estimate_bytes(value[field.name], field.dataType) for field in kind),
                slot,
            )
        case _:
            return slot
    return coalesce(size, slot)
