"""Exact row numbers and medians without sorting an entire table or group in a single task."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    expr,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    shiftright,
    xxhash64,
)

from starcast.operators.keyed import lookup, create_small_df
from starcast.scratch import materialize

# monotonically_increasing_id stores the row number in this many low bits, below the partition id.
_ROW_BITS = 33
_MIN_BANDS = 2
_NUM_SALTS = 256


def with_position(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global 0-based row number in the given sort order.

    Rows are range-partitioned and numbered per partition; only the partition sizes are collected.
    """
    sorted_df = materialize(
        df.orderBy(*order_by).withColumn("_serial", monotonically_increasing_id()),
        "positions",
    ).withColumn("_range", shiftright("_serial", _ROW_BITS))
    partition_sizes = dict(sorted(sorted_df.groupBy("_range").count().collect()))
    starts = accumulate(partition_sizes.values(), initial=0)
    offsets = create_small_df(
        df.sparkSession,
        [
            (pid, start - (pid << _ROW_BITS))
            for pid, start in zip(partition_sizes, starts)
        ],
        "_range bigint, _shift bigint",
    )
    joined = sorted_df.join(broadcast(offsets), "_range")
    return joined.select(*df.columns, expr("_serial + _shift").alias(output_col))


def with_group_position(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str]
) -> DataFrame:
    """Add a 0-based ``position`` per group and ``group_size``. Large groups span partitions."""
    numbered = with_position(df, [group_col, *order_by], "_overall")
    group_stats = numbered.groupBy(group_col).agg(
        F.min("_overall").alias("_first"), count("*").alias("group_size")
    )
    joined = numbered.join(materialize(group_stats, "groups"), group_col)
    return joined.selectExpr(*df.columns, "_overall - _first AS position", "group_size")


def top_k(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top k rows per group with a 1-based ``rank``. ``order_by`` must break all ties."""

    def limit_per_group(input_df: DataFrame, *keys: Column | str) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return input_df.withColumn("rank", rank).filter(f"rank <= {k}")

    # Spark only limits groups before the shuffle up to this threshold; above it, use a salted pass.
    if k > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        hash_cols = [name for name, dtype in df.dtypes if dtype != "double"]
        df = limit_per_group(
            df, *group_cols, pmod(xxhash64(*hash_cols), lit(_NUM_SALTS))
        )
    return limit_per_group(df, *group_cols)


def grouped_median(
    df: DataFrame, group_col: str, value_col: str, row_count: int = 0
) -> DataFrame:
    """Compute the exact ``median`` per group for a materialized table of rating-scale real values.

    A histogram locates the one or two bins containing each group's median, and only the distinct
    values in those bins are sorted. A larger ``row_count`` gives narrower bins.
    """
    bins_per_star = _MIN_BANDS + math.isqrt(row_count) // 256
    binned = df.select(
        group_col, value_col, floor(col(value_col) * bins_per_star).alias("band")
    )
    contains_median = "2 * below <= size AND size <= 2 * (below + n)"

    group_window = Window.partitionBy(group_col)
    median_bins = (
        binned.groupBy(group_col, "band")
        .agg(count("*").alias("n"))
        .withColumn("below", F.sum("n").over(group_window.orderBy("band")) - col("n"))
        .withColumn("size", F.sum("n").over(group_window))
        .filter(contains_median)
        .drop("n")
    )
    bin_window = Window.partitionBy(group_col, "band").orderBy(value_col)
    return (
        lookup(binned, median_bins, [group_col, "band"], "inner")
        .groupBy(*median_bins.columns, value_col)
        .agg(count("*").alias("n"))
        .withColumn("below", expr("below - n") + F.sum("n").over(bin_window))
        .filter(contains_median)
        .groupBy(group_col)
        .agg(avg(value_col).alias("median"))
    )


def mark_best(
    scores: DataFrame, order_by: Sequence[Column | str], *group_cols: str
) -> DataFrame:
    """Set ``is_best`` on each group's top row in a report with one row per hyperparameter setting.

    The first ``order_by`` key is the error metric; a row with a null error is never marked best.
    """
    error, *tiebreakers = [
        col(key) if isinstance(key, str) else key for key in order_by
    ]
    window = Window.partitionBy(*group_cols, error.isNull()).orderBy(
        error, *tiebreakers
    )
    return scores.withColumn(
        "is_best", (row_number().over(window) == 1) & error.isNotNull()
    )
