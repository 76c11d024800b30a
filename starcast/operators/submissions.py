"""Validation, comparison and rescaling of submissions.

*Rows* are the raw ``(run_name, id, prediction, row_id)`` records from the files. *Entries* are the
valid, deduplicated rows: the last one per run and pair with a well-formed id and finite prediction.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, expr, isnotnull, when

from starcast.columns import PAIR_COLUMNS
from starcast.functions.pair_ids import parse_pair_id
from starcast.functions.stars import (
    MAX_STARS,
    MIN_STARS,
    clip,
    histogram_bin,
    is_finite,
)
from starcast.operators.keyed import (
    collect_bounded,
    latest_per_key,
    lookup,
    create_small_df,
)
from starcast.scratch import materialize

# A comparison produces one row per pair of runs, so the number of runs is capped.
MAX_COMPARED_RUNS = 500


def parse_submission_entries(raw_df: DataFrame) -> DataFrame:
    """``(run_name, user_id, movie_id, prediction)``."""
    parsed = raw_df.filter(is_finite("prediction")).withColumns(parse_pair_id("id"))
    valid = parsed.dropna(subset="user_id").select(
        "run_name", *PAIR_COLUMNS, "prediction", "row_id"
    )
    return latest_per_key(valid, ["run_name", *PAIR_COLUMNS], "row_id").drop("row_id")


def stretch(entries: DataFrame, factor: float = 1.2) -> DataFrame:
    """Scale predictions around their run's mean and clip to [0, 5]; ``original`` keeps the input."""
    means = entries.groupBy("run_name").agg(avg("prediction").alias("mean"))
    joined = lookup(
        entries.withColumnRenamed("prediction", "original"), means, "run_name"
    )
    scaled = expr("original - mean") * factor + col("mean")
    return joined.withColumn("prediction", clip(scaled, 0, MAX_STARS)).drop("mean")


def prediction_histogram(
    stretched: DataFrame, low: float = -1, high: float = 6, bins: int = 99
) -> DataFrame:
    """Compute per-run histograms of original and stretched predictions, including empty bins."""
    original_bin, stretched_bin = (
        when(col(col_name).between(low, high), histogram_bin(col_name, low, high, bins))
        for col_name in ("original", "prediction")
    )
    counts = stretched.groupBy(
        "run_name", original_bin.alias("before"), stretched_bin.alias("after")
    ).count()
    return (
        counts.withColumn("bin", expr(f"explode(sequence(0, {bins - 1}))"))
        .groupBy("run_name", "bin")
        .agg(
            expr("sum(if(before = bin, count, 0)) AS n_original"),
            expr("sum(if(after = bin, count, 0)) AS n_stretched"),
        )
    )


def compare(entries: DataFrame) -> DataFrame:
    """Compute the overlap and absolute prediction differences for each pair of runs."""
    entries = materialize(entries, "entries")
    run_counts = sorted(
        collect_bounded(entries.groupBy("run_name").count(), "runs", MAX_COMPARED_RUNS)
    )
    run_pairs = create_small_df(
        entries.sparkSession,
        [(*left, *right) for left, right in combinations(run_counts, 2)],
        "run_a string, n_a bigint, run_b string, n_b bigint",
    )
    left = entries.selectExpr(*PAIR_COLUMNS, "run_name AS run_a", "prediction AS a")
    right = entries.selectExpr(*PAIR_COLUMNS, "run_name AS run_b", "prediction AS b")
    diff_stats = (
        left.join(right, PAIR_COLUMNS)
        .filter("run_a < run_b")
        .groupBy("run_a", "run_b")
        .agg(
            expr("count(*) AS n_both"),
            expr("min(abs(a - b)) AS min_diff"),
            expr("avg(abs(a - b)) AS mean_diff"),
            expr("max(abs(a - b)) AS max_diff"),
        )
    )
    report = run_pairs.join(diff_stats, ["run_a", "run_b"], "left").fillna(0, "n_both")
    return report.selectExpr(
        "run_a",
        "run_b",
        "n_both",
        "n_a - n_both AS n_only_a",
        "n_b - n_both AS n_only_b",
        "min_diff",
        "mean_diff",
        "max_diff",
    )


def check(raw_df: DataFrame, expected_pairs: DataFrame) -> DataFrame:
    """Count each run's invalid and duplicate rows and out-of-range, extra and missing entries."""
    expected_pairs = materialize(
        expected_pairs.selectExpr(*PAIR_COLUMNS, "true AS is_wanted"), "wanted"
    )
    valid_row_id = when(is_finite("prediction") & isnotnull("user_id"), col("row_id"))
    # Malformed ids parse to a null pair, so they form a single group per run.
    pair_stats = (
        raw_df.withColumns(parse_pair_id("id"))
        .withColumn("finite_row", valid_row_id)
        .groupBy("run_name", *PAIR_COLUMNS)
        .agg(
            expr("count(*) AS n"),
            expr("count(finite_row) AS n_finite"),
            expr("max_by(prediction, finite_row) AS entry"),
        )
    )
    return (
        pair_stats.join(expected_pairs, PAIR_COLUMNS, "left")
        .groupBy("run_name")
        .agg(
            expr("sum(n) AS n_rows"),
            expr("sum(if(user_id IS NULL, n, 0)) AS n_bad_id"),
            expr("sum(if(user_id IS NULL, 0, n - n_finite)) AS n_bad_value"),
            expr("sum(n_finite) - count(entry) AS n_repeated"),
            expr("count(entry) AS n_entries"),
            expr(
                f"count_if(entry NOT BETWEEN {MIN_STARS} AND {MAX_STARS}) AS n_out_of_range"
            ),
            expr("count_if(entry IS NOT NULL AND is_wanted IS NULL) AS n_unwanted"),
            expr(
                f"{expected_pairs.count()} - count_if(entry IS NOT NULL AND is_wanted) AS n_missing"
            ),
        )
    )
