"""Profiling of rating tables: user and movie statistics, distributions and spammer detection."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    lit,
    percentile,
    percentile_approx,
    stddev_samp,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    var_samp,
    when,
    xxhash64,
)

from starcast.columns import MOVIES, PAIR_COLUMNS, USERS, Side
from starcast.functions.stars import (
    STAR_VALUES,
    histogram_bin,
    round_to_precision,
    star_median,
)
from starcast.operators.normalization import normalize, user_habits
from starcast.operators.ranking import with_position
from starcast.scratch import materialize

# Users and movies with fewer ratings than this count as inactive.
MIN_ACTIVE_RATINGS = 100

# Theta sketches retain 2^14 hashes: exact up to that cardinality, then a standard error under 1%.
_SKETCH_LG_CONFIG_K = 14


@dataclass(frozen=True)
class SpammerRule:
    """Thresholds for flagging users as 'uniform' (low variance) or 'random' (high variance)."""

    min_ratings: int = 10
    uniform_below: float = 0.1
    random_above: float = 2.5

    def kind(self, count_col: str, variance_col: str) -> Column:
        """Return the spammer type, or null if the user is not flagged."""
        variance = round_to_precision(variance_col)
        label = when(variance < self.uniform_below, "uniform")
        label = label.when(variance > self.random_above, "random")
        return when(col(count_col) >= self.min_ratings, label)


def user_stats(ratings: DataFrame) -> DataFrame:
    """Compute each user's rating count, mean, median, variance and deviation."""
    return user_habits(ratings, star_median().alias("median_rating")).selectExpr(
        "user_id",
        "n_ratings",
        "user_mean AS mean_rating",
        "median_rating",
        "user_variance AS variance",
        "deviation",
    )


def movie_stats(ratings: DataFrame) -> DataFrame:
    """Compute each movie's rating count, mean, median and 1-based rank by count."""
    stats = ratings.groupBy("movie_id").agg(
        count("*").alias("n_ratings"),
        avg("rating").alias("mean_rating"),
        star_median().alias("median_rating"),
    )
    ranked = with_position(stats, [desc("n_ratings"), "movie_id"], "position")
    return ranked.selectExpr(*stats.columns, "position + 1 AS popularity_rank")


def matrix_summary(ratings: DataFrame) -> DataFrame:
    """Summarize the matrix's size, bounds, averages and density in one row, in a single pass."""
    marginals = ratings.groupingSets(
        [["user_id"], ["movie_id"], []], *PAIR_COLUMNS
    ).agg(
        expr("count(*) AS n"),
        expr("avg(rating) AS mean"),
        expr("min(rating) AS lowest"),
        expr("max(rating) AS highest"),
        star_median().alias("median"),
    )
    grand_total_filter = "FILTER (WHERE user_id IS NULL AND movie_id IS NULL)"
    return marginals.selectExpr(
        "coalesce(max(n), 0) AS n_ratings",
        "count(user_id) AS n_users",
        "count(movie_id) AS n_movies",
        "min(user_id) AS min_user_id",
        "max(user_id) AS max_user_id",
        "min(movie_id) AS min_movie_id",
        "max(movie_id) AS max_movie_id",
        "min(lowest) AS min_rating",
        "max(highest) AS max_rating",
        f"max(mean) {grand_total_filter} AS mean_rating",
        f"max(median) {grand_total_filter} AS median_rating",
        "avg(mean) FILTER (WHERE user_id IS NOT NULL) AS mean_of_user_means",
        "avg(mean) FILTER (WHERE movie_id IS NOT NULL) AS mean_of_movie_means",
    ).selectExpr(
        "*",
        "try_divide(n_ratings, double(n_users) * n_movies) AS density",
        "try_divide(n_ratings, double(max_user_id) * max_movie_id) AS id_density",
    )


def summarize_participation(
    ratings: DataFrame, min_ratings: int = MIN_ACTIVE_RATINGS
) -> DataFrame:
    """Summarize the distribution of rating counts per id, with one row each for users and movies.

    Exact quartiles need one counter per distinct count; N ratings yield at most about sqrt(2N).
    """
    ids = ratings.selectExpr(
        "stack(2, 'user', user_id, 'movie', movie_id) AS (side, id)"
    )
    counts = ids.groupBy("side", "id").agg(count("*").alias("n")).drop("id")
    sides = ratings.sparkSession.range(1).selectExpr(
        "explode(array('user', 'movie')) AS side", "bigint(NULL) AS n"
    )
    quartiles = percentile("n", [0.25, 0.5, 0.75])
    return (
        counts.unionByName(sides)
        .groupBy("side")
        .agg(
            count("n").alias("n_ids"),
            count_if(col("n") < min_ratings).alias("n_inactive"),
            avg("n").alias("mean"),
            stddev_samp("n").alias("stddev"),
            F.min("n").alias("minimum"),
            quartiles[0].alias("q1"),
            quartiles[1].alias("median"),
            quartiles[2].alias("q3"),
            F.max("n").alias("maximum"),
        )
    )


def find_inactive_ids(
    ratings: DataFrame, side: Side, min_ratings: int = MIN_ACTIVE_RATINGS
) -> DataFrame:
    """Return the user or movie ids with fewer than ``min_ratings`` ratings, with ``n_ratings``."""
    counts = ratings.groupBy(side.key).agg(count("*").alias("n_ratings"))
    return counts.filter(col("n_ratings") < min_ratings)


def detect_spammers(ratings: DataFrame, rule: SpammerRule = SpammerRule()) -> DataFrame:
    """Return users flagged by ``rule``, with their spammer type, rating count, mean and variance."""
    users = ratings.groupBy("user_id").agg(
        count("*").alias("n_ratings"),
        avg("rating").alias("mean_rating"),
        round_to_precision(var_samp("rating")).alias("variance"),
    )
    flagged = users.withColumn("kind", rule.kind("n_ratings", "variance")).dropna(
        subset="kind"
    )
    return flagged.select("user_id", "kind", "n_ratings", "mean_rating", "variance")


def star_histogram(ratings: DataFrame) -> DataFrame:
    """Compute the count and share of each star value, including values with no ratings."""
    count_exprs = ", ".join(
        f"struct({s} AS rating, count_if(rating = {s}) AS n)" for s in STAR_VALUES
    )
    return (
        ratings.selectExpr(f"array({count_exprs}) AS tallies", "count(*) AS total")
        .selectExpr("inline(tallies)", "total")
        .selectExpr("rating", "n", "try_divide(n, total) AS share")
    )


def user_histograms(
    ratings: DataFrame, bins: int = 49, max_variance: float = 2.5
) -> DataFrame:
    """Compute histograms of user variance, rating count and deviation, including empty bins."""
    users = user_habits(ratings)
    bounds = users.selectExpr(
        "max(n_ratings)", "min(deviation)", "max(deviation)"
    ).first()
    max_count, min_deviation, max_deviation = (bound or 0 for bound in bounds)
    binned = users.select(
        histogram_bin("user_variance", 0, max_variance, bins).alias("variance"),
        histogram_bin("n_ratings", 0, max_count, bins).alias("count"),
        histogram_bin("deviation", min_deviation, max_deviation, bins).alias(
            "deviation"
        ),
    )
    counts = (
        binned.unpivot([], binned.columns, "measure", "bin")
        .groupBy("measure", "bin")
        .count()
    )
    all_bins = ratings.sparkSession.range(bins).select(
        explode(lit(binned.columns)).alias("measure"), expr("int(id) AS bin")
    )
    histograms = all_bins.join(counts, ["measure", "bin"], "left")
    return histograms.selectExpr("measure", "bin", "coalesce(count, 0) AS n_users")


def with_dense_indices(ratings: DataFrame) -> DataFrame:
    """Add ``user_index`` and ``movie_index``: contiguous 0-based indices in id order."""
    indexed = materialized = materialize(ratings, "ratings")
    for side in (USERS, MOVIES):
        ids = materialized.select(side.key).distinct()
        indexed = indexed.join(
            with_position(ids, [side.key], f"{side.name}_index"), side.key
        )
    return indexed.select(*ratings.columns, "user_index", "movie_index")


def build_monthly_sketches(events: DataFrame) -> DataFrame:
    """Compute monthly row counts and mergeable theta sketches of users, movies and pairs."""
    period_expr = "format_string('%04d-%02d', year(month), month(month))"
    return (
        events.groupBy(expr("trunc(date(rated_at), 'month') AS month"))
        .agg(
            count("*").alias("n_rows"),
            theta_sketch_agg("user_id", _SKETCH_LG_CONFIG_K).alias("users"),
            theta_sketch_agg("movie_id", _SKETCH_LG_CONFIG_K).alias("movies"),
            theta_sketch_agg(xxhash64(*PAIR_COLUMNS), _SKETCH_LG_CONFIG_K).alias(
                "pairs"
            ),
        )
        .selectExpr(
            f"if(month IS NULL, 'unknown', {period_expr}) AS period", "* EXCEPT (month)"
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Merge sketches from one or more batches to estimate distinct counts per period and 'all'."""
    estimates = [
        theta_sketch_estimate(theta_union_agg(name, _SKETCH_LG_CONFIG_K)).alias(
            f"n_{name}"
        )
        for name in ("users", "movies", "pairs")
    ]
    periods = sketches.withColumn("period", expr("explode(array(period, 'all'))"))
    return periods.groupBy("period").agg(F.sum("n_rows").alias("n_rows"), *estimates)


def approx_rescaled_medians(ratings: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Approximate each movie's median deviation-normalized rating, to within ``rank_error``."""
    materialized = materialize(ratings, "ratings")
    median = percentile_approx("rating", 0.5, round(1 / rank_error))
    by_movie = normalize(materialized, user_habits(materialized)).groupBy("movie_id")
    return by_movie.agg(count("*").alias("n_ratings"), median.alias("median"))
