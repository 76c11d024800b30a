"""Baseline model: the global mean plus a damped bias per user and per movie (Koren, 2010)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from starcast.columns import MOVIES, PAIR_COLUMNS, USERS, Side
from starcast.functions.stars import clip, number
from starcast.models.alternation import run_alternating_steps, get_layout
from starcast.models.least_squares import LeastSquares, normal_equations
from starcast.models.training import Training, shared
from starcast.operators.keyed import lookup, can_broadcast
from starcast.parallel import run_concurrently
from starcast.scratch import discard, materialize
from starcast.tasks import task_count

# Chaining iterations avoids a write per iteration, but long query plans are slow to optimize.
_SWEEPS_PER_PLAN = 5
_SMALLEST_PART = 50_000
_LARGEST_PART = 4_000_000


@dataclass(frozen=True)
class BiasSettings:
    """Bias model hyperparameters. Damping is a pseudo-count of ratings at the mean for each ID."""

    sweeps: int = 10
    user_damping: float = 15
    movie_damping: float = 10


@dataclass(frozen=True)
class Biases:
    mean: float | None
    users: DataFrame
    movies: DataFrame

    def attach(self, pairs: DataFrame) -> DataFrame:
        """Add ``user_bias`` and ``movie_bias`` columns, defaulting to 0 for unseen IDs."""
        joined = pairs.join(self.users, "user_id", "left").join(
            self.movies, "movie_id", "left"
        )
        bias_exprs = [
            f"coalesce({name}, 0) AS {name}" for name in ("user_bias", "movie_bias")
        ]
        return joined.selectExpr(*pairs.columns, *bias_exprs)

    def estimate(self) -> Column:
        """Return the unclipped estimate. Requires the columns added by ``attach``."""
        return number(self.mean) + col("user_bias") + col("movie_bias")

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add both bias columns and ``prediction``, the estimate clipped to the rating range."""
        return self.attach(pairs).withColumn("prediction", clip(self.estimate()))


@dataclass(frozen=True)
class _DampedBias(LeastSquares):
    """Bias solver that uses the vector (bias, 1), so the normal equations hold all needed sums."""

    size: int = 2
    penalties: tuple[float, ...] = (1.0,)
    mean: float = 0.0
    damping: float = 0.0

    def fit(self, partner_vectors: np.ndarray, stars: np.ndarray) -> np.ndarray:
        return self.solve(
            normal_equations(partner_vectors, stars), partner_vectors.shape[-1]
        )

    def solve(self, equations: np.ndarray, n_ratings: int | np.ndarray) -> np.ndarray:
        partner_bias_sum, count, rating_sum = np.moveaxis(equations[..., 1, :], -1, 0)
        bias = (rating_sum - count * self.mean - partner_bias_sum) / (
            self.damping + count
        )
        return np.stack([bias, np.ones_like(bias)], axis=-1)


@shared
def fit_biases(training: Training, settings: BiasSettings) -> Biases:
    """Fit biases starting from zero. Each iteration updates movie biases, then user biases."""
    mean, user_stats, movie_stats = run_concurrently(
        training.spark,
        lambda: training.mean,
        lambda: training.census(USERS),
        lambda: training.census(MOVIES),
    )
    if settings.sweeps > 0 and training.size and not can_broadcast(movie_stats.n_ids):
        return _fit_in_blocks(training, settings)
    centered = training.ratings.select(
        *PAIR_COLUMNS, (col("rating") - number(mean)).alias("gap")
    )
    # If movie biases can be broadcast and no user is a hot key, partition the ratings by user once.
    # User biases are then co-partitioned with them, and each iteration shuffles only movie sums.
    n_partitions = task_count(
        training.spark, training.size, _SMALLEST_PART, _LARGEST_PART
    )
    has_hot_user = user_stats.most_ratings > training.size / n_partitions
    partition_by_user = can_broadcast(movie_stats.n_ids) and not has_hot_user
    if partition_by_user:
        centered = centered.repartition(n_partitions, "user_id").persist()
        centered.count()

    users = training.users.selectExpr("user_id", "0D AS user_bias")
    movies = training.movies.selectExpr("movie_id", "0D AS movie_bias")
    try:
        for remaining in reversed(range(settings.sweeps)):
            if partition_by_user:
                with_user_bias = centered.join(users.hint("shuffle_hash"), "user_id")
            else:
                with_user_bias = lookup(
                    centered, users, "user_id", n_keys=user_stats.n_ids
                )
            movies = _refit(with_user_bias, MOVIES, settings.movie_damping)
            if remaining % _SWEEPS_PER_PLAN == 0:
                movies = materialize(movies, "movie-biases")
            with_movie_bias = lookup(
                centered, movies, "movie_id", n_keys=movie_stats.n_ids
            )
            users = _refit(with_movie_bias, USERS, settings.user_damping)
        return Biases(mean, materialize(users, "user-biases"), movies)
    finally:
        centered.unpersist()


@shared
def residuals(training: Training, settings: BiasSettings) -> DataFrame:
    """Return the training ratings minus their unclipped baseline estimates."""
    biases = fit_biases(training, settings)
    residual = (col("rating") - biases.estimate()).alias("rating")
    return materialize(
        biases.attach(training.ratings).select(*PAIR_COLUMNS, residual), "residuals"
    )


def predict_baseline(
    training: Training,
    pairs: DataFrame,
    settings: BiasSettings = BiasSettings(),
    explain: bool = False,
) -> DataFrame:
    """Predict the baseline, clipped to the rating range. ``explain`` retains the bias columns."""
    predictions = fit_biases(training, settings).predict(pairs)
    return predictions if explain else predictions.drop("user_bias", "movie_bias")


def _fit_in_blocks(training: Training, settings: BiasSettings) -> Biases:
    """Fit biases on the block layout, without reshuffling the ratings in each iteration.

    With too many movies to broadcast, partial aggregation would barely reduce the shuffle size, and
    joins would shuffle one row per rating in every iteration. Instead, each bias is sent once to
    every block that needs it.
    """
    movie_problem = _DampedBias(mean=training.mean, damping=settings.movie_damping)
    user_problem = _DampedBias(mean=training.mean, damping=settings.user_damping)
    layout = get_layout(training, user_problem.size)
    initial_users = training.users.selectExpr("user_id", "array(0D, 1D) AS features")
    movies = run_alternating_steps(
        layout, MOVIES, initial_users, movie_problem, settings.sweeps - 1, user_problem
    )
    users = run_alternating_steps(layout, USERS, movies, user_problem)
    biases = [
        materialize(
            table.selectExpr(side.key, f"features[0] AS {side.name}_bias"), "biases"
        )
        for side, table in ((USERS, users), (MOVIES, movies))
    ]
    discard(users, movies)
    return Biases(training.mean, *biases)


def _refit(rows: DataFrame, side: Side, damping: float) -> DataFrame:
    bias_expr = f"sum(gap - {side.other.name}_bias) / (double({damping}) + count(*))"
    return rows.groupBy(side.key).agg(expr(f"{bias_expr} AS {side.name}_bias"))
