"""Twelve scorers that require no fitting, each a sum of means, medians and user deviations."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
    when,
)

from starcast.columns import MOVIES, USERS, Side
from starcast.functions.stars import number, rmse
from starcast.models.training import Training, shared
from starcast.operators.keyed import lookup
from starcast.operators.normalization import normalize_column, denormalize_column
from starcast.operators.profiling import MIN_ACTIVE_RATINGS, SpammerRule
from starcast.operators.ranking import grouped_median
from starcast.parallel import map_concurrently, run_concurrently
from starcast.scratch import materialize

# The terms summed by each scorer. "level" statistics use ratings with the user deviation removed.
# The rescaled variant of a scorer that already includes the deviation adds it twice.
DIRECT_MODELS = {
    "global_mean": ("global_mean",),
    "global_median": ("global_median",),
    "user_mean": ("user_mean",),
    "user_median": ("user_median",),
    "movie_mean": ("movie_mean",),
    "movie_median": ("movie_median",),
    "movie_mean_rescaled": ("level_mean", "deviation"),
    "movie_median_rescaled": ("level_median", "deviation"),
    "movie_mean_deviation_user": ("movie_mean", "deviation"),
    "movie_median_deviation_user": ("movie_median", "deviation"),
    "movie_mean_deviation_user_rescaled": ("level_mean", "deviation", "deviation"),
    "movie_median_deviation_user_rescaled": ("level_median", "deviation", "deviation"),
}


class _Term(NamedTuple):
    """A per-user or per-movie statistic with a fallback value. Constant terms have no ``side``."""

    fallback: float | None
    side: Side | None = None
    table: DataFrame | None = None
    column: str = ""


def add_direct_scores(
    training: Training,
    pairs: DataFrame,
    models: Sequence[str],
    deviations: DataFrame | None = None,
) -> DataFrame:
    """Add one score column per model to ``pairs``, joining each shared statistic only once.

    ``deviations`` is an optional materialized ``(user_id, deviation)`` table that replaces the
    training set's values in the ``deviation`` term.
    """
    builders = _term_builders(training, deviations)
    names = sorted({name for model in models for name in DIRECT_MODELS[model]})
    terms = dict(
        zip(
            names,
            map_concurrently(training.spark, lambda name: builders[name](), names),
        )
    )

    joined = pairs
    for side in (MOVIES, USERS):
        columns_by_table: dict[DataFrame, list[str]] = {}
        for name, term in terms.items():
            if term.side == side:
                columns_by_table.setdefault(term.table, []).append(
                    f"{term.column} AS _{name}"
                )
        for table, columns in columns_by_table.items():
            joined = joined.join(table.selectExpr(side.key, *columns), side.key, "left")

    term_columns = {
        name: (
            coalesce(f"_{name}", number(term.fallback))
            if term.side
            else number(term.fallback)
        )
        for name, term in terms.items()
    }
    scores = []
    for model in models:
        first, *rest = (term_columns[name] for name in DIRECT_MODELS[model])
        scores.append(sum(rest, first).alias(model))
    return joined.select(*pairs.columns, *scores)


def predict_direct(training: Training, pairs: DataFrame, scorer: str) -> DataFrame:
    """Predict ratings with one of ``DIRECT_MODELS``. Predictions are not clipped."""
    return add_direct_scores(training, pairs, [scorer]).withColumnRenamed(
        scorer, "prediction"
    )


def add_denormalised_movie_means(
    training: Training, pairs: DataFrame, methods: Sequence[str]
) -> DataFrame:
    """Add ``by_<method>``: the movie's mean normalized rating, denormalized to the user's scale.

    The mean defaults to 0 for movies without normalized ratings. The result is null for users
    without the required statistics.
    """
    user_stats = training.users.select(
        "user_id", "user_mean", "user_variance", "deviation"
    )
    movie_means = (
        training.ratings.join(user_stats, "user_id")
        .groupBy("movie_id")
        .agg(*(avg(normalize_column(method)).alias(f"_{method}") for method in methods))
    )
    scores = [
        denormalize_column(m, f"coalesce(_{m}, 0)").alias(f"by_{m}") for m in methods
    ]
    joined = lookup(pairs, movie_means, "movie_id").join(user_stats, "user_id", "left")
    return joined.select(*pairs.columns, *scores)


def evaluate_user_filters(
    training: Training,
    held_out: DataFrame,
    rule: SpammerRule = SpammerRule(),
    min_active_ratings: int = MIN_ACTIVE_RATINGS,
) -> DataFrame:
    """Compute the held-out RMSE of the movie mean under three training user filters.

    The variants use all users, exclude spammers, or exclude inactive users. They are computed as
    columns of the same aggregations, so they share each table scan.
    """
    filters = {
        "all": lit(True),
        "no_spammers": rule.kind("n_ratings", "user_variance").isNull(),
        "no_inactive": col("n_ratings") >= min_active_ratings,
    }
    filtered_counts = {
        name: when(condition, col("n_ratings")) for name, condition in filters.items()
    }
    stats = training.users.agg(
        *(
            struct(
                count(n).alias("users"),
                coalesce(F.sum(n), lit(0)).alias("ratings"),
                (F.sum(n * col("user_mean")) / F.sum(n)).alias("mean"),
            ).alias(name)
            for name, n in filtered_counts.items()
        )
    ).first()
    movie_means = (
        training.ratings.join(training.users, "user_id")
        .groupBy("movie_id")
        .agg(
            *(
                avg(when(condition, col("rating"))).alias(name)
                for name, condition in filters.items()
            )
        )
    )
    variants = [
        struct(
            lit(name).alias("variant"),
            lit(stats[name].users).cast("bigint").alias("n_users"),
            lit(stats[name].ratings).cast("bigint").alias("n_train"),
            count("*").alias("n_test"),
            rmse(coalesce(name, number(stats[name].mean))).alias("rmse"),
        )
        for name in filters
    ]
    metrics = lookup(held_out, movie_means, "movie_id").agg(
        array(*variants).alias("variants")
    )
    return metrics.select(inline("variants"))


def _term_builders(
    training: Training, deviations: DataFrame | None
) -> dict[str, Callable[[], _Term]]:
    return {
        "global_mean": lambda: _Term(training.mean),
        "global_median": lambda: _Term(_global_median(training)),
        "user_mean": lambda: _mean_term(training, USERS),
        "user_median": lambda: _median_term(training, USERS),
        "movie_mean": lambda: _mean_term(training, MOVIES),
        "movie_median": lambda: _median_term(training, MOVIES),
        "level_mean": lambda: _mean_term(training.rescaled, MOVIES),
        "level_median": lambda: _median_term(training.rescaled, MOVIES),
        "deviation": lambda: _Term(
            0.0,
            USERS,
            training.users if deviations is None else deviations,
            "deviation",
        ),
    }


def _mean_term(training: Training, side: Side) -> _Term:
    mean, stats = run_concurrently(
        training.spark, lambda: training.mean, lambda: training.of_side(side)
    )
    return _Term(mean, side, stats, f"{side.name}_mean")


@shared
def _median_term(training: Training, side: Side) -> _Term:
    if training.in_whole_stars:
        return _Term(training.mean, side, training.of_side(side), "star_median")
    medians = grouped_median(training.ratings, side.key, "rating", training.size)
    return _Term(training.mean, side, materialize(medians, "medians"), "median")


@shared
def _global_median(training: Training) -> float | None:
    if training.in_whole_stars or not training.size:
        return training.star_median
    single_group = training.ratings.withColumn("everyone", lit(0))
    return (
        grouped_median(single_group, "everyone", "rating", training.size).first().median
    )
