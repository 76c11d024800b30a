"""Per-user normalization of ratings and denormalization of predictions.

* ``mean``: subtract the user's mean.
* ``variance``: subtract the mean, then divide by the sample variance (not the standard deviation).
* ``deviation``: subtract the user's bias, i.e. the user's mean minus the mean of all user means.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from starcast.functions.stars import number
from starcast.scratch import materialize

_NORMALIZE_EXPRS = {
    "mean": "{value} - {habit}user_mean",
    "variance": "try_divide({value} - {habit}user_mean, {habit}user_variance)",
    "deviation": "{value} - coalesce({habit}deviation, 0)",
}
_DENORMALIZE_EXPRS = {
    "mean": "{value} + {habit}user_mean",
    "variance": "{value} * {habit}user_variance + {habit}user_mean",
    "deviation": "{value} + coalesce({habit}deviation, 0)",
}
METHODS = tuple(_NORMALIZE_EXPRS)


def user_habits(ratings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute ``(user_id, n_ratings, user_mean, user_variance, deviation)`` plus ``extra_aggs``."""
    user_stats = ratings.groupBy("user_id").agg(
        F.expr("count(*) AS n_ratings"),
        F.expr("avg(rating) AS user_mean"),
        F.expr("var_samp(rating) AS user_variance"),
        *extra_aggs,
    )
    return with_deviation(materialize(user_stats, "user-habits"), "user_mean")


def with_deviation(users: DataFrame, mean_col: str) -> DataFrame:
    """Add a ``deviation`` column: the user's mean minus the mean of all user means."""
    mean_of_means = users.agg(avg(mean_col)).first()[0]
    return users.withColumn("deviation", col(mean_col) - number(mean_of_means))


def normalize_column(method: str, value_col: str = "rating", habit: str = "") -> Column:
    """Return an expression that normalizes ``value_col``; requires the ``user_habits`` columns."""
    return F.expr(_NORMALIZE_EXPRS[method].format(value=value_col, habit=habit))


def denormalize_column(
    method: str, value_col: str = "prediction", habit: str = ""
) -> Column:
    """Invert ``normalize_column``. ``habit`` is the prefix of the user stats columns, if any."""
    return F.expr(_DENORMALIZE_EXPRS[method].format(value=value_col, habit=habit))


def normalize(
    ratings: DataFrame, user_stats: DataFrame, method: str = "deviation"
) -> DataFrame:
    """Normalize the ``rating`` column per user."""
    return _transform_with_user_stats(
        ratings, user_stats, "rating", normalize_column(method, habit="_habit_")
    )


def denormalize(
    predictions: DataFrame, user_stats: DataFrame, method: str = "deviation"
) -> DataFrame:
    """Convert the ``prediction`` column back to each user's original rating scale."""
    return _transform_with_user_stats(
        predictions,
        user_stats,
        "prediction",
        denormalize_column(method, habit="_habit_"),
    )


def _transform_with_user_stats(
    df: DataFrame, user_stats: DataFrame, col_name: str, expr: Column
) -> DataFrame:
    prefixed = user_stats.toDF(
        *(c if c == "user_id" else f"_habit_{c}" for c in user_stats.columns)
    )
    return (
        df.join(prefixed, "user_id", "left")
        .withColumn(col_name, expr)
        .select(*df.columns)
    )
