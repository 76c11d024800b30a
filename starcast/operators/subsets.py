"""Dense corners of the rating matrix, for quick trials."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc, broadcast, desc, explode, lit, row_number

from starcast.operators.ranking import with_position

# The kept ids are broadcast, so their number is limited.
MAX_SUBSET_IDS = 100_000


def dense_subsets(ratings: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """For each size n, the ratings of the n most rated movies by their n most active raters.

    Adds ``n``, ``user_rank`` and ``movie_rank``. Ranks count from 1; ties go to the smaller id.
    """
    if sum(sizes) > MAX_SUBSET_IDS:
        raise ValueError(
            f"the sizes of trial data sets may add up to {MAX_SUBSET_IDS} at most"
        )
    top = (
        ratings.groupBy("movie_id")
        .count()
        .orderBy(*_order_by_count("movie_id"))
        .limit(max(sizes))
    )
    movies = (
        with_position(top, _order_by_count("movie_id"), "position")
        .selectExpr("movie_id", "position + 1 AS movie_rank")
        .withColumn("n", explode(lit(sorted(set(sizes)))))
        .filter("movie_rank <= n")
    )
    of_kept_movies = ratings.join(broadcast(movies), "movie_id")
    by_activity = Window.partitionBy("n").orderBy(*_order_by_count("user_id"))
    users = (
        of_kept_movies.groupBy("n", "user_id")
        .count()
        .select("n", "user_id", row_number().over(by_activity).alias("user_rank"))
        # The constant bound lets each task cut its own users down before the ranking shuffle.
        .filter(f"user_rank <= {max(sizes)} AND user_rank <= n")
    )
    return of_kept_movies.join(broadcast(users), ["n", "user_id"])


def _order_by_count(key: str) -> list[Column]:
    return [desc("count"), asc(key)]
