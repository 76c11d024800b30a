"""A training set and the cached statistics that its models share."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps
from typing import NamedTuple, TypeVar

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import coalesce, expr
from pyspark.sql.types import IntegralType

from starcast.columns import USERS, Side
from starcast.functions.stars import MAX_STARS, MIN_STARS, number, star_median
from starcast.operators.normalization import normalize, denormalize, user_habits
from starcast.scratch import lasting_tables, materialize

Fitted = TypeVar("Fitted")
Predictor = Callable[..., DataFrame]


def shared(fit: Callable[..., Fitted]) -> Callable[..., Fitted]:
    """Memoize ``fit(training, ...)`` per training set and arguments. Thread-safe."""

    @wraps(fit)
    def memoized(training: Training, *args: object) -> Fitted:
        key = (fit, args)
        with training.locks.setdefault(key, threading.Lock()), lasting_tables():
            if key not in training.fitted:
                training.fitted[key] = fit(training, *args)
        return training.fitted[key]

    return memoized


@contextmanager
def shared_while_used(
    training: Training,
    make: Callable[..., Fitted],
    *args: object,
    free: Callable[[Fitted], None],
) -> Iterator[Fitted]:
    """Like ``shared``, but reference-counted for large resources: the last user to exit frees it."""
    key = (make, args)
    lock = training.locks.setdefault(key, threading.Lock())
    with lock, lasting_tables():
        resource, ref_count = training.fitted.get(key) or (make(training, *args), 0)
        training.fitted[key] = resource, ref_count + 1
    try:
        yield resource
    finally:
        with lock:
            _, ref_count = training.fitted.pop(key)
            if ref_count > 1:
                training.fitted[key] = resource, ref_count - 1
            else:
                free(resource)


class SideStats(NamedTuple):
    """The number of distinct ids on one side and the maximum number of ratings per id."""

    n_ids: int
    most_ratings: int


class MovieMeans(NamedTuple):
    """Fallback predictions for a factor model: ``(movie_id, movie_mean)`` and the global mean."""

    movies: DataFrame
    overall: float | None

    def or_movie_mean(self, pairs: DataFrame, estimate: Column) -> DataFrame:
        """Set ``prediction`` to the estimate, falling back to the movie mean, then the global mean."""
        means = self.movies.selectExpr("movie_id", "movie_mean AS _movie_mean")
        prediction = coalesce(estimate, "_movie_mean", number(self.overall))
        predictions = pairs.join(means, "movie_id", "left").withColumn(
            "prediction", prediction
        )
        return predictions.drop("_movie_mean")


class Training:
    """Ratings ``(user_id, movie_id, rating)`` with one row per pair, from a materialized table.

    Every statistic is computed on first use and cached, so all models on one training set share a
    single computation of the means, deviations and biases.
    """

    def __init__(self, ratings: DataFrame):
        self.ratings = ratings
        self.spark = ratings.sparkSession
        self.fitted: dict[tuple, object] = {}
        self.locks: dict[tuple, threading.Lock] = {}

    @classmethod
    def of(cls, ratings: DataFrame) -> Training:
        """Materialize ratings that are expensive to recompute and wrap them in a training set."""
        return cls(materialize(ratings, "training"))

    @property
    def size(self) -> int:
        return self._summary().size

    @property
    def mean(self) -> float | None:
        """The mean of all ratings; None if there are none."""
        return self._summary().mean

    @property
    def in_whole_stars(self) -> bool:
        """Whether all ratings are integers on the star scale, so that ``star_median`` is exact."""
        is_integral = isinstance(self.ratings.schema["rating"].dataType, IntegralType)
        return is_integral and not self._summary().off_scale

    @property
    def star_median(self) -> float | None:
        return self._summary().star_median

    @property
    @shared
    def users(self) -> DataFrame:
        """Per-user statistics: the columns of ``user_habits`` plus ``star_median``."""
        return user_habits(self.ratings, star_median().alias("star_median"))

    @property
    @shared
    def movies(self) -> DataFrame:
        """Per-movie statistics: ``(movie_id, n_ratings, movie_mean, star_median)``."""
        stats = self.ratings.groupBy("movie_id").agg(
            expr("count(*) AS n_ratings"),
            expr("avg(rating) AS movie_mean"),
            star_median().alias("star_median"),
        )
        return materialize(stats, "movie-stats")

    def of_side(self, side: Side) -> DataFrame:
        """Return the statistics for the given side: ``users`` or ``movies``."""
        return self.users if side == USERS else self.movies

    @shared
    def census(self, side: Side) -> SideStats:
        stats = self.of_side(side).selectExpr("count(*)", "coalesce(max(n_ratings), 0)")
        return SideStats(*stats.first())

    @property
    @shared
    def rescaled(self) -> Training:
        """The training set normalized by subtracting each user's deviation from their ratings."""
        return Training.of(normalize(self.ratings, self.users))

    def or_movie_mean(self, pairs: DataFrame, estimate: Column) -> DataFrame:
        return MovieMeans(self.movies, self.mean).or_movie_mean(pairs, estimate)

    @shared
    def _summary(self) -> Row:
        return self.ratings.agg(
            expr("count(*) AS size"),
            expr("avg(rating) AS mean"),
            expr(
                f"count_if(rating NOT BETWEEN {MIN_STARS} AND {MAX_STARS}) AS off_scale"
            ),
            star_median().alias("star_median"),
        ).first()


def rescaled(predict: Predictor) -> Predictor:
    """Wrap a predictor to run on normalized ratings and add each user's deviation back.

    Any clipping is left to the wrapped predictor; the denormalized result is not clipped again.
    """

    @wraps(predict)
    def predict_rescaled(
        training: Training, pairs: DataFrame, **parameters: object
    ) -> DataFrame:
        return denormalize(
            predict(training.rescaled, pairs, **parameters), training.users
        )

    return predict_rescaled
