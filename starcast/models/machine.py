"""Second-order factorisation machines (Rendle, 2010) with parameters stored in tables keyed by id.

With only user and movie features, the model reduces to biased matrix factorisation, so both are
implemented here and trained with SGD. With context features, training uses full-batch gradients.
The intercept is the training mean. Unseen ids contribute nothing to a prediction.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, coalesce, col, count, expr

from starcast.columns import MOVIES, Side
from starcast.functions.stars import clip, number
from starcast.functions.vectors import dot
from starcast.models.cells import Schedule
from starcast.models.starts import uniform_init
from starcast.models.stratified import TrainingPlan, Vectors, by_descent
from starcast.models.synchronous import DescentSettings, Field, fit_full_batch
from starcast.models.training import Training
from starcast.operators.history import with_previous_movie
from starcast.scratch import materialize
from starcast.session import freeing_shuffles

ID_FIELDS = (Field("user_id"), Field("movie_id"))
# Context features are largely redundant with the ids, so they are regularised more strongly.
_ID_PENALTY, _CONTEXT_PENALTY = 1, 50
_CONTEXT_FIELDS = (
    Field("user_id", penalty=_ID_PENALTY),
    Field("movie_id", penalty=_ID_PENALTY),
    Field("movie_id", pooled=True, penalty=_CONTEXT_PENALTY),
    Field("previous_key", weight="previous_weight", penalty=_CONTEXT_PENALTY),
    Field("time_key", weight="time_weight", penalty=_CONTEXT_PENALTY),
)


@dataclass(frozen=True)
class FmSettings:
    """Hyperparameters for a factorisation machine.

    The learning rate warms up from ``step`` to ``peak_step`` over the first fifth of the epochs,
    then decays back. Vectors are initialised uniformly within +/- ``start_spread``, biases to 0.
    """

    size: int
    passes: int
    step: float
    peak_step: float
    penalty: float
    start_spread: float = 0.02
    seed: int = 0

    def steps(self) -> list[float]:
        last_epoch = self.passes - 1
        knots = [0, max(1, last_epoch / 5), max(2, last_epoch)], [
            self.step,
            self.peak_step,
            self.step,
        ]
        return np.interp(range(self.passes), *knots).tolist()

    def first_vectors(self, field_index: int, ids: np.ndarray) -> np.ndarray:
        return (
            2 * uniform_init(ids, self.size, self.seed + field_index) - 1
        ) * self.start_spread


BIASED_MF = FmSettings(size=100, passes=30, step=0.001, peak_step=0.001, penalty=0.001)
FM = FmSettings(size=20, passes=40, step=0.001, peak_step=0.04, penalty=0.06)
# These learning rates are for Adam, with one full-batch update per epoch.
CONTEXT_FM = FmSettings(
    size=8, passes=20, step=0.04, peak_step=0.25, penalty=0.05, start_spread=0.05
)


@dataclass(frozen=True)
class FactorizationMachine:
    """A fitted model. Each table's ``features`` column holds the latent vector, then the bias.

    A pooled field is averaged over each user's rows in ``histories``.
    """

    intercept: float | None
    size: int
    tables: dict[Field, DataFrame]
    histories: DataFrame | None = None

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``prediction``, clipped to the rating range, to rows with the fields' columns."""
        joined, terms, weights = rows, [], {}
        for index, (field, table) in enumerate(self.tables.items()):
            name = f"_field_{index}"
            if field.pooled:
                table = self._pooled(field, table).toDF(
                    "user_id", name, f"{name}_within"
                )
                joined = joined.join(table, "user_id", "left")
                terms.append(col(f"{name}_within"))
            else:
                joined = joined.join(table.toDF(field.key, name), field.key, "left")
            weights[name] = col(field.weight) if field.weight else number(1)
            terms.append(weights[name] * col(name)[self.size])
        for a, b in combinations(weights, 2):
            terms.append(weights[a] * weights[b] * dot(a, b, self.size))
        estimate = sum(
            (coalesce(term, number(0)) for term in terms), number(self.intercept)
        )
        return joined.withColumn("prediction", estimate).select(
            *rows.columns, clip("prediction").alias("prediction")
        )

    def _pooled(self, field: Field, table: DataFrame) -> DataFrame:
        """Return each user's mean-pooled parameters and the within-field interaction term."""
        mean = array(*(avg(col("features")[i]) for i in range(self.size + 1)))
        self_interaction = avg(dot("features", "features", self.size)) / count("*")
        joined = self.histories.join(table, field.key)
        users = joined.groupBy("user_id").agg(
            mean.alias("mean"), self_interaction.alias("own_squares")
        )
        interaction = (dot("mean", "mean", self.size) - col("own_squares")) / 2
        return materialize(
            users.select("user_id", "mean", interaction.alias("within")), "histories"
        )


@by_descent
def predict_by_ids(training: Training, settings: FmSettings) -> TrainingPlan:
    """Predict with a model over user and movie ids only, such as ``BIASED_MF`` or ``FM``."""

    def init_vectors(side: Side, ids: np.ndarray, means: np.ndarray) -> np.ndarray:
        return settings.first_vectors(int(side == MOVIES), ids)

    def predict(vectors: Vectors, pairs: DataFrame) -> DataFrame:
        return FactorizationMachine(
            training.mean, settings.size, dict(zip(ID_FIELDS, vectors))
        ).predict(pairs)

    learning_rates = [[rate] for rate in settings.steps()]
    intercept = training.mean or 0.0
    schedule = Schedule(
        settings.size,
        learning_rates,
        init_vectors,
        intercept,
        settings.penalty,
        settings.seed,
    )
    return TrainingPlan(schedule, predict)


def predict_in_context(
    training: Training,
    pairs: DataFrame,
    settings: FmSettings = CONTEXT_FM,
    shards: int | None = None,
) -> DataFrame:
    """Predict with context features: the user's rated movies, the time and the previous movie.

    Training ratings need ``rating_id`` and ``rated_at``; pairs need ``rated_at``. Adds
    ``prediction``, ``n_history`` and ``previous_movie_id``. Results do not depend on ``shards``.
    """
    time_feature = _time_feature(training.ratings)

    def add_context_features(rows: DataFrame) -> DataFrame:
        # A missing value gets a placeholder key so that it can be routed, with a weight of 0.
        return with_previous_movie(rows, training.ratings).select(
            "*",
            expr("coalesce(previous_movie_id, movie_id) AS previous_key"),
            expr("double(previous_movie_id IS NOT NULL) AS previous_weight"),
            expr("0L AS time_key"),
            time_feature.alias("time_weight"),
        )

    def init_params(field_index: int, ids: np.ndarray) -> np.ndarray:
        return np.pad(settings.first_vectors(field_index, ids), [(0, 0), (0, 1)])

    intercept = training.mean or 0.0
    descent_settings = DescentSettings(
        settings.size, settings.steps(), init_params, intercept, settings.penalty
    )
    with freeing_shuffles(training.spark):
        examples = add_context_features(training.ratings).drop(
            "rating_id", "rated_at", "previous_movie_id"
        )
        examples = materialize(examples, "examples")
        tables = fit_full_batch(
            examples, training.size, _CONTEXT_FIELDS, descent_settings, shards
        )
    model = FactorizationMachine(training.mean, settings.size, tables, training.ratings)
    counts = training.users.selectExpr("user_id", "n_ratings AS n_history")
    rows = model.predict(materialize(add_context_features(pairs), "described-pairs"))
    rows = rows.join(counts, "user_id", "left").fillna(0, "n_history")
    return rows.select(*pairs.columns, "n_history", "previous_movie_id", "prediction")


def _time_feature(ratings: DataFrame) -> Column:
    """Min-max scale ``rated_at`` to [-0.5, 0.5] over the training period, or 0 if unknown."""
    seconds = "timestampdiff(SECOND, TIMESTAMP_NTZ '1970-01-01 00:00:00', rated_at)"
    min_ts, max_ts = ratings.selectExpr(f"min({seconds})", f"max({seconds})").first()
    if min_ts == max_ts:
        return number(0)
    return coalesce(
        clip((expr(seconds) - min_ts) / (max_ts - min_ts), 0, 1) - 0.5, number(0)
    )
