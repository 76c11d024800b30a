"""Matrix factorisation by SGD with step size decay, without biases or regularization."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, concat, explode, expr, flatten, lit

from starcast.columns import MOVIES, PAIR_COLUMNS, USERS, Side
from starcast.functions.arrays import iter_slices
from starcast.functions.stars import rmse
from starcast.functions.vectors import dot
from starcast.models.cells import Schedule
from starcast.models.factors import Factors
from starcast.models.starts import uniform_init
from starcast.models.stratified import (
    TrainingPlan,
    Vectors,
    by_descent,
    descend,
    iter_sgd_passes,
    trial_capacity,
)
from starcast.models.training import Training
from starcast.parallel import map_concurrently
from starcast.session import freeing_shuffles

log = logging.getLogger(__name__)

DEFAULT_STEP_SIZE = 0.004
INIT_METHODS = ("global_mean", "user_mean")

_INIT_NOISE = 0.001


@dataclass(frozen=True)
class SgdSettings:
    """SGD hyperparameters. The step size is divided by ``decay`` before each pass.

    ``start`` selects the initialization. With ``global_mean``, all entries are equal and every
    initial prediction is the global mean. With ``user_mean``, the first entries yield the user's
    mean and the rest are small random noise.
    """

    size: int = 20
    passes: int = 20
    decay: float = 1.2
    start: str = "global_mean"
    seed: int = 0

    def __post_init__(self) -> None:
        if self.start not in INIT_METHODS:
            raise ValueError(f"start must be one of {INIT_METHODS}")

    def plain_start(self, side: Side, means: np.ndarray) -> np.ndarray:
        """Return noise-free initial vectors for ids whose predictions should start at ``means``."""
        if self.start == "global_mean":
            return np.sqrt(np.maximum(means, 0) / self.size)[:, None] * np.ones(
                self.size
            )
        return np.outer(
            means if side == USERS else np.ones(len(means)), np.eye(self.size)[0]
        )

    def first_vectors(
        self, side: Side, ids: np.ndarray, means: np.ndarray
    ) -> np.ndarray:
        vectors = self.plain_start(side, means)
        if self.start == "user_mean":
            noise = _INIT_NOISE * uniform_init(
                ids, self.size, self.seed + (side == MOVIES)
            )
            vectors[:, 1:] = noise[:, 1:]
        return vectors


@dataclass(frozen=True)
class SgdFit:
    """One model per step size. ``errors[p][t]``, if recorded, is trial t's RMSE after pass p."""

    factors: Factors
    errors: list[list[float | None]]
    settings: SgdSettings
    mean: float | None

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Predict each pair once per ``trial``. Unseen ids fall back to their initial vectors."""
        size = self.settings.size
        df = self.factors.attach(pairs)
        df = df.withColumn("trial", explode(lit(list(range(self.factors.trials)))))
        for side in (USERS, MOVIES):
            column = f"{side.name}_features"
            initial = lit(None)
            if self.mean is not None:
                initial = lit(self.settings.plain_start(side, np.array([self.mean]))[0])
            fitted = expr(f"slice({column}, trial * {size} + 1, {size})")
            df = df.withColumn(column, coalesce(fitted.cast("array<double>"), initial))
        product = dot("user_features", "movie_features", size)
        return df.select(*pairs.columns, "trial", product.alias("prediction"))


def fit_sgd(
    training: Training,
    steps: Sequence[float],
    settings: SgdSettings,
    record_errors: bool = False,
) -> SgdFit:
    """Fit one model per initial step size, with the same results as fitting each separately.

    Trials share Spark stages in groups small enough to need no more blocks than a single model.
    Each additional block would add another shuffle of all parameters to every pass.
    """
    n_blocks, group_size = trial_capacity(
        training, _build_schedule(training.mean, steps, settings)
    )
    groups = [steps[batch] for batch in iter_slices(len(steps), group_size)]
    fit_group = partial(
        _fit_trial_group, training, settings=settings, record_errors=record_errors
    )
    concurrency = max(1, training.spark.sparkContext.defaultParallelism // n_blocks)
    return reduce(
        _concat_fits, map_concurrently(training.spark, fit_group, groups, concurrency)
    )


def _fit_trial_group(
    training: Training,
    steps: Sequence[float],
    settings: SgdSettings,
    record_errors: bool,
) -> SgdFit:
    schedule = _build_schedule(training.mean, steps, settings)
    errors = []
    if not record_errors:
        return _build_fit(
            *descend(training, [schedule]), training, len(steps), settings
        )
    for vectors in iter_sgd_passes(training, schedule):
        fit = _build_fit(vectors, training, len(steps), settings)
        predictions = fit.predict(training.ratings.select(*PAIR_COLUMNS, "rating"))
        with freeing_shuffles(training.spark):
            rmse_by_trial = dict(predictions.groupBy("trial").agg(rmse()).collect())
        errors.append([rmse_by_trial.get(trial) for trial in range(len(steps))])
        log.info(
            "gradient descent, pass %d: training error %s", len(errors), errors[-1]
        )
    return replace(fit, errors=errors)


def _concat_fits(first: SgdFit, second: SgdFit) -> SgdFit:
    """Concatenate the trials of two fits into one fit."""
    second_by_side = second.factors.by_side()
    users, movies = (
        df.join(second_by_side[side].toDF(side.key, "later"), side.key).select(
            side.key, concat("features", "later").alias("features")
        )
        for side, df in first.factors.by_side().items()
    )
    trials = first.factors.trials + second.factors.trials
    errors = [left + right for left, right in zip(first.errors, second.errors)]
    return replace(
        first, factors=Factors(users, movies, first.factors.size, trials), errors=errors
    )


@by_descent
def predict_sgd(
    training: Training, step: float = DEFAULT_STEP_SIZE, **settings: object
) -> TrainingPlan:
    """Predict the unclipped dot product. ``settings`` are the fields of ``SgdSettings``."""
    sgd_settings = SgdSettings(**settings)

    def predict(vectors: Vectors, pairs: DataFrame) -> DataFrame:
        return (
            _build_fit(vectors, training, 1, sgd_settings).predict(pairs).drop("trial")
        )

    return TrainingPlan(_build_schedule(training.mean, [step], sgd_settings), predict)


def _build_schedule(
    mean: float | None, steps: Sequence[float], settings: SgdSettings
) -> Schedule:
    is_constant_init = settings.start == "global_mean"
    # Equal entries get equal updates, so the vector's norm follows the same update rule as a
    # one-element vector. Only that scalar is fitted and shuffled; it is expanded afterwards.
    fit_settings = replace(settings, size=1) if is_constant_init else settings

    def init_vectors(side: Side, ids: np.ndarray, means: np.ndarray) -> np.ndarray:
        return fit_settings.first_vectors(
            side, ids, np.full(len(ids), mean or 0.0) if is_constant_init else means
        )

    steps_by_pass = [
        [s / settings.decay ** (p + 1) for s in steps] for p in range(settings.passes)
    ]
    return Schedule(fit_settings.size, steps_by_pass, init_vectors, seed=settings.seed)


def _build_fit(
    vectors: Vectors, training: Training, trials: int, settings: SgdSettings
) -> SgdFit:
    size = settings.size
    if settings.start == "global_mean":
        expand_expr = f"transform(features, length -> array_repeat(length / sqrt({size}), {size}))"
        vectors = [
            df.withColumn("features", flatten(expr(expand_expr))) for df in vectors
        ]
    return SgdFit(Factors(*vectors, size, trials), [], settings, training.mean)
