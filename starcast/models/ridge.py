"""Alternating ridge regression with a constant penalty, run until the training error plateaus."""

from __future__ import annotations

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import cycle

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_repeat, col, flatten

from starcast.columns import MOVIES, PAIR_COLUMNS, USERS
from starcast.functions.stars import clip
from starcast.functions.vectors import uniform_vector
from starcast.models.alternation import run_alternating_steps, get_layout
from starcast.models.factors import Factors
from starcast.models.least_squares import LeastSquares
from starcast.models.shards import Shards
from starcast.models.training import Training
from starcast.operators.evaluation import macro_rmse
from starcast.operators.keyed import create_small_df, union_all
from starcast.scratch import discard, materialize

log = logging.getLogger(__name__)

PENALTY = 19
SIZE = 20


@dataclass(frozen=True)
class RidgeFit:
    """One fitted model per penalty. ``errors[t]`` lists trial t's training error per iteration."""

    errors: list[list[float]]
    after_turn: dict[int, Factors]

    def factors(self, trial: int = 0) -> Factors:
        """Return the factors from a trial's final iteration."""
        return self.after_turn[len(self.errors[trial])].trial(trial)

    def history(self, spark: SparkSession) -> DataFrame:
        """Return ``errors`` as a DataFrame."""
        rows = [
            (trial, iteration, error)
            for trial, errors in enumerate(self.errors)
            for iteration, error in enumerate(errors, start=1)
        ]
        return create_small_df(
            spark, rows, "trial int, turn int, training_error double"
        )

    def held_out_errors(
        self, training: Training, held_out: DataFrame, n_ratings: int
    ) -> dict[int, float]:
        """Return each trial's RMSE, macro-averaged by movie, on the held-out ratings."""
        return dict(
            macro_rmse(
                self.predict_trials(training, held_out, n_ratings), "trial"
            ).collect()
        )

    def predict_trials(
        self, training: Training, held_out: DataFrame, n_ratings: int
    ) -> DataFrame:
        """Predict each of the ``n_ratings`` held-out ratings once per ``trial``."""
        latest = self.after_turn[max(self.after_turn)]
        shards = Shards(
            held_out.select(*PAIR_COLUMNS, "rating"),
            USERS,
            n_ratings,
            latest.trials * latest.size,
        )
        scored = union_all(
            factors.score_trials(shards).filter(
                col("trial").isin(self._stopped_after(iteration))
            )
            for iteration, factors in self.after_turn.items()
        )
        return training.or_movie_mean(scored, clip("prediction"))

    def _stopped_after(self, iteration: int) -> list[int]:
        return [
            trial
            for trial, errors in enumerate(self.errors)
            if len(errors) == iteration
        ]


def fit_ridge(
    training: Training,
    penalties: Sequence[float] = (PENALTY,),
    size: int = SIZE,
    tolerance: float = 0.05,
    seed: int = 0,
) -> RidgeFit:
    """Fit one model per penalty, all from the same initialization and in the same Spark stages.

    Iterations alternate between users and movies. Each model keeps the factors from the first
    iteration that reduces its training error (clipped RMSE, macro-averaged by movie) by no more
    than ``tolerance``.
    """
    problem = LeastSquares(size, tuple(penalties))
    ratings = training.ratings.select(*PAIR_COLUMNS, "rating")
    width = len(penalties) * size
    layout = get_layout(training, width)
    shards = Shards(ratings, USERS, training.size, width)
    initial = flatten(
        array_repeat(uniform_vector("movie_id", size, seed), len(penalties))
    )
    movies = materialize(
        training.movies.select("movie_id", initial.alias("features")), "start"
    )
    vectors = {MOVIES: movies}
    fit = RidgeFit([[] for _ in penalties], {})
    active_trials = set(range(len(penalties)))
    materialized = [movies]

    for iteration, side in enumerate(cycle((USERS, MOVIES)), start=1):
        vectors[side] = run_alternating_steps(
            layout, side, vectors[side.other], problem
        )
        materialized.append(vectors[side])
        factors = Factors(vectors[USERS], vectors[MOVIES], size, len(penalties))
        errors = dict(macro_rmse(factors.score_trials(shards), "trial").collect())
        for trial in sorted(active_trials):
            history = fit.errors[trial]
            error = errors.get(trial, math.nan)
            log.info(
                "ridge penalty %g, turn %d: error %.6f",
                penalties[trial],
                iteration,
                error,
            )
            if not (history[-1] if history else math.inf) - error > tolerance:
                active_trials.remove(trial)
                fit.after_turn[iteration] = factors
            history.append(error)
        if not active_trials:
            break

    retained = {
        df for final in fit.after_turn.values() for df in (final.users, final.movies)
    }
    discard(*set(materialized) - retained)
    return fit


def predict_ridge(
    training: Training,
    pairs: DataFrame,
    penalty: float = PENALTY,
    explain: bool = False,
    **settings: float,
) -> DataFrame:
    """Predict the clipped dot product, falling back to a mean rating for unseen ids.

    If ``explain`` is set, the result includes the ``seen`` column.
    """
    factors = fit_ridge(training, [penalty], **settings).factors()
    predictions = factors.predict(training, pairs, clipped=True)
    return predictions if explain else predictions.drop("seen")


def refresh_factors(
    training: Training, movies: DataFrame, size: int, penalty: float = PENALTY
) -> Factors:
    """Refit the user vectors from saved movie vectors, then refit the movie vectors from those."""
    problem = LeastSquares(size, (penalty,))
    layout = get_layout(training, size)
    users = run_alternating_steps(layout, USERS, movies, problem)
    return Factors(users, run_alternating_steps(layout, MOVIES, users, problem), size)
