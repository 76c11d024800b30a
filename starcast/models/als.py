"""Alternating least squares with weighted-lambda regularization (Zhou et al., 2008).

Every half-step is solved exactly and the initialization is deterministic, so the factors do not
depend on the partitioning of the ratings or on the cluster. Multiple penalties are fitted together
and share all shuffles, and a single run can return factors at several iteration counts.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from starcast.columns import MOVIES, USERS
from starcast.functions.vectors import uniform_vector
from starcast.models.alternation import run_alternating_steps, get_layout
from starcast.models.factors import Factors
from starcast.models.least_squares import LeastSquares
from starcast.models.training import Training


@dataclass(frozen=True)
class AlsSettings:
    size: int = 8
    penalty: float = 0.081
    sweeps: int = 24
    nonnegative: bool = False
    seed: int = 0


def fit_penalties(
    training: Training,
    settings: AlsSettings,
    penalties: Sequence[float],
    stops: Iterable[int],
) -> dict[int, Factors]:
    """Fit one trial per penalty and materialize factors at each iteration count in ``stops``."""
    problem = LeastSquares(
        settings.size,
        tuple(penalties),
        per_rating=True,
        nonnegative=settings.nonnegative,
    )
    stops = sorted(set(stops))
    width = len(penalties) * settings.size
    if stops[0] < 1:
        raise ValueError("a fit needs at least one sweep")
    layout = get_layout(training, width)
    initial_features = uniform_vector("user_id", settings.size, settings.seed)
    users = training.users.select("user_id", initial_features.alias("features"))
    snapshots = {}
    for previous_stop, stop in zip([0, *stops], stops):
        movies = run_alternating_steps(
            layout, MOVIES, users, problem, returns=stop - previous_stop - 1
        ).drop("n_used")
        users = run_alternating_steps(layout, USERS, movies, problem).drop("n_used")
        snapshots[stop] = Factors(users, movies, settings.size, len(penalties))
    return snapshots


def fit_als(training: Training, **settings: float) -> Factors:
    """Fit and materialize factors for all training IDs. ``settings`` are ``AlsSettings`` fields."""
    config = AlsSettings(**settings)
    return fit_penalties(training, config, [config.penalty], [config.sweeps])[
        config.sweeps
    ]


def predict_als(
    training: Training, pairs: DataFrame, explain: bool = False, **settings: float
) -> DataFrame:
    """Predict the unclipped dot product, falling back to a mean rating for unseen IDs.

    If ``explain`` is set, the ``seen`` column is retained.
    """
    predictions = fit_als(training, **settings).predict(training, pairs, clipped=False)
    return predictions if explain else predictions.drop("seen")
