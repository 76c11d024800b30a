"""Tests that fitting more SGD step sizes at once changes neither the blocks nor any individual fit."""

from __future__ import annotations

import numpy as np

from starcast.columns import SIDES
from starcast.models import sgd, stratified
from starcast.models.training import Training
from tests.tables import make_df, make_low_rank_ratings
from tests.test_factor_models import assert_same_vectors, vectors_of


def test_step_sizes_exceeding_block_capacity_are_fitted_in_groups(spark, monkeypatch):
    training = Training(make_df(spark, make_low_rank_ratings(20, 10, density=0.3)))
    step_sizes = [0.01, 0.05, 0.1]
    settings = sgd.SgdSettings(size=2, passes=2, start="user_mean")
    ungrouped_fit = sgd.fit_sgd(training, step_sizes, settings, record_errors=True)

    n_ids = sum(training.census(side).n_ids for side in SIDES)
    monkeypatch.setattr(stratified, "_BLOCK_NUMBERS", n_ids * settings.size)
    grouped_fit = sgd.fit_sgd(training, step_sizes, settings, record_errors=True)
    assert grouped_fit.factors.trials == len(step_sizes)
    np.testing.assert_allclose(grouped_fit.errors, ungrouped_fit.errors, rtol=1e-9)
    for side in SIDES:
        actual, expected = (
            vectors_of(fit.factors.by_side()[side])
            for fit in (grouped_fit, ungrouped_fit)
        )
        assert_same_vectors(actual, expected, atol=0)
