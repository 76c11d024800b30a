"""Test that small regressions are solved in batches and searches retain no unneeded vectors."""

from __future__ import annotations

import numpy as np
import pytest
from starcast.models.als import AlsSettings
from starcast.models.least_squares import LeastSquares
from starcast.models.training import Training


@pytest.mark.parametrize("nonnegative", [True, False])
@pytest.mark.parametrize("n_given", [1, 2])
def test_low_rank_solutions_are_optimal_without_per_id_solver_calls(
    nonnegative, n_given, monkeypatch
):
    rng = np.random.default_rng(0)
    problem = LeastSquares(8, (0.08, 2.0), True, nonnegative)
    ids = np.repeat(np.arange(60), np.arange(60) % 20 + 1)
    features = rng.normal(size=(len(ids), n_given, 8))
    ratings = rng.uniform(1, 5, len(ids))
    monkeypatch.delattr(np.linalg, "solve")
    batches = problem.by_count(ids, np.arange(len(ids)), ratings, features)
    solved_ids, vectors, counts = map(np.concatenate, zip(*problem.fit_each(batches)))

    assert (
        sorted(solved_ids) == list(range(60)) and (counts == solved_ids % 20 + 1).all()
    )
    for entity_id, vectors_by_penalty, count in zip(solved_ids, vectors, counts):
        for trial, (penalty, vector) in enumerate(
            zip(problem.penalties, vectors_by_penalty)
        ):
            x = features[ids == entity_id, trial % n_given]
            neg_gradient = (
                x.T @ (ratings[ids == entity_id] - x @ vector)
                - penalty * count * vector
            )
            at_bound = (vector == 0) & nonnegative
            assert (
                np.abs(neg_gradient[~at_bound]).max(initial=0) < 1e-9
                and (neg_gradient[at_bound] < 1e-9).all()
            )
    assert (vectors.min() == 0) == nonnegative
