"""Test the context-aware factorization machine against a reference and across shard counts."""

from __future__ import annotations

from dataclasses import replace
from functools import partial
from itertools import combinations

import numpy as np
import pytest

from starcast.models import synchronous
from starcast.models.machine import FactorizationMachine, predict_in_context
from starcast.models.synchronous import DescentSettings, Field, fit_full_batch
from starcast.plans.inputs import hold_out
from tests.comparison import collect_by_pair, assert_same_table, collect_all
from tests.tables import RATINGS_SCHEMA, make_df

FIELDS = [
    Field("user_id", penalty=0.5),
    Field("movie_id"),
    Field("movie_id", pooled=True, penalty=0.1),
    Field("tag", weight="share"),
]
# User 0 is a hot key with nearly all ratings, so it is split whenever there are multiple shards.
ROWS = [
    *[(0, 0, 5, 0, 0.5), (0, 1, 2, 1, -0.25), (0, 2, 4, 0, 0.0), (1, 1, 1, 1, 1.0)],
    *[(0, movie, 1 + movie % 5, 2, 0.1) for movie in range(3, 14)],
]
MEAN = float(np.mean([row[2] for row in ROWS]))
INITIAL_PARAMS = np.random.default_rng(2).uniform(-0.3, 0.3, (len(FIELDS), 14, 3))
PENALTY = 0.02


@pytest.fixture(scope="module")
def examples(spark):
    return make_df(spark, ROWS, f"{RATINGS_SCHEMA}, tag bigint, share double")


def estimate(params, user, movie, _, tag, tag_weight):
    history = [row[1] for row in ROWS if row[0] == user]
    active = [params[0, user], params[1, movie], tag_weight * params[3, tag]]
    active += [params[2, rated_movie] / len(history) for rated_movie in history]
    interactions = sum(a[:-1] @ b[:-1] for a, b in combinations(active, 2))
    return MEAN + sum(z[-1] for z in active) + interactions


def loss(params):
    squared_norms = (params**2).sum(axis=2)
    regularization = sum(
        field.penalty * norms.sum() for field, norms in zip(FIELDS, squared_norms)
    )
    for user, movie, _, tag, tag_weight in ROWS:
        active_norms = (
            squared_norms[0, user]
            + squared_norms[1:3, movie].sum()
            + squared_norms[3, tag] * (tag_weight != 0)
        )
        regularization += PENALTY * active_norms
    return (
        sum((estimate(params, *row) - row[2]) ** 2 for row in ROWS) + regularization
    ) / 2


@pytest.fixture(scope="module")
def after_two_steps():
    """Return the parameters after two Adam steps, using complex-step gradients of the loss."""
    params = INITIAL_PARAMS
    first_moment = 0
    second_moment = 0
    for step, learning_rate in enumerate([0.1, 0.05], start=1):
        grads = np.zeros(INITIAL_PARAMS.shape)
        for index in np.ndindex(INITIAL_PARAMS.shape):
            perturbed = params.astype(complex)
            perturbed[index] += 1e-30j
            grads[index] = loss(perturbed).imag / 1e-30
        squared_grads = grads**2
        squared_grads[..., :-1] = squared_grads[..., :-1].mean(axis=2, keepdims=True)
        first_moment = 0.6 * first_moment + 0.4 * grads
        second_moment = 0.95 * second_moment + 0.05 * squared_grads
        denominator = np.sqrt(second_moment / (1 - 0.95**step)) + 1e-3
        params = params - learning_rate * first_moment / (1 - 0.6**step) / denominator
    return params


def test_predictions_match_reference(spark, examples):
    tables = {
        field: make_df(
            spark, list(enumerate(rows)), f"{field.key} bigint, features array<double>"
        )
        for field, rows in zip(FIELDS, INITIAL_PARAMS.tolist())
    }
    predicted = collect_by_pair(
        FactorizationMachine(MEAN, 2, tables, examples).predict(examples), "prediction"
    )
    assert predicted == pytest.approx(
        {row[:2]: estimate(INITIAL_PARAMS, *row) for row in ROWS}
    )


@pytest.mark.parametrize("shards", [1, 6])
def test_fit_matches_adam_with_exact_gradients(examples, after_two_steps, shards):
    sharded_df, is_split = synchronous.shard_ratings(examples, len(ROWS), shards)
    assert is_split == (shards > 1)
    assert (
        sharded_df.filter("user_id = 0").select("block").distinct().count()
        >= shards - 1
    )

    initial_params = INITIAL_PARAMS
    settings = DescentSettings(
        2, [0.1, 0.05], lambda field, ids: initial_params[field, ids], MEAN, PENALTY
    )
    fitted = fit_full_batch(examples, len(ROWS), FIELDS, settings, shards)
    for field, expected, n_ids in zip(FIELDS, after_two_steps, (2, 14, 14, 3)):
        actual = [features for _, features in sorted(fitted[field].collect())]
        np.testing.assert_allclose(actual, expected[:n_ids], atol=1e-12)


def test_rejects_multiple_pooled_fields(examples):
    with pytest.raises(ValueError, match="pooled"):
        fit_full_batch(examples, 1, [FIELDS[2], replace(FIELDS[3], pooled=True)], None)


def test_predictions_are_independent_of_shard_count(spark, small_dir):
    split = hold_out(spark, small_dir, keep=("rating_id", "rated_at"))
    results = collect_all(
        {n: partial(predict_in_context, *split, shards=n) for n in (1, 8)}
    )
    assert_same_table(results[8].result(), results[1].result())
