"""Test factor models against NumPy reference implementations and on held-out ratings."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark import SparkContext

from starcast.columns import MOVIES, USERS
from starcast.functions.vectors import uniform_vector
from starcast.models import als, alternation, ridge, sgd, shards, stratified
from starcast.models.cells import Schedule
from starcast.models.least_squares import LeastSquares
from starcast.models.registry import (
    STANDARD_MODELS,
    predict_group,
    predict_wide,
    group_models_by_job,
)
from starcast.models.stratified import partition_ratings, descend, strata_of_pass
from starcast.models.training import Training
from starcast.plans.inputs import hold_out
from starcast.scratch import materialize
from starcast.sources.tables import load_ratings
from tests.comparison import collect_by_pair, get_physical_plan
from tests.tables import PAIRS_SCHEMA, make_df, make_low_rank_ratings

VECTOR_SCHEMA_TEMPLATE = "{} bigint, features array<double>"


@pytest.fixture
def many_shards(monkeypatch):
    monkeypatch.setattr(shards, "task_count", lambda *_: 6)


@pytest.fixture(scope="module")
def hot_rows():
    """Return skewed ratings where one user and one movie each have about a third of the rows."""
    return make_low_rank_ratings(60, 60, density=0.017)


@pytest.fixture(scope="module")
def train(spark, medium_dir):
    return hold_out(spark, medium_dir)[0].ratings.toPandas()


def vectors_of(table):
    return {row[0]: np.array(row.features) for row in table.collect()}


def solve_directly(rows, key_index, fixed_factors, penalty, per_rating=False):
    groups = defaultdict(list)
    for row in rows:
        if row[1 - key_index] in fixed_factors:
            groups[row[key_index]].append([*fixed_factors[row[1 - key_index]], row[2]])
    solutions = {}
    for key, group in groups.items():
        x = np.array(group)[:, :-1]
        y = np.array(group)[:, -1]
        reg_param = penalty * (len(y) if per_rating else 1)
        solutions[key] = np.linalg.solve(
            x.T @ x + reg_param * np.eye(x.shape[1]), x.T @ y
        )
    return solutions


def assert_same_vectors(actual, expected, atol=1e-9):
    assert actual.keys() == expected.keys()
    aligned = [actual[key] for key in expected]
    np.testing.assert_allclose(aligned, list(expected.values()), atol=atol)


def relative_rmse(rows, train):
    return np.sqrt(((rows.prediction - rows.rating) ** 2).mean(skipna=False)) / np.sqrt(
        ((train.rating.mean() - rows.rating) ** 2).mean()
    )


def filter_well_supported(rows, train):
    has_support = [
        rows[key].map(train[key].value_counts()) >= 50
        for key in ("user_id", "movie_id")
    ]
    return rows[has_support[0] & has_support[1]]


def test_ridge_updates_are_exact_for_hot_keys(spark, hot_rows, many_shards):
    training = Training(make_df(spark, hot_rows))
    rng = np.random.default_rng(1)
    initial_factors = {movie: rng.normal(size=3) for movie in range(50)}
    factors_df = make_df(
        spark,
        [(m, v.tolist()) for m, v in initial_factors.items()],
        VECTOR_SCHEMA_TEMPLATE.format("movie_id"),
    )
    refreshed = ridge.refresh_factors(training, factors_df, size=3, penalty=2.0)
    users = solve_directly(hot_rows, 0, initial_factors, 2.0)
    assert_same_vectors(vectors_of(refreshed.users), users)
    assert_same_vectors(
        vectors_of(refreshed.movies), solve_directly(hot_rows, 1, users, 2.0)
    )


def test_batched_ridge_trials_stop_early_independently(spark, many_shards):
    training = Training(make_df(spark, make_low_rank_ratings(40, 30, density=0.4)))
    batched_fit = ridge.fit_ridge(training, [0.5, 200], size=3)
    assert len(batched_fit.errors[0]) != len(batched_fit.errors[1])
    for errors in batched_fit.errors:
        improvements = -np.diff(errors)
        assert all(improvements[:-1] > 0.05) and improvements[-1] <= 0.05

    single_fit = ridge.fit_ridge(training, [200], size=3)
    assert batched_fit.errors[1] == pytest.approx(single_fit.errors[0])
    assert_same_vectors(
        vectors_of(batched_fit.factors(1).users), vectors_of(single_fit.factors().users)
    )
    recomputed_errors = batched_fit.held_out_errors(
        training, training.ratings, training.size
    )
    assert recomputed_errors == pytest.approx(
        {trial: e[-1] for trial, e in enumerate(batched_fit.errors)}
    )


@pytest.mark.parametrize("nonnegative", [False, True])
def test_als_final_half_step_is_optimal(spark, hot_rows, nonnegative):
    training = Training(make_df(spark, hot_rows))
    fitted = als.fit_als(
        training, size=4, penalty=0.01, sweeps=2, nonnegative=nonnegative
    )
    users = vectors_of(fitted.users)
    movies = vectors_of(fitted.movies)
    gradients = defaultdict(float)
    for user, movie, rating in hot_rows:
        gradients[user] += (users[user] @ movies[movie] - rating) * movies[
            movie
        ] + 0.01 * users[user]
    vectors, gradients = np.array(list(users.values())), np.array(
        [gradients[user] for user in users]
    )
    assert (vectors.min() == 0) if nonnegative else (vectors.min() < 0)
    assert np.abs(gradients[vectors != 0]).max() < 1e-4 and gradients.min() > -1e-4


@pytest.mark.parametrize("blocks", [2, 6])
def test_als_with_multiple_penalties_matches_reference(
    spark, hot_rows, monkeypatch, blocks
):
    monkeypatch.setattr(shards, "task_count", lambda *_: blocks)
    training = Training(make_df(spark, hot_rows))
    snapshots = als.fit_penalties(
        training, als.AlsSettings(size=3), [0.1, 0.5], stops=[1, 3]
    )
    initial_features = uniform_vector("user_id", 3, seed=0).alias("features")
    users = vectors_of(training.users.select("user_id", initial_features))
    for iteration in range(1, 4):
        movies = solve_directly(hot_rows, 1, users, 0.5, per_rating=True)
        users = solve_directly(hot_rows, 0, movies, 0.5, per_rating=True)
        if iteration in snapshots:
            assert_same_vectors(vectors_of(snapshots[iteration].trial(1).users), users)
            assert_same_vectors(
                vectors_of(snapshots[iteration].trial(1).movies), movies
            )


def test_half_step_avoids_ratings_shuffle_and_splits_hot_keys(
    spark, hot_rows, many_shards
):
    training = Training(make_df(spark, hot_rows))
    problem = LeastSquares(1, (1.0,))
    layout = alternation.get_layout(training, 1)
    assert alternation.get_layout(training, 3) is layout
    user_factors_df = training.users.selectExpr("user_id", "array(1D) AS features")
    messages_df = materialize(
        alternation.send_vectors(layout, USERS, user_factors_df, problem), "mail"
    )
    updated_df = layout.step(messages_df, alternation.half_step(MOVIES, problem))
    ratings_plan, messages_plan = get_physical_plan(updated_df).split("Bucketed: true")
    assert "Exchange" not in ratings_plan and messages_plan.count("Exchange") == 1

    def count_hot_key_rows(block, _):
        return pa.table(
            {"n": [int((block.ratings.ids == 0).sum())], "lent": [len(block.lent.ids)]}
        )

    for page in (0, 1):
        block_counts = layout.unpack(
            messages_df, page, count_hot_key_rows, "n bigint, lent bigint"
        ).toPandas()
        assert len(block_counts) == 6 and not block_counts.n.any()
        assert block_counts.lent.sum() == 60 and block_counts.lent.max() < 20


def make_schedule(passes, step):
    def init_factors(side, ids, means):
        return 0.3 * np.sin(np.outer(ids + 0.5 * (side == USERS), [1, 2, 3]))

    return Schedule(3, [[step]] * passes, init_factors, intercept=3.3, penalty=0.05)


def sort_in_training_order(training, n_blocks, epoch):
    rows = partition_ratings(training, n_blocks, 0)[0].collect()
    strata = strata_of_pass(epoch, n_blocks)
    return sorted(rows, key=lambda row: (strata.index(row.stratum), row.turn))


def test_sgd_uses_multiple_blocks_for_any_input_size():
    sizes = (0, 20_000, 150_000, 10**9)
    assert [stratified.block_count(n_ratings, 0) for n_ratings in sizes] == [
        2,
        2,
        4,
        50,
    ]


@pytest.mark.parametrize("blocks", [1, 3, 4])
def test_stratified_sgd_matches_sequential_sgd(spark, monkeypatch, blocks):
    monkeypatch.setattr(stratified, "block_count", lambda *_: blocks)
    rows = make_low_rank_ratings(40, 20, density=0.3)
    training = Training(make_df(spark, rows))
    schedule = make_schedule(passes=2, step=0.05)
    users, movies = (
        dict(
            zip(ids.tolist(), np.pad(schedule.start(side, ids, None), [(0, 0), (0, 1)]))
        )
        for side, ids in zip((USERS, MOVIES), np.array(rows).T)
    )
    for row in sort_in_training_order(training, blocks, 0) + sort_in_training_order(
        training, blocks, 1
    ):
        p, q = users[row.user_id], movies[row.movie_id]
        error = row.rating - (3.3 + p[-1] + q[-1] + p[:-1] @ q[:-1])
        users[row.user_id] = p + 0.05 * (error * np.append(q[:-1], 1) - 0.05 * p)
        movies[row.movie_id] = q + 0.05 * (error * np.append(p[:-1], 1) - 0.05 * q)
    (fitted,) = descend(training, [schedule])
    assert_same_vectors(vectors_of(fitted.users), users, atol=1e-5)
    assert_same_vectors(vectors_of(fitted.movies), movies, atol=1e-5)


def test_partitioning_and_hot_key_replication_preserve_accuracy(spark, monkeypatch):
    rows = make_low_rank_ratings(1500, 60, density=0.1)

    def compute_rmse(n_blocks, ratings_per_replica):
        monkeypatch.setattr(stratified, "block_count", lambda *_: n_blocks)
        monkeypatch.setattr(stratified, "RATINGS_PER_COPY", ratings_per_replica)
        (fitted,) = descend(
            Training(make_df(spark, rows)), [make_schedule(passes=3, step=0.01)]
        )
        users, movies = map(vectors_of, fitted)
        p, q = (
            np.array([factors[row[i]] for row in rows])
            for i, factors in enumerate((users, movies))
        )
        predictions = 3.3 + p[:, -1] + q[:, -1] + (p * q)[:, :-1].sum(axis=1)
        assert fitted.movies.count() == 60
        return np.sqrt(np.mean(np.square(predictions - np.array(rows)[:, 2])))

    unreplicated_rmse = compute_rmse(1, 10_000)
    errors = [compute_rmse(1, 200), compute_rmse(2, 100), compute_rmse(3, 60)]
    assert errors == pytest.approx([unreplicated_rmse] * 3, rel=0.005)


def test_basic_sgd_matches_reference_and_records_epoch_errors(spark, hot_rows):
    training = Training(make_df(spark, hot_rows))
    initial_vector = np.full(20, np.sqrt(training.mean / 20))
    users = defaultdict(lambda: initial_vector)
    movies = defaultdict(lambda: initial_vector)
    errors = []
    for epoch, learning_rate in enumerate(0.03 / 1.2 ** np.arange(1, 4)):
        for row in sort_in_training_order(training, 2, epoch):
            p, q = users[row.user_id], movies[row.movie_id]
            scaled_error = learning_rate * (row.rating - p @ q)
            users[row.user_id], movies[row.movie_id] = (
                p + scaled_error * q,
                q + scaled_error * p,
            )
        residuals = [
            rating - users[user] @ movies[movie] for user, movie, rating in hot_rows
        ]
        errors.append([np.sqrt(np.mean(np.square(residuals)))])

    pairs = [*(row[:2] for row in hot_rows), (-1, 0), (-1, -1)]
    fitted = sgd.fit_sgd(
        training, [0.03], sgd.SgdSettings(passes=3), record_errors=True
    )
    expected = {(user, movie): users[user] @ movies[movie] for user, movie in pairs}
    predicted = collect_by_pair(
        fitted.predict(make_df(spark, pairs, PAIRS_SCHEMA)), "prediction"
    )
    assert predicted == pytest.approx(expected, abs=1e-4)
    np.testing.assert_allclose(fitted.errors, errors, rtol=1e-5)


def test_sgd_is_independent_of_row_order_and_parallelism(spark, hot_rows, monkeypatch):
    def fit_movie_factors(ratings_df, parallelism):
        monkeypatch.setattr(SparkContext, "defaultParallelism", parallelism)
        fitted = sgd.fit_sgd(Training(ratings_df), [0.02], sgd.SgdSettings(passes=6))
        return vectors_of(fitted.factors.movies)

    reordered_df = make_df(spark, hot_rows[::-1]).repartition(5)
    assert_same_vectors(
        fit_movie_factors(make_df(spark, hot_rows), 1),
        fit_movie_factors(reordered_df, 500),
        atol=0,
    )


def test_diverging_learning_rate_does_not_affect_other_trials(spark, hot_rows):
    settings = sgd.SgdSettings(passes=10, start="user_mean", decay=1)
    fitted = sgd.fit_sgd(
        Training(make_df(spark, hot_rows)), [0.02, 1e12], settings, record_errors=True
    )
    assert fitted.errors[-1][0] < fitted.errors[0][0] < 2
    assert not fitted.errors[-1][1] < 100


def test_batched_sgd_models_match_individually_trained_models(
    spark, hot_rows, monkeypatch
):
    monkeypatch.setattr(stratified, "RATINGS_PER_COPY", 20)
    training = Training(make_df(spark, hot_rows))
    pairs_df = make_df(spark, [(0, 1), (-1, 0)], PAIRS_SCHEMA)
    epochs_by_model = {"fm_rescaled": 3, "mf_sgd_rescaled": 1, "biased_mf_rescaled": 3}
    models = {
        name: STANDARD_MODELS[name].using(passes=n)
        for name, n in epochs_by_model.items()
    }
    assert group_models_by_job({**models, "fm": STANDARD_MODELS["fm"]})[0] == models
    batched = collect_by_pair(predict_group(training, pairs_df, models), "members")
    individual = collect_by_pair(predict_wide(training, pairs_df, models), *models)
    assert batched == {
        pair: list(predictions) for pair, predictions in individual.items()
    }
