"""Test the baseline, both kNN models and neighbour voting against dense NumPy references."""

from __future__ import annotations

import numpy as np
import pytest

from starcast.columns import MOVIES, USERS
from starcast.models.baseline import predict_baseline
from starcast.models.knn import predict_for_each_k
from starcast.models.training import Training
from starcast.models.votes import METHODS, predict_by_votes, tune_list_length
from starcast.operators.neighbours.dense import BlockLimits
from starcast.operators.neighbours.measures import MSD
from starcast.operators.neighbours.overlap import TileLimits
from starcast.operators.neighbours.pareto import ParetoSearch
from starcast.scratch import materialize
from tests.comparison import collect_by_pair
from tests.tables import make_df, make_low_rank_ratings

SYNTHETIC_RATINGS = make_low_rank_ratings(30, 16, density=0.5)
USER_IDS = sorted({row[0] for row in SYNTHETIC_RATINGS})
ROWS = [
    (USER_IDS.index(user), movie, rating) for user, movie, rating in SYNTHETIC_RATINGS
]
HELD_OUT = ROWS[::7]
TRAIN = [row for row in ROWS if row not in HELD_OUT]
RATING_MATRIX = np.full((30, 16), np.nan)
RATING_MATRIX[tuple(np.array(TRAIN)[:, :2].T)] = np.array(TRAIN)[:, 2]
K_VALUES = [2, 5, 40]


@pytest.fixture(scope="module")
def training(spark):
    return Training.of(make_df(spark, TRAIN))


def bias_estimates() -> np.ndarray:
    mean = np.nanmean(RATING_MATRIX)
    is_rated = ~np.isnan(RATING_MATRIX)
    user_bias = np.zeros((len(RATING_MATRIX), 1))
    for _ in range(10):
        movie_bias = np.nansum(RATING_MATRIX - mean - user_bias, axis=0) / (
            10 + is_rated.sum(axis=0)
        )
        user_bias = (
            np.nansum(RATING_MATRIX - mean - movie_bias, axis=1)
            / (15 + is_rated.sum(axis=1))
        )[:, None]
    return mean + user_bias + movie_bias


def orient_matrix(
    side, table: np.ndarray, user: int, movie: int
) -> tuple[np.ndarray, int, int]:
    return (table, user, movie) if side == USERS else (table.T, movie, user)


def get_common_ratings(
    table: np.ndarray, entity: int
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    co_rated = ~np.isnan(table + table[entity])
    others = [
        other for other in np.flatnonzero(co_rated.any(axis=1)) if other != entity
    ]
    return {
        other: (table[entity, co_rated[other]], table[other, co_rated[other]])
        for other in others
    }


def most_similar(similarity: dict[int, float], k: int) -> tuple[list[int], np.ndarray]:
    neighbours = sorted(
        similarity, key=lambda other: (-round(similarity[other], 9), other)
    )[:k]
    return neighbours, np.array([similarity[other] for other in neighbours])


def knn(side, user: int, movie: int, k: int) -> float:
    residuals, entity, col = orient_matrix(
        side, RATING_MATRIX - bias_estimates(), user, movie
    )
    similarity = {
        other: x @ y / np.sqrt((x @ x) * (y @ y)) * (len(x) - 1) / (len(x) + 99)
        for other, (x, y) in get_common_ratings(residuals, entity).items()
        if not np.isnan(residuals[other, col])
    }
    neighbours, weights = most_similar(
        {other: s for other, s in similarity.items() if s > 0}, k
    )
    correction = (
        np.average(residuals[neighbours, col], weights=weights) if neighbours else 0
    )
    return np.clip(bias_estimates()[user, movie] + correction, 1, 5)


def votes(side, user: int, movie: int, k: int, exclude_dominated: bool) -> list[float]:
    table, entity, col = orient_matrix(side, RATING_MATRIX, user, movie)
    similarity = {
        o: 1 - np.mean((x - y) ** 2) / 16
        for o, (x, y) in get_common_ratings(table, entity).items()
    }
    diffs = np.nan_to_num(np.abs(table - table[entity]), nan=9)
    candidate_diffs = diffs[list(similarity)]
    for other in list(similarity) if exclude_dominated else []:
        if (
            (candidate_diffs <= diffs[other]).all(axis=1)
            & (candidate_diffs < diffs[other]).any(axis=1)
        ).any():
            del similarity[other]
    neighbours, weights = most_similar(similarity, k)
    has_rating = ~np.isnan(table[neighbours, col])
    ratings = table[neighbours, col][has_rating]
    weights = weights[has_rating]
    means = np.nanmean(table, axis=1)
    fallback = np.nanmean(RATING_MATRIX[:, movie])
    if not weights.sum():
        return [ratings.mean() if has_rating.any() else fallback, fallback, fallback]
    centred = means[entity] + np.average(
        ratings - means[neighbours][has_rating], weights=weights
    )
    return [ratings.mean(), np.average(ratings, weights=weights), centred]


def test_baseline_matches_reference(spark, training):
    expected = {row[:2]: np.clip(bias_estimates()[row[:2]], 1, 5) for row in HELD_OUT}
    predicted = predict_baseline(training, make_df(spark, HELD_OUT))
    assert collect_by_pair(predicted, "prediction") == pytest.approx(expected)


@pytest.mark.parametrize(
    ("side", "limits"),
    [
        (USERS, TileLimits()),
        (MOVIES, TileLimits(matches=600, reach=110)),
        (MOVIES, BlockLimits()),
        (USERS, BlockLimits(entities=11, links=3, ratings=100, similarities=200)),
    ],
)
def test_knn_matches_reference_for_each_k(spark, training, side, limits):
    predictions_df = predict_for_each_k(
        training, make_df(spark, HELD_OUT), side, K_VALUES, limits=limits
    )
    predicted = {(*row[:2], row.k): row.prediction for row in predictions_df.collect()}
    expected = {
        (*row[:2], k): knn(side, *row[:2], k) for row in HELD_OUT for k in K_VALUES
    }
    assert predicted == pytest.approx(expected, abs=1e-5)


@pytest.mark.parametrize(("kind", "side"), [(ParetoSearch, USERS)])
def test_vote_predictions_and_k_tuning_match_reference(spark, training, kind, side):
    held_out = make_df(spark, HELD_OUT)
    labels = np.array(HELD_OUT)[:, 2:]
    search = kind(side, {"msd": MSD}, max(K_VALUES))
    voters = materialize(search.voters(training.ratings, held_out), "voters")
    expected = {
        k: np.array(
            [votes(side, *row[:2], k, kind is ParetoSearch) for row in HELD_OUT]
        )
        for k in K_VALUES
    }
    predicted = collect_by_pair(
        predict_by_votes(training, held_out, voters, side), *METHODS
    )
    np.testing.assert_allclose(
        [predicted[row[:2]] for row in HELD_OUT], expected[max(K_VALUES)]
    )

    report = tune_list_length(training, held_out, voters, side, K_VALUES).collect()
    rmse_by_k = {
        k: np.sqrt(np.mean((expected[k] - labels) ** 2, axis=0)) for k in K_VALUES
    }
    assert {(row.method, row.k): row.rmse for row in report} == pytest.approx(
        {
            (method, k): rmse_by_k[k][i]
            for i, method in enumerate(METHODS)
            for k in K_VALUES
        }
    )
