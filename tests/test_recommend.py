"""Tests for top-k recommendations from a factor model."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from starcast.models.factors import Factors
from starcast.models.recommend import (
    ScoreLimits,
    _ScoreTile,
    recommend_top_k_approx,
    recommend_top_k,
)
from starcast.plans.factors_sql import RECOMMEND_TOP_MOVIES
from starcast.plans.inputs import load_saved_factors
from starcast.sources.tables import load_ratings
from tests.comparison import collect_by_pair, assert_same_table, run_sql
from tests.tables import PAIRS_SCHEMA, make_df


def build_model(spark, user_factors, movie_factors):
    factor_dfs = (
        make_df(
            spark,
            list(enumerate(vectors.tolist())),
            f"{id_col} bigint, features array<double>",
        )
        for id_col, vectors in (("user_id", user_factors), ("movie_id", movie_factors))
    )
    return Factors(*factor_dfs, size=user_factors.shape[1])


def build_random_model(spark, users, movies):
    rng = np.random.default_rng(3)
    user_factors = rng.normal(0.5, 1, (users, 4))
    movie_factors = rng.normal(0.5, 1, (movies, 4))
    return (
        build_model(spark, user_factors, movie_factors),
        user_factors @ movie_factors.T,
    )


def test_top_k_matches_sql_when_catalogue_spans_multiple_tiles(spark, awkward_dir):
    model = load_saved_factors(spark, awkward_dir)
    rated_df = load_ratings(spark, awkward_dir)
    top_k_df = recommend_top_k(model, rated_df, 10, ScoreLimits(users=30, movies=2))
    assert_same_table(top_k_df, run_sql(RECOMMEND_TOP_MOVIES, awkward_dir))


def test_top_k_is_exact_for_large_catalogue(spark):
    model, scores = build_random_model(spark, users=40, movies=3000)
    ranked = np.argsort(-scores, axis=1)
    rated_df = make_df(
        spark,
        [(user, int(movies[0])) for user, movies in enumerate(ranked)] * 2,
        PAIRS_SCHEMA,
    )
    expected = {
        (user, ranked[user, rank]): rank for user in range(40) for rank in range(1, 6)
    }
    assert collect_by_pair(recommend_top_k(model, rated_df, 5), "rank") == expected


@pytest.mark.parametrize("entries", [[1.0], [0.0, 1.0], [-1.0, 0.0, 1e-12, 0.5, 300.0]])
def test_candidate_pruning_is_exact_for_ties_and_constant_vectors(spark, entries):
    rng = np.random.default_rng(4)
    p = np.vstack([rng.choice(entries, (30, 4)), np.zeros(4)])
    q = rng.choice(entries, (2500, 4))
    # User 0 has rated all but four movies, so the first pass cannot set a pruning threshold.
    scores = (p @ q.T).round(9)
    rated_pairs = [(0, movie) for movie in range(2496)]
    scores[0, :2496] = -np.inf
    expected = {
        (user, movie): rank
        for user, user_scores in enumerate(scores)
        for rank, movie in enumerate(
            np.argsort(-user_scores, kind="stable")[:5], start=1
        )
        if np.isfinite(user_scores[movie])
    }
    top_k_df = recommend_top_k(
        build_model(spark, p, q), make_df(spark, rated_pairs, PAIRS_SCHEMA), 5
    )
    assert collect_by_pair(top_k_df, "rank") == expected


def test_score_tile_returns_k_rows_per_user_when_scores_tie():
    users = pa.table({"user_id": range(50), "features": [[0.0, 0.0]] * 50})
    movies = pa.table(
        {"movie_id": range(9000), "features": [[n, 1.0] for n in range(9000)]}
    )
    rated = pa.table({"user_id": [0], "movie_id": [1]})
    batches = list(_ScoreTile(users, movies, rated, size=2, k=3).lists())
    assert len(batches) > 1 and sum(batch.num_rows for batch in batches) == 50 * 3


def test_approx_top_k_meets_recall_target_and_covers_all_users(spark):
    model, scores = build_random_model(spark, users=1500, movies=800)
    # User 0 has rated everything except three movies that score too low for any candidate set.
    unrated = np.argsort(scores.max(axis=0))[:3]
    rated_df = make_df(
        spark,
        [(0, movie) for movie in range(800) if movie not in unrated],
        PAIRS_SCHEMA,
    )
    top_k = recommend_top_k_approx(model, rated_df, 10, probes=30).toPandas()

    assert sorted(top_k.movie_id[top_k.user_id == 0]) == sorted(unrated)
    other_users = top_k[top_k.user_id > 0]
    assert other_users.groupby("user_id").movie_id.nunique().tolist() == [10] * 1499
    np.testing.assert_allclose(
        top_k.score, scores[top_k.user_id, top_k.movie_id], atol=1e-9
    )
    thresholds = np.sort(scores, axis=1)[other_users.user_id, -10]
    assert (other_users.score >= thresholds - 1e-9).mean() >= 0.95
