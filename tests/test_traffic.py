"""Tests for the shuffle volume of neighbour searches."""

from __future__ import annotations

import pytest

from starcast.columns import MOVIES, USERS
from starcast.models.training import Training
from starcast.models.votes import tune_list_length
from starcast.operators.neighbours.overlap import OverlapPlan, TileLimits
from tests.tables import make_df, make_low_rank_ratings
from tests.traffic import as_if_large, collect_shuffle_stats

RATINGS = make_low_rank_ratings(60, 12, density=0.3)
# Only the movie rated by every user exceeds this limit and counts as a heavy key.
ONE_HEAVY_KEY_LIMITS = TileLimits(reach=len(RATINGS) - 1)


@pytest.fixture(autouse=True)
def large(spark):
    with as_if_large(spark):
        yield


def test_rater_lists_are_aggregated_only_after_shuffle(spark):
    rater_lists_df = OverlapPlan(
        make_df(spark, RATINGS), USERS, max_hubs=1
    )._rater_lists()
    link_shuffles = [
        shuffle
        for shuffle in collect_shuffle_stats(rater_lists_df)
        if "link" in shuffle[0]
    ]
    assert link_shuffles and all("entity" in columns for columns, _ in link_shuffles)


def test_votes_are_not_shuffled_once_per_list_length(spark):
    ratings_df = make_df(spark, RATINGS)
    holdout_df = make_df(spark, [(1 << 33, 5, 4)])
    rows = [(1 << 33, 5, user << 33, user - 1, 0.5, 3.0) for user in range(2, 42)]
    schema = (
        "user_id long, movie_id long, neighbour_id long, rank int, similarity double"
    )
    voters_df = make_df(spark, rows, f"{schema}, vote double")
    scores_df = tune_list_length(
        Training(ratings_df), holdout_df, voters_df, USERS, range(40, 60)
    )
    assert max(
        n_rows
        for columns, n_rows in collect_shuffle_stats(scores_df)
        if "movie_id" in columns
    ) <= len(rows)


@pytest.mark.parametrize("limits", [TileLimits(), ONE_HEAVY_KEY_LIMITS])
def test_rater_lists_shuffle_ratings_once(spark, limits):
    overlap = OverlapPlan(make_df(spark, RATINGS), MOVIES, limits=limits)
    assert overlap.has_heavy == (limits == ONE_HEAVY_KEY_LIMITS)
    assert [n_rows for _, n_rows in collect_shuffle_stats(overlap._rater_lists())] == [
        len(RATINGS)
    ]


def test_heavy_key_join_shuffles_ratings_once(spark):
    overlap = OverlapPlan(make_df(spark, RATINGS), MOVIES, limits=ONE_HEAVY_KEY_LIMITS)
    n_raters = sum(movie == 0 for _, movie, _ in RATINGS)
    assert (
        sum(n_rows for _, n_rows in collect_shuffle_stats(overlap.heavy_matches()))
        <= len(RATINGS) + n_raters
    )


def test_rater_lists_exclude_users_with_one_rating(spark):
    ratings_df = make_df(spark, [(1, 10, 5), (1, 11, 3), (2, 10, 4), (3, 12, 1)])
    assert [
        row.link for row in OverlapPlan(ratings_df, MOVIES)._rater_lists().collect()
    ] == [1]


def test_rater_list_skips_tile_of_last_movie_with_larger_ids_only(spark):
    ratings_df = make_df(
        spark, [(user, movie, 3) for user in range(20) for movie in (user, user + 1)]
    )
    overlap = OverlapPlan(
        ratings_df, MOVIES, larger_ids_only=True, limits=TileLimits(matches=4)
    )
    tile_by_movie = dict(overlap.entities.select("entity", "tile").collect())
    tiles_by_user = dict(overlap._rater_lists().select("link", "tiles").collect())
    assert len(set(tile_by_movie.values())) > 1 and tiles_by_user == {
        user: [tile_by_movie[user]] for user in range(20)
    }
