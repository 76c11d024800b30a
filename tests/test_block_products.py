"""Test pairwise measures and neighbour lists from block matrix products against brute force."""

from __future__ import annotations

from statistics import fmean

import pytest

from starcast.columns import USERS
from starcast.operators.neighbours.dense import BlockLimits, BlockMatrix, choose_limits
from starcast.operators.neighbours.measures import MEAN_DIFFERENCE, USER_MEASURES
from starcast.operators.neighbours.overlap import TileLimits
from starcast.operators.neighbours.pairwise import compute_pairwise_measures
from tests.tables import make_df, make_low_rank_ratings
from tests.test_neighbours import group_by_user, find_overlapping_users, similarity
from tests.test_rater_lists import assert_same_votes_in_waves

# User 0 and movie 0 are hot keys. The last user has no movies in common with any other user.
ROWS = [*make_low_rank_ratings(45, 14, density=0.25), (-5, 2**62, 3)]
TIGHT_LIMITS = BlockLimits(entities=13, links=3, ratings=50)


@pytest.mark.parametrize("limits", [BlockLimits(), TIGHT_LIMITS])
def test_pairwise_measures_match_brute_force(spark, limits):
    by_user, expected = group_by_user(ROWS), {}
    for user, ratings in by_user.items():
        for other in (
            other for other in find_overlapping_users(by_user, user) if other > user
        ):
            diffs = [
                ratings[movie] - rating
                for movie, rating in by_user[other].items()
                if movie in ratings
            ]
            similarities = (
                similarity(name, ratings, by_user[other]) for name in USER_MEASURES
            )
            expected[user, other] = pytest.approx(
                (len(diffs), *similarities, fmean(diffs))
            )
    actual = compute_pairwise_measures(
        make_df(spark, ROWS), USERS, {**USER_MEASURES, "gap": MEAN_DIFFERENCE}, limits
    )
    assert sorted((row[:2], row[2:]) for row in actual.collect()) == sorted(
        expected.items()
    )


def test_hot_ids_are_split_across_panels_and_empty_input_yields_no_pairs(spark):
    panels = BlockMatrix(make_df(spark, ROWS), USERS, TIGHT_LIMITS).panels.collect()
    assert sum(len(panel.link) for panel in panels) == len(ROWS)
    assert max(panel.link.count(0) for panel in panels) <= TIGHT_LIMITS.entities
    assert (
        compute_pairwise_measures(
            make_df(spark, []), USERS, USER_MEASURES, TIGHT_LIMITS
        ).collect()
        == []
    )


def test_products_and_bands_exceeding_disk_budget_run_in_waves(spark, monkeypatch):
    limits = BlockLimits(entities=20, links=3, ratings=100)
    assert_same_votes_in_waves(spark, monkeypatch, limits)


def test_block_products_are_chosen_for_dense_matrix(spark):
    base_df = spark.range(60_000).selectExpr(
        "id div 20 AS user_id", "hash(id) AS drawn"
    )
    dense_df, sparse_df = (
        base_df.selectExpr("*", f"pmod(drawn, {n}) AS movie_id") for n in (200, 2000)
    )
    assert choose_limits(dense_df, USERS) == BlockLimits()
    assert choose_limits(sparse_df, USERS) == TileLimits()
