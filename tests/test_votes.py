"""Tests that neighbour votes are aggregated within the task that produces them."""

from __future__ import annotations

from statistics import fmean

import pytest

from starcast.columns import USERS
from starcast.models.training import Training
from starcast.operators.neighbours.measures import USER_MEASURES
from starcast.operators.neighbours.pareto import ParetoSearch
from tests.tables import PAIRS_SCHEMA, make_skewed_ratings, make_df
from tests.test_neighbours import SOME_HEAVY_LIMITS, K, group_by_user


def get_plan_nodes_after_tiles(df):
    """Return the names of the logical plan nodes downstream of the tiles' ``MapInArrow``, nearest first."""

    def find_path(node):
        if node.nodeName() == "MapInArrow":
            return []
        children = node.children()
        for i in range(children.size()):
            if (path := find_path(children.apply(i))) is not None:
                return [*path, node.nodeName()]
        return None

    return find_path(df._jdf.queryExecution().analyzed())


@pytest.mark.parametrize("kind", [ParetoSearch])
def test_voters_include_their_mean_rating(spark, kind):
    rows = make_skewed_ratings(seed=3, hubs=2)
    ratings_by_user = group_by_user(rows)
    pairs_df = make_df(
        spark,
        [(user, movie) for user in ratings_by_user for movie in (0, 7)],
        PAIRS_SCHEMA,
    )
    search = kind(USERS, USER_MEASURES, K, limits=SOME_HEAVY_LIMITS)
    voters = search.voters(make_df(spark, rows), pairs_df, with_means=True).collect()
    assert len(voters) > len(ratings_by_user)
    for voter in voters:
        voter_ratings = ratings_by_user[voter.neighbour_id]
        assert (voter.vote, voter.voter_mean) == (
            voter_ratings[voter.movie_id],
            fmean(voter_ratings.values()),
        )
