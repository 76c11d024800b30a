"""Test neighbour searches against brute-force references under different partitionings."""

from __future__ import annotations

import math
from collections import defaultdict
from operator import le
from statistics import correlation

import pytest

from starcast.columns import MOVIES, USERS
from starcast.operators.neighbours import pareto
from starcast.operators.neighbours.measures import MOVIE_MEASURES, USER_MEASURES
from starcast.operators.neighbours.overlap import TileLimits
from starcast.operators.neighbours.pairwise import compute_pairwise_measures
from starcast.operators.neighbours.pareto import ParetoSearch, candidate_counts
from tests.comparison import assert_same_table
from tests.tables import make_skewed_ratings, make_df

K = 4
DEFAULT_LIMITS = TileLimits()
SOME_HEAVY_LIMITS = TileLimits(matches=600, reach=60)
ALL_HEAVY_LIMITS = TileLimits(matches=10_000, reach=-1)
TILING_CASES = [
    (0, SOME_HEAVY_LIMITS),
    (1, DEFAULT_LIMITS),
    (2, SOME_HEAVY_LIMITS),
    (3, DEFAULT_LIMITS),
    (5, DEFAULT_LIMITS),
    (2, ALL_HEAVY_LIMITS),
]


def group_by_user(rows):
    rated = defaultdict(dict)
    for user, movie, rating in rows:
        rated[user][movie] = rating
    return rated


def similarity(measure, user_ratings, other_ratings):
    x, y = zip(
        *(
            (user_ratings[movie], other_ratings[movie])
            for movie in user_ratings.keys() & other_ratings.keys()
        )
    )
    if measure == "pearson":
        value = abs(correlation(x, y)) if len(set(x)) > 1 and len(set(y)) > 1 else 0
    elif measure == "cosine":
        value = sum(a * b for a, b in zip(x, y)) / math.hypot(*x) / math.hypot(*y)
    else:
        value = 1 - sum((a - b) ** 2 for a, b in zip(x, y)) / len(x) / 16
    return round(value, 9)


def find_overlapping_users(rated, user):
    return [
        other
        for other in rated
        if other != user and rated[other].keys() & rated[user].keys()
    ]


def undominated(rated, user):
    distances = {
        other: tuple(
            abs(rated[other].get(m, math.inf) - rating)
            for m, rating in rated[user].items()
        )
        for other in find_overlapping_users(rated, user)
    }
    distinct_distances = set(distances.values())
    pareto_front = {
        a
        for a in distinct_distances
        if not any(b != a and all(map(le, b, a)) for b in distinct_distances)
    }
    return [other for other, distance in distances.items() if distance in pareto_front]


def brute_force_neighbours(rated, find_candidates, k=K):
    rows = []
    for user in rated:
        candidates = find_candidates(rated, user)
        for measure in USER_MEASURES:
            ranked = sorted(
                (-similarity(measure, rated[user], rated[other]), other)
                for other in candidates
            )[:k]
            rows += [
                (measure, user, rank, other, -neg_score)
                for rank, (neg_score, other) in enumerate(ranked, start=1)
            ]
    return sorted(rows)


def collect_neighbours(neighbours_df):
    return sorted(map(tuple, neighbours_df.drop("n_common").collect()))


@pytest.mark.parametrize(
    ("hubs", "limits"), [(2, SOME_HEAVY_LIMITS), (3, DEFAULT_LIMITS)]
)
def test_candidate_counts_match_brute_force(spark, monkeypatch, hubs, limits):
    monkeypatch.setattr(pareto, "FIRST_RIVALS", 1)
    monkeypatch.setattr(pareto, "DUELS_PER_SALT", 4)
    rows = [*make_skewed_ratings(seed=9, hubs=hubs), (5000, 5000, 3)]
    rated, expected = group_by_user(rows), []
    for user, user_ratings in rated.items():
        candidates = undominated(rated, user)
        n_dominated = len(find_overlapping_users(rated, user)) - len(candidates)
        min_candidate = min(candidates, default=None)
        expected.append(
            (
                user,
                len(user_ratings),
                len(candidates),
                n_dominated,
                min_candidate,
                len(candidates) / len(user_ratings),
            )
        )
    assert sorted(
        candidate_counts(make_df(spark, rows), limits=limits).collect()
    ) == sorted(expected)


def test_salting_distributes_all_comparisons_for_hot_movie(spark, monkeypatch):
    monkeypatch.setattr(pareto, "DUELS_PER_SALT", 5000)
    candidates_df = spark.range(200).selectExpr(
        "0 entity", "0 link", "id other", "1 close", "id total"
    )
    counts_by_salt = dict(
        pareto.salted_comparisons(candidates_df, candidates_df, 8)
        .groupBy("salt")
        .count()
        .collect()
    )
    assert len(counts_by_salt) == 8 and max(counts_by_salt.values()) < 5000
    assert sum(counts_by_salt.values()) == 200 * 199 // 2


def test_union_of_user_ranges_matches_full_search(spark):
    rows = make_skewed_ratings(seed=4, hubs=1)
    ratings_df = make_df(spark, rows)
    search = ParetoSearch(USERS, USER_MEASURES, K)
    lower_df, upper_df = (
        search.lists(ratings_df, ratings_df.filter(f"user_id {op} 0"))
        for op in ("<", ">=")
    )
    assert collect_neighbours(lower_df.union(upper_df)) == brute_force_neighbours(
        group_by_user(rows), undominated
    )


def test_pairwise_measures_are_independent_of_tiling(spark):
    ratings_df = make_df(spark, make_skewed_ratings(seed=6, hubs=2))
    default_df, tiled_df = (
        compute_pairwise_measures(ratings_df, MOVIES, MOVIE_MEASURES, limits)
        for limits in (DEFAULT_LIMITS, TileLimits(matches=600, reach=130))
    )
    assert_same_table(tiled_df, default_df.toArrow())
