"""Slope One (Lemire and Maclachlan, 2005): predict from mean rating differences between movies."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from starcast.columns import MOVIES, PAIR_COLUMNS
from starcast.functions.arrays import values
from starcast.functions.stars import clip, number
from starcast.models.training import Training
from starcast.operators.neighbours.measures import MEAN_DIFFERENCE
from starcast.operators.neighbours.overlap import OverlapPlan, TileLimits
from starcast.operators.neighbours.pairwise import compute_pairwise_measures
from starcast.operators.neighbours.tile import Tile
from starcast.parallel import run_concurrently

_SCHEMA = "entity bigint, link bigint, n_relevant bigint, total_diff double"


def movie_differences(
    ratings: DataFrame, limits: TileLimits = TileLimits()
) -> DataFrame:
    """Return the mean rating difference (a minus b) for every pair of co-rated movies."""
    differences = compute_pairwise_measures(
        ratings, MOVIES, {"mean_diff": MEAN_DIFFERENCE}, limits
    )
    return differences.withColumnRenamed("n_common", "n_users")


def predict_slope_one(
    training: Training,
    pairs: DataFrame,
    explain: bool = False,
    limits: TileLimits = TileLimits(),
) -> DataFrame:
    """Predict the user's mean plus the mean difference from the user's other movies, clipped.

    A movie is relevant if it shares a rater with the target movie; ``explain`` adds their count as
    ``n_relevant``. Differences are aggregated where they are computed, so the full difference table
    is never materialized.
    """
    overlap, users, global_mean = run_concurrently(
        training.spark,
        lambda: OverlapPlan(
            training.ratings, MOVIES, wanted=pairs, max_hubs=1, limits=limits
        ),
        lambda: training.users.selectExpr("user_id", "user_mean AS _user_mean"),
        lambda: training.mean,
    )
    sums = overlap.in_tiles(_sum_differences, _SCHEMA)
    if overlap.has_heavy:
        heavy = overlap.heavy_witnesses(MEAN_DIFFERENCE).groupBy("entity", "link")
        sums = sums.union(heavy.agg(F.count("*"), F.sum("measure")))
    sums = sums.withColumnsRenamed({"entity": "movie_id", "link": "user_id"})

    user_estimate = clip("_user_mean + coalesce(try_divide(total_diff, n_relevant), 0)")
    df = (
        pairs.join(sums, PAIR_COLUMNS, "left")
        .join(users, "user_id", "left")
        .fillna(0, "n_relevant")
    )
    prediction = coalesce(user_estimate, clip(number(global_mean))).alias("prediction")
    return df.select(*pairs.columns, *(["n_relevant"] if explain else []), prediction)


def _sum_differences(tile: Tile) -> Iterator[dict]:
    """Count the relevant movies and sum their mean differences for each requested pair."""
    count = np.zeros(tile.requests.num_rows, dtype=np.int64)
    total_diff = np.zeros(len(count))
    rating_sum = np.zeros(len(count))
    for pairs in tile.blocks(tile.askers):
        request, left, right, rating = pairs.witnesses()
        pair = pairs.include(left, right)
        n_common = pairs.sum_of("n")[pair]
        np.add.at(count, request, (n_common > 0).astype(np.int64))
        np.add.at(
            total_diff, request, pairs.sum_of("gap")[pair] / np.maximum(n_common, 1)
        )
        np.add.at(rating_sum, request, rating)

    # When predicting a movie that a hub user has rated, all their other movies are relevant. Those
    # not counted above share only that user with it, so their sum follows from the hub's totals.
    for hub, ratings, requests in zip(tile.hubs, tile.hub_ratings, tile.hub_requests):
        movie = np.flatnonzero((requests >= 0) & ~np.isnan(ratings))
        request = requests[movie]
        hub_rating = ratings[movie]
        n_remaining = hub.size - 1 - count[request]
        total_diff[request] += n_remaining * hub_rating - (
            hub.total - hub_rating - rating_sum[request]
        )
        count[request] += n_remaining

    keys = {name: values(tile.requests, name) for name in ("entity", "link")}
    yield {**keys, "n_relevant": count, "total_diff": total_diff}
