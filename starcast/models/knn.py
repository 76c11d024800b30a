"""k-NN model that corrects the baseline with residuals of similar movies or users (Koren, 2010)."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, explode, expr, lit

from starcast.columns import PAIR_COLUMNS, Side
from starcast.functions.arrays import argsort_by_similarity, run_starts, values
from starcast.functions.stars import clip
from starcast.models.baseline import Biases, BiasSettings, fit_biases, residuals
from starcast.models.training import Training
from starcast.operators.neighbours.dense import (
    BlockLimits,
    BlockMatrix,
    Limits,
    choose_limits,
)
from starcast.operators.neighbours.dense_votes import VOTES_SCHEMA, dense_votes
from starcast.operators.neighbours.measures import Measure, shrunk_cosine
from starcast.operators.neighbours.overlap import MAX_HUBS, OverlapPlan
from starcast.operators.neighbours.tile import Tile
from starcast.operators.ranking import top_k


def predict_knn(
    training: Training,
    pairs: DataFrame,
    side: Side,
    k: int,
    shrinkage: float = 100,
    biases: BiasSettings = BiasSettings(),
    explain: bool = False,
    limits: Limits = None,
) -> DataFrame:
    """Predict the baseline plus the similarity-weighted mean residual of k neighbours, clipped.

    With ``side=MOVIES`` the neighbours are chosen among the user's other movies, with ``USERS``
    among the movie's other raters. Similarity is the shrunk cosine of residuals and must be
    positive. Set ``explain`` to include the ``n_neighbours`` column.
    """
    predictions = predict_for_each_k(
        training, pairs, side, [k], shrinkage, biases, limits
    )
    return predictions.select(
        *pairs.columns, *(["n_neighbours"] if explain else []), "prediction"
    )


def predict_for_each_k(
    training: Training,
    pairs: DataFrame,
    side: Side,
    k_values: Sequence[int],
    shrinkage: float = 100,
    biases: BiasSettings = BiasSettings(),
    limits: Limits = None,
) -> DataFrame:
    """Predict as in ``predict_knn`` for each of ``k_values``, using a single neighbour search."""
    model = fit_biases(training, biases)
    residuals_df = residuals(training, biases)
    return predict_from_residuals(
        model, residuals_df, pairs, side, k_values, shrinkage, limits
    )


def predict_from_residuals(
    model: Biases,
    residuals_df: DataFrame,
    pairs: DataFrame,
    side: Side,
    k_values: Sequence[int],
    shrinkage: float,
    limits: Limits = None,
) -> DataFrame:
    """Predict for each of ``k_values`` from a fitted bias model and its materialized residuals."""
    similarity = shrunk_cosine(shrinkage)
    limits = limits or choose_limits(residuals_df, side)
    if isinstance(limits, BlockLimits):
        votes = dense_votes(
            BlockMatrix(residuals_df, side, limits), pairs, similarity, k_values
        )
    else:
        # A single shared link gives similarity 0, so pairs that share only one hub can be skipped.
        overlap = OverlapPlan(
            residuals_df, side, wanted=pairs, max_hubs=MAX_HUBS, limits=limits
        )
        votes = _sparse_votes(overlap, similarity, k_values)
    votes = votes.selectExpr(
        f"entity AS {side.key}",
        f"link AS {side.other.key}",
        "k",
        "int(n_neighbours)",
        "try_divide(weighted, weight) AS _correction",
    )

    rows = model.attach(pairs).withColumn("k", explode(lit(list(k_values))))
    rows = rows.join(votes, [*PAIR_COLUMNS, "k"], "left").fillna(
        0, ["n_neighbours", "_correction"]
    )
    prediction = clip(model.estimate() + col("_correction")).alias("prediction")
    return rows.select(*pairs.columns, "k", "n_neighbours", prediction)


def _sparse_votes(
    overlap: OverlapPlan, similarity: Measure, k_values: Sequence[int]
) -> DataFrame:
    votes = overlap.in_tiles(
        lambda tile: _sum_votes(tile, similarity, k_values), VOTES_SCHEMA
    )
    if not overlap.has_heavy:
        return votes
    candidates = overlap.heavy_witnesses(similarity).filter("measure > 0")
    nearest = top_k(
        candidates, ["entity", "link"], [desc("measure"), "other"], max(k_values)
    )
    nearest = nearest.withColumn("k", explode(lit(list(k_values)))).filter("rank <= k")
    aggregates = map(expr, ("count(*)", "sum(measure)", "sum(measure * y)"))
    return votes.union(nearest.groupBy("entity", "link", "k").agg(*aggregates))


def _sum_votes(tile: Tile, measure: Measure, k_values: Sequence[int]) -> Iterator[dict]:
    """Yield neighbour count, total similarity and weighted residual per requested pair and k."""
    count = np.zeros(tile.requests.num_rows, dtype=np.int64)
    weight_sum, weighted_sum = np.zeros((2, len(k_values), len(count)))
    for pairs in tile.blocks(tile.askers):
        request, left, right, residual = pairs.witnesses()
        if len(tile.hubs) > 1:
            pairs.include(left, right)
        # A candidate with no shared link misses the lookup and maps to the appended sentinel 0.
        similarity = np.append(measure(pairs.sum_of), 0)[pairs.find(left, right)]
        candidates = np.flatnonzero(similarity > 0)
        np.add.at(count, request[candidates], 1)

        # Only requests with more than k candidates need to be ranked.
        needs_ranking = count[request[candidates]] > min(k_values)
        ranked = candidates[needs_ranking]
        ranked = ranked[
            argsort_by_similarity(request[ranked], similarity[ranked], right[ranked])
        ]
        rank = np.arange(len(ranked)) - run_starts(request[ranked])
        for i, k in enumerate(k_values):
            nearest = np.append(candidates[~needs_ranking], ranked[rank < k])
            np.add.at(weight_sum[i], request[nearest], similarity[nearest])
            np.add.at(
                weighted_sum[i],
                request[nearest],
                similarity[nearest] * residual[nearest],
            )

    keys = {name: values(tile.requests, name) for name in ("entity", "link")}
    for i, k in enumerate(k_values):
        sums = {"weight": weight_sum[i], "weighted": weighted_sum[i]}
        yield {
            **keys,
            "k": np.full(len(count), k),
            "n_neighbours": np.minimum(count, k),
            **sums,
        }
