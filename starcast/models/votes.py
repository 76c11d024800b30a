"""k-NN prediction from fixed neighbour lists.

A pair's *voters* are the neighbours of its user (or movie) that have a rating for its movie (or
user). Their ratings are aggregated in three ways:

* ``plain``: the unweighted mean.
* ``weighted``: the mean weighted by similarity.
* ``centred``: the entity's mean plus the weighted mean of the neighbours' mean-centred ratings.

With no voters or zero total weight, predictions fall back to the movie mean, then the global mean.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, explode, expr, lit

from starcast.columns import PAIR_COLUMNS, Side
from starcast.functions.stars import rmse, round_to_precision
from starcast.models.training import Training
from starcast.operators.keyed import lookup
from starcast.operators.ranking import mark_best
from starcast.scratch import materialize

_ESTIMATE_SQL = {
    "plain": "try_divide(stars, n_used)",
    "weighted": "try_divide(weighted_stars, weight)",
    "centred": "own_mean + try_divide(weighted_gaps, weight)",
}
METHODS = tuple(_ESTIMATE_SQL)


def predict_by_votes(
    training: Training, pairs: DataFrame, voters: DataFrame, side: Side
) -> DataFrame:
    """Add ``n_used`` and a prediction column per method, from one similarity measure's voters."""
    sums = (
        _with_voter_means(training, voters, side)
        .groupBy(PAIR_COLUMNS)
        .agg(*_vote_sums())
    )
    joined_df = _with_means(training, pairs, side).join(sums, PAIR_COLUMNS, "left")
    return joined_df.select(
        *pairs.columns, expr("int(coalesce(n_used, 0)) AS n_used"), *_estimate_columns()
    )


def tune_list_length(
    training: Training,
    held_out: DataFrame,
    voters: DataFrame,
    side: Side,
    k_values: Sequence[int],
) -> DataFrame:
    """Return ``(method, k, n, rmse, is_best)`` for each k, given the voters for the largest k."""
    exploded_k = explode(lit(sorted(set(k_values)))).alias("k")
    votes = _with_voter_means(training, voters, side)
    if "voter_mean" not in voters.columns:
        # The join spreads a pair's votes across partitions, so partial aggregation could shuffle
        # up to one row per vote and k. Repartition by pair first to shuffle each vote only once.
        votes = votes.repartition(*PAIR_COLUMNS)
    votes = votes.select("*", exploded_k).filter("rank <= k")
    sums = votes.groupBy(*PAIR_COLUMNS, "k").agg(*_vote_sums())
    examples = _with_means(training, held_out, side).select("*", exploded_k)
    estimates = examples.join(sums, [*PAIR_COLUMNS, "k"], "left").select(
        "k", "rating", *_estimate_columns()
    )
    # Placeholder rows with a null rating keep every k in the report without affecting the metrics.
    placeholder_df = training.spark.range(1).select(exploded_k)
    scores = (
        estimates.unionByName(placeholder_df, allowMissingColumns=True)
        .groupBy("k")
        .agg(
            count("rating").alias("n"),
            *(rmse(method).alias(method) for method in METHODS),
        )
        .unpivot(["k", "n"], list(METHODS), "method", "rmse")
        .select("method", "k", "n", "rmse")
    )
    return mark_best(scores, [round_to_precision("rmse"), "k"], "method")


def voters_from_lists(
    training: Training, pairs: DataFrame, neighbours: DataFrame, side: Side
) -> DataFrame:
    """Compute the result of ``NeighbourSearch.voters`` from one measure's stored neighbour lists.

    The voters are the intersection of the entity's neighbours and the raters of the pair's other
    id. Each pair joins through the smaller set, so even an id with millions of ratings costs no
    more than the length of the neighbour list.
    """
    entity_key, other_key = side.key, side.other.key
    other_stats = training.of_side(side.other)
    votes = training.ratings.selectExpr(
        f"{entity_key} AS neighbour_id", other_key, "rating AS vote"
    )
    neighbours = neighbours.select(entity_key, "neighbour_id", "rank", "similarity")
    list_lengths = neighbours.groupBy(entity_key).agg(count("*").alias("list_length"))
    query_pairs = (
        pairs.select(PAIR_COLUMNS)
        .distinct()
        .join(other_stats.select(other_key, "n_ratings"), other_key)
    )
    query_pairs = materialize(
        lookup(query_pairs, list_lengths, entity_key, "inner"), "asked"
    )
    n_pairs = query_pairs.count()

    # Neighbour lists compress so well that Spark underestimates their size, so set join strategies.
    many_rater_pairs = query_pairs.filter("n_ratings > list_length").select(
        PAIR_COLUMNS
    )
    candidates = lookup(neighbours, many_rater_pairs, entity_key, "inner", n_pairs)
    few_rater_pairs = query_pairs.filter("n_ratings <= list_length").select(
        PAIR_COLUMNS
    )
    raters = lookup(votes, few_rater_pairs, other_key, "inner", n_pairs)
    voters_via_raters = neighbours.join(
        raters.hint("merge"), [entity_key, "neighbour_id"]
    )
    return voters_via_raters.unionByName(
        candidates.join(votes, [other_key, "neighbour_id"])
    )


def _with_voter_means(training: Training, voters: DataFrame, side: Side) -> DataFrame:
    """Add ``voter_mean`` if it is missing. The join may shuffle one row per vote."""
    if "voter_mean" in voters.columns:
        return voters
    means = training.of_side(side).select(side.key, f"{side.name}_mean")
    return voters.join(means.toDF("neighbour_id", "voter_mean"), "neighbour_id")


def _vote_sums() -> list[Column]:
    return [
        expr("count(*) AS n_used"),
        expr("sum(vote) AS stars"),
        expr("sum(similarity) AS weight"),
        expr("sum(similarity * vote) AS weighted_stars"),
        expr("sum(similarity * (vote - voter_mean)) AS weighted_gaps"),
    ]


def _with_means(training: Training, pairs: DataFrame, side: Side) -> DataFrame:
    entity_means = training.of_side(side).selectExpr(
        side.key, f"{side.name}_mean AS own_mean"
    )
    fallback_df = training.or_movie_mean(pairs, lit(None)).withColumnRenamed(
        "prediction", "fallback"
    )
    return fallback_df.join(entity_means, side.key, "left")


def _estimate_columns() -> list[Column]:
    return [
        expr(f"coalesce({sql}, fallback) AS {name}")
        for name, sql in _ESTIMATE_SQL.items()
    ]
