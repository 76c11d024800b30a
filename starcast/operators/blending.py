"""Weighted sums of several models' predictions.

Predictions are first pivoted to one row per pair, with an array ``members`` that holds one entry
per model. Any number of blends can then be computed as column expressions on that row.
"""

from __future__ import annotations

import logging
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    array_size,
    col,
    count_distinct,
    expr,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from starcast.columns import PAIR_COLUMNS
from starcast.functions.stars import (
    clip,
    nearest_star,
    rmse,
    squared_error,
    star_above,
    star_below,
)
from starcast.functions.vectors import weighted_sum
from starcast.operators.evaluation import join_true_ratings
from starcast.operators.keyed import (
    collect_bounded,
    collect_distinct_values,
    create_small_df,
)

log = logging.getLogger(__name__)

Weights = Mapping[str, float]

FOLD_PAIR_KEYS = ["fold", *PAIR_COLUMNS]
# Rounding functions for a model's whole-star variants, keyed by model name suffix.
ROUNDING_VARIANTS = {"_ceil": star_above, "_floor": star_below, "_round": nearest_star}


def pivot_predictions(
    predictions: DataFrame,
    models: Sequence[str],
    keys: Sequence[str],
    *extra_aggs: Column,
) -> DataFrame:
    """Pivot to the keys and a ``members`` array in ``models`` order; missing predictions are null.

    If ``predictions`` is a log with a ``row_id``, the same aggregation keeps each model's latest
    write. ``extra_aggs`` are additional aggregates over the models' rows.
    """
    filtered_df = predictions.filter(col("model").isin(list(models)))
    filtered_df = filtered_df.withColumn(
        "member", array_position(lit(list(models)), col("model"))
    )
    member_conditions = [
        col("member") == position for position in range(1, len(models) + 1)
    ]
    if "row_id" in predictions.columns:
        members = [
            max_by("prediction", when(is_member, col("row_id")))
            for is_member in member_conditions
        ]
    else:
        # With no duplicates, partial aggregation saves nothing, so shuffle before widening the rows.
        filtered_df = filtered_df.repartition(*PAIR_COLUMNS)
        members = [
            F.max(when(is_member, col("prediction"))) for is_member in member_conditions
        ]
    members_array = array(*members).cast("array<double>").alias("members")
    return filtered_df.groupBy(*keys).agg(members_array, *extra_aggs)


def build_blend_examples(
    predictions: DataFrame, models: Sequence[str], ratings: DataFrame
) -> DataFrame:
    """Return ``(fold, members, rating)`` for each fold and rated pair that all models predict."""
    pivoted_df = pivot_predictions(predictions, models, FOLD_PAIR_KEYS)
    complete_df = pivoted_df.filter(
        " AND ".join(f"members[{i}] IS NOT NULL" for i in range(len(models)))
    )
    return join_true_ratings(complete_df, ratings).select("fold", "members", "rating")


def blend(predictions: DataFrame, weights: Weights) -> DataFrame:
    """Return ``(user_id, movie_id, n_models, prediction)``: clipped, null if a model is missing."""
    return pivot_predictions(predictions, list(weights), PAIR_COLUMNS).select(
        *PAIR_COLUMNS,
        array_size(array_compact("members")).alias("n_models"),
        clip(weighted_sum("members", list(weights.values()))).alias("prediction"),
    )


def filter_stored_models(predictions: DataFrame, models: Collection[str]) -> list[str]:
    """Return the given models that have at least one prediction."""
    return collect_distinct_values(
        predictions.filter(col("model").isin(list(models))), "model"
    )


def models_in_all_folds(predictions: DataFrame) -> list[str]:
    """Return the models with the highest fold count, which excludes any that were stopped early."""
    folds = predictions.groupBy("model").agg(count_distinct("fold"))
    fold_counts = dict(collect_bounded(folds, "models"))
    return sorted(
        model
        for model, count in fold_counts.items()
        if count == max(fold_counts.values())
    )


def prune_blends(
    predictions: DataFrame, blends: Mapping[str, Weights]
) -> dict[str, Weights]:
    """Drop zero weights and models with no stored predictions, logging a warning for the latter."""
    stored_models = filter_stored_models(
        predictions, {model for weights in blends.values() for model in weights}
    )
    pruned = {}
    for name, weights in blends.items():
        nonzero_weights = {
            model: weight for model, weight in weights.items() if weight != 0
        }
        pruned[name] = {
            model: weight
            for model, weight in nonzero_weights.items()
            if model in stored_models
        }
        if missing_models := sorted(nonzero_weights.keys() - stored_models):
            log.warning(
                "blend %s skips models that are not stored: %s",
                name,
                ", ".join(missing_models),
            )
    return pruned


def blend_folds(predictions: DataFrame, blends: Mapping[str, Weights]) -> DataFrame:
    """``(blend, fold, user_id, movie_id, prediction)``, unclipped, where all members predict."""
    models = sorted({model for weights in blends.values() for model in weights})
    blend_structs = [
        struct(
            lit(name), weighted_sum("members", [weights.get(model) for model in models])
        )
        for name, weights in blends.items()
    ]
    exploded_blends = inline(
        array(*blend_structs).cast("array<struct<blend: string, prediction: double>>")
    )
    blended_df = pivot_predictions(predictions, models, FOLD_PAIR_KEYS).select(
        *FOLD_PAIR_KEYS, exploded_blends
    )
    return blended_df.filter("prediction IS NOT NULL").select(
        "blend", *FOLD_PAIR_KEYS, "prediction"
    )


def score_blends(
    predictions: DataFrame, blends: Mapping[str, Weights], ratings: DataFrame
) -> DataFrame:
    """Return each blend's mean unclipped fold RMSE and its clipped RMSE pooled over all folds."""
    by_fold = join_true_ratings(blend_folds(predictions, blends), ratings).groupBy(
        "blend", "fold"
    )
    scores = (
        by_fold.agg(
            F.count("*").alias("n"),
            rmse().alias("rmse"),
            F.sum(squared_error(clip("prediction"))).alias("clipped_sse"),
        )
        .groupBy("blend")
        .agg(
            expr("sum(n) AS n_cases"),
            expr("avg(rmse) AS cv_rmse"),
            expr("sqrt(sum(clipped_sse) / sum(n)) AS pooled_rmse"),
        )
    )
    member_counts = [(name, len(weights)) for name, weights in blends.items()]
    all_blends_df = create_small_df(
        ratings.sparkSession, member_counts, "blend string, n_members int"
    )
    return all_blends_df.join(scores, "blend", "left").fillna(0, "n_cases")
