"""Error metrics. Predictions are always joined to true ratings by pair, never by row position."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr

from starcast.columns import PAIR_COLUMNS
from starcast.functions.stars import (
    clip,
    nearest_star,
    rmse,
    round_to_precision,
    squared_error,
)
from starcast.operators.keyed import lookup
from starcast.operators.ranking import with_position
from starcast.scratch import materialize


def join_true_ratings(
    predictions: DataFrame, ratings: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add each pair's true ``rating``. With ``how="left"``, unrated pairs get a null rating."""
    return predictions.join(ratings.select(*PAIR_COLUMNS, "rating"), PAIR_COLUMNS, how)


def errors(scored: DataFrame, *group_cols: str) -> DataFrame:
    """Return the rated and unrated row counts, RMSE and mean signed error for each group."""
    return scored.groupBy(*group_cols).agg(
        expr("count(rating) AS n_scored"),
        expr("count_if(rating IS NULL) AS n_unrated"),
        rmse().alias("rmse"),
        expr("avg(rating - prediction) AS signed_error"),
    )


def macro_rmse(scored: DataFrame, *group_cols: str) -> DataFrame:
    """Return each group's macro RMSE: the root of the mean per-movie MSE of clipped predictions."""
    mse = avg(squared_error(clip("prediction"))).alias("mse")
    movie_metrics = scored.groupBy(*group_cols, "movie_id").agg(mse)
    return movie_metrics.groupBy(*group_cols).agg(expr("sqrt(avg(mse)) AS macro_rmse"))


def loss_summary(scored: DataFrame) -> DataFrame:
    """Return one row with the scored and unscored rating counts, the RMSE and the macro RMSE."""
    movie_metrics = scored.groupBy("movie_id").agg(
        expr("count(prediction) AS n_scored"),
        expr("count_if(prediction IS NULL) AS n_unscored"),
        F.sum(squared_error()).alias("sse"),
        avg(squared_error(clip("prediction"))).alias("clipped_mse"),
    )
    return movie_metrics.selectExpr(
        "coalesce(sum(n_scored), 0) AS n_scored",
        "coalesce(sum(n_unscored), 0) AS n_unscored",
        "sqrt(try_divide(sum(sse), sum(n_scored))) AS rmse",
        "sqrt(avg(clipped_mse)) AS macro_rmse",
    )


def fold_report(scored: DataFrame) -> DataFrame:
    """Return ``n`` and ``rmse`` per model and fold, plus ``cv_rmse``, the model's mean fold RMSE."""
    fold_metrics = scored.groupBy("model", "fold").agg(
        count("*").alias("n"), rmse().alias("rmse")
    )
    return fold_metrics.withColumn(
        "cv_rmse", avg("rmse").over(Window.partitionBy("model"))
    )


def fold_coverage(predictions: DataFrame, ratings: DataFrame) -> DataFrame:
    """Return ``errors`` per model and fold, plus ``n_missing``: rated pairs only others predict."""
    joined_df = materialize(join_true_ratings(predictions, ratings, "left"), "matched")
    rated_pairs = (
        joined_df.filter("rating IS NOT NULL").select("fold", *PAIR_COLUMNS).distinct()
    )
    fold_sizes = rated_pairs.groupBy("fold").agg(count("*").alias("n_rated"))
    return lookup(errors(joined_df, "model", "fold"), fold_sizes, "fold").selectExpr(
        "model",
        "fold",
        "n_scored",
        "n_unrated",
        "coalesce(n_rated, 0) - n_scored AS n_missing",
        "rmse",
        "signed_error",
    )


def rank_models(scored: DataFrame) -> DataFrame:
    """Rank models by mean fold RMSE, with the pooled and macro RMSE of their clipped predictions."""
    grouping_sets = [["model", "fold"], ["model", "movie_id"]]
    group_metrics = scored.groupingSets(grouping_sets, "model", "fold", "movie_id").agg(
        count("*").alias("n"),
        rmse().alias("rmse"),
        F.sum(squared_error(clip("prediction"))).alias("clipped_sse"),
    )
    fold_filter = "FILTER (WHERE movie_id IS NULL)"
    movie_filter = "FILTER (WHERE movie_id IS NOT NULL)"
    model_metrics = group_metrics.groupBy("model").agg(
        expr(f"sum(n) {fold_filter} AS n"),
        expr(f"int(count(*) {fold_filter}) AS n_folds"),
        expr(f"avg(rmse) {fold_filter} AS cv_rmse"),
        expr(
            f"sqrt(sum(clipped_sse) {fold_filter} / sum(n) {fold_filter}) AS pooled_rmse"
        ),
        expr(f"sqrt(avg(clipped_sse / n) {movie_filter}) AS macro_rmse"),
    )
    ranked_df = with_position(
        model_metrics, [round_to_precision("cv_rmse"), "model"], "position"
    )
    return ranked_df.selectExpr(
        "model", "int(position + 1) AS rank", *model_metrics.columns[1:]
    )


def confusion_matrix(scored: DataFrame) -> DataFrame:
    """Count true versus rounded predicted ratings per model, with shares of each true rating."""
    predicted_stars = (
        nearest_star(clip("prediction")).cast("int").alias("predicted_stars")
    )
    counts = scored.groupBy("model", "rating", predicted_stars).agg(
        count("*").alias("n")
    )
    row_total = F.sum("n").over(Window.partitionBy("model", "rating"))
    return counts.withColumn("share", col("n") / row_total)
