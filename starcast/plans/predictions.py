"""Queries that return held-out ratings alongside the predictions of closed-form models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcast.columns import PAIR_COLUMNS
from starcast.functions.stars import (
    nearest_star,
    round_to_precision,
    star_above,
    star_below,
)
from starcast.models.direct import (
    add_direct_scores,
    predict_direct,
    add_denormalised_movie_means,
)
from starcast.models.registry import STANDARD_MODELS, predict_wide
from starcast.plans.inputs import hold_out
from starcast.scratch import new_folder
from starcast.sources.csv_files import read_deviations, write_deviations


def predict_global_and_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict with the global and per-user mean and median."""
    scorers = ["global_mean", "global_median", "user_mean", "user_median"]
    return add_direct_scores(*hold_out(spark, data_dir), scorers)


def predict_movie_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict with the movie mean and median, both raw and rescaled by user deviation."""
    scorers = [
        "movie_mean",
        "movie_median",
        "movie_mean_rescaled",
        "movie_median_rescaled",
    ]
    return add_direct_scores(*hold_out(spark, data_dir), scorers)


def predict_movie_plus_deviation(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict the movie mean or median plus the user deviation, round-tripped through CSV."""
    training_set, test_df = hold_out(spark, data_dir)
    deviations_path = write_deviations(
        training_set.users, out_dir or new_folder(spark, "deviations")
    )
    base_scorers = ["movie_mean_deviation_user", "movie_median_deviation_user"]
    scorers = [*base_scorers, *(f"{name}_rescaled" for name in base_scorers)]
    return add_direct_scores(
        training_set, test_df, scorers, read_deviations(spark, deviations_path)
    )


def predict_whole_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the movie mean plus user deviation, rounded down, up and to the nearest star."""
    predictions_df = predict_direct(
        *hold_out(spark, data_dir), "movie_mean_deviation_user"
    )
    rounding_fns = {
        "stars_down": star_below,
        "stars_up": star_above,
        "stars_nearest": nearest_star,
    }
    star_columns = [
        round_fn("value").cast("int").alias(name)
        for name, round_fn in rounding_fns.items()
    ]
    return predictions_df.withColumn("value", round_to_precision("prediction")).select(
        *PAIR_COLUMNS, "rating", *star_columns
    )


def recover_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the movie's mean normalised rating, denormalised to each user's scale."""
    return add_denormalised_movie_means(
        *hold_out(spark, data_dir), ["mean", "variance"]
    )


def predict_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the global mean plus regularised user and movie biases."""
    return (
        STANDARD_MODELS["baseline"]
        .using(explain=True)
        .predict(*hold_out(spark, data_dir))
    )


def predict_slope_one(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the user mean plus the movie's mean difference from the user's other movies."""
    return (
        STANDARD_MODELS["slope_one"]
        .using(explain=True)
        .predict(*hold_out(spark, data_dir))
    )


def predict_knn_item(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the baseline adjusted by the 60 most similar movies that the user rated."""
    return (
        STANDARD_MODELS["knn_item"]
        .using(explain=True)
        .predict(*hold_out(spark, data_dir))
    )


def predict_knn_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the baseline adjusted by the 300 most similar users who rated the movie."""
    return (
        STANDARD_MODELS["knn_user"]
        .using(explain=True)
        .predict(*hold_out(spark, data_dir))
    )


def predict_rescaled_baseline_slope_one(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Predict with the baseline and Slope One models fitted on deviation-adjusted ratings."""
    return _predict_with_models(
        spark, data_dir, "baseline_rescaled", "slope_one_rescaled"
    )


def predict_rescaled_knn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict with item-based and user-based kNN fitted on deviation-adjusted ratings."""
    return _predict_with_models(
        spark, data_dir, "knn_item_rescaled", "knn_user_rescaled"
    )


def _predict_with_models(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    models = {name: STANDARD_MODELS[name] for name in names}
    return predict_wide(*hold_out(spark, data_dir), models)
