"""Queries that profile the ratings data before model training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from starcast.columns import PAIR_COLUMNS, USERS
from starcast.models.direct import evaluate_user_filters
from starcast.operators import normalization, profiling
from starcast.plans.inputs import hold_out, load_full_training_set
from starcast.sources.tables import (
    get_latest_ratings,
    load,
    load_ratings,
    filter_valid_ratings,
)


def rating_matrix_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row: the raw row count and the matrix's size, ranges, averages and density."""
    raw_df = load(spark, data_dir, "ratings")
    n_rows = lit(raw_df.count()).cast("bigint").alias("n_rows")
    return profiling.matrix_summary(get_latest_ratings(raw_df)).select(n_rows, "*")


def user_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's count, mean, median, variance and deviation from the average user."""
    return profiling.user_stats(load_ratings(spark, data_dir))


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each movie's rating count, mean, median and popularity rank."""
    return profiling.movie_stats(load_ratings(spark, data_dir))


def participation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rating counts per user and per movie, and count inactive users and movies."""
    return profiling.summarize_participation(load_ratings(spark, data_dir))


def inactive_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users with too few ratings to model reliably, along with their rating counts."""
    return profiling.find_inactive_ids(load_ratings(spark, data_dir), USERS)


def spammer_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users whose ratings are nearly constant or appear random."""
    return profiling.detect_spammers(load_ratings(spark, data_dir))


def spammer_removal_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how excluding spammers or inactive users affects the movie-mean model's RMSE."""
    return evaluate_user_filters(*hold_out(spark, data_dir))


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency of each star rating."""
    return profiling.star_histogram(load_ratings(spark, data_dir))


def user_profile_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return histograms of per-user variance, rating count and deviation."""
    return profiling.user_histograms(load_ratings(spark, data_dir))


def dense_matrix_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rating with contiguous row and column indices into the rating matrix."""
    return profiling.with_dense_indices(
        load_ratings(spark, data_dir).select(*PAIR_COLUMNS, "rating")
    )


def normalize_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each rating per user with the mean, variance and deviation methods."""
    training_set = load_full_training_set(spark, data_dir)
    normalized_columns = [
        normalization.normalize_column(m).alias(f"by_{m}")
        for m in normalization.METHODS
    ]
    return training_set.ratings.join(training_set.users, "user_id").select(
        *PAIR_COLUMNS, "rating", *normalized_columns
    )


def approx_matrix_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users, movies and pairs per month and overall, using sketches."""
    events_df = filter_valid_ratings(load(spark, data_dir, "ratings"))
    return profiling.estimate_distinct_counts(
        profiling.build_monthly_sketches(events_df)
    )


def approx_rescaled_movie_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each movie's median deviation-adjusted rating, using bounded memory per movie."""
    return profiling.approx_rescaled_medians(
        load_ratings(spark, data_dir).select(*PAIR_COLUMNS, "rating")
    )
