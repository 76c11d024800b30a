"""Shared query inputs: the fixed train/test split, the full training set and saved factors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcast.columns import MOVIES, PAIR_COLUMNS, USERS
from starcast.models.factors import Factors
from starcast.models.training import Training
from starcast.scratch import materialize
from starcast.sources.tables import NUM_STORED_FACTORS, load_factors, load_ratings


def hold_out(
    spark: SparkSession,
    data_dir: str,
    test_modulus: int = 5,
    keep: tuple[str, ...] = (),
) -> tuple[Training, DataFrame]:
    """Load the current ratings from ``data_dir`` and split them with ``split_train_test``."""
    return split_train_test(load_ratings(spark, data_dir), test_modulus, keep)


def split_train_test(
    ratings: DataFrame, test_modulus: int = 5, keep: tuple[str, ...] = ()
) -> tuple[Training, DataFrame]:
    """Return the train and test sets, holding out rating IDs divisible by ``test_modulus``."""
    columns = [*PAIR_COLUMNS, "rating", *keep]
    is_test_expr = f"rating_id % {test_modulus} = 0 AS held"
    split_df = materialize(ratings.selectExpr(*columns, is_test_expr), "hold-out")
    return Training(split_df.filter("NOT held").select(columns)), split_df.filter(
        "held"
    ).select(columns)


def load_full_training_set(spark: SparkSession, data_dir: str) -> Training:
    """Load all current ratings as a training set."""
    return Training.of(load_ratings(spark, data_dir).select(*PAIR_COLUMNS, "rating"))


def load_saved_factors(spark: SparkSession, data_dir: str) -> Factors:
    """Load the valid user and movie vectors of the saved factor model."""
    user_factors, movie_factors = (
        load_factors(spark, data_dir, side) for side in (USERS, MOVIES)
    )
    return Factors(user_factors, movie_factors, NUM_STORED_FACTORS)
