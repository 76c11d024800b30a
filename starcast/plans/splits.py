"""Deterministic train/test splits of the current ratings."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from starcast.columns import PAIR_COLUMNS
from starcast.operators import splits
from starcast.scratch import new_folder
from starcast.sources.tables import load_ratings
from starcast.sources.versioned import write_table


def kfold_equal(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write five equal-sized folds for reuse in later runs and return the saved table."""
    folds_df = splits.equal_folds(_load_rating_triples(spark, data_dir), 5)
    return write_table(folds_df, out_dir or new_folder(spark, "folds"), "fold")


def kfold_balanced_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the train and test sets for four folds that together cover every rating."""
    return splits.train_test_sets(
        splits.balanced_folds(_load_rating_triples(spark, data_dir), 4), 4
    )


def split_fraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out exactly 10% of the ratings."""
    return splits.split_fraction(_load_rating_triples(spark, data_dir), Fraction(1, 10))


def split_three_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly split the ratings into train, validation and test sets with weights 6:2:2."""
    weights = {"train": 6, "validation": 2, "test": 2}
    return splits.split_by_chance(_load_rating_triples(spark, data_dir), weights)


def split_bernoulli(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each rating to the validation set with 1% probability."""
    return splits.split_by_chance(
        _load_rating_triples(spark, data_dir), {"validation": 1, "train": 99}
    )


def split_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out a third of each user's ratings, so every user remains in the training set."""
    return splits.split_per_user(_load_rating_triples(spark, data_dir), Fraction(1, 3))


def split_sample_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample one million ratings for training, or 85% if that is fewer, and hold out the rest."""
    return splits.split_sample(
        _load_rating_triples(spark, data_dir), 1_000_000, Fraction(85, 100)
    )


def _load_rating_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_ratings(spark, data_dir).select(*PAIR_COLUMNS, "rating")
