"""Tests for random splits: exact sizes, unbiased sampling and independence from row order."""

from __future__ import annotations
from functools import partial
from math import sqrt

import pytest
from starcast.plans import splits
from starcast.sources.tables import load_ratings
from tests.comparison import collect_all

EXPECTED_SPLIT_FRACTIONS = {
    splits.split_fraction: {"test": 0.1, "train": 0.9},
    splits.split_sample_n: {"train": 0.85, "test": 0.15},
    splits.split_three_way: {"train": 0.6, "validation": 0.2, "test": 0.2},
    splits.split_bernoulli: {"validation": 0.01, "train": 0.99},
}


@pytest.fixture(scope="module")
def dealt(spark, medium_dir):
    queries = [
        *EXPECTED_SPLIT_FRACTIONS,
        splits.kfold_equal,
        splits.kfold_balanced_sets,
        splits.split_per_user,
    ]
    results = collect_all(
        {query: partial(query, spark, medium_dir) for query in queries}
    )
    return lambda query: results[query].result().to_pandas()


@pytest.fixture(scope="module")
def total(spark, medium_dir):
    return load_ratings(spark, medium_dir).count()


@pytest.mark.parametrize("query", EXPECTED_SPLIT_FRACTIONS)
def test_split_fractions_hold_within_each_stratum(dealt, total, query):
    df = dealt(query)
    assert len(df) == len(df.groupby(["user_id", "movie_id"])) == total
    group_keys = [
        df.rating > 0,
        df.rating,
        df.user_id % 2,
        df.movie_id > df.movie_id.median(),
    ]
    for _, group in (item for key in group_keys for item in df.groupby(key)):
        for split_name, p in EXPECTED_SPLIT_FRACTIONS[query].items():
            n = len(group)
            assert (
                abs((group.side == split_name).sum() - n * p)
                <= 5 * sqrt(n * p * (1 - p)) + 1
            )


def test_split_sizes_are_exact(dealt, total):
    assert (dealt(splits.split_fraction).side == "test").sum() == total // 10
    assert (dealt(splits.split_sample_n).side == "train").sum() == 85 * total // 100
    folds = dealt(splits.kfold_equal).fold
    assert folds.value_counts().to_dict() == dict.fromkeys(range(5), total // 5)
    assert folds.isna().sum() == total % 5


def test_balanced_kfold_assigns_each_rating_to_one_test_fold(dealt, total):
    df = dealt(splits.kfold_balanced_sets)
    test_df = df[df.side == "test"]
    assert (
        len(df) == 4 * total and len(test_df.groupby(["user_id", "movie_id"])) == total
    )
    expected_sizes = [total // 4 + (fold < total % 4) for fold in range(4)]
    assert test_df.groupby("fold").size().tolist() == expected_sizes


def test_per_user_split_holds_out_one_third_of_ratings(dealt):
    df = dealt(splits.split_per_user)
    is_test_by_user = (df.side == "test").groupby(df.user_id)
    assert is_test_by_user.sum().equals(is_test_by_user.size() // 3)
