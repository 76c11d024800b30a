"""Test the closed-form models on inputs small enough to verify by hand."""

from __future__ import annotations

from functools import partial

import pytest
from pyspark.sql.functions import col
from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression

from starcast.columns import MOVIES, USERS
from starcast.models import baseline
from starcast.models.baseline import BiasSettings, predict_baseline
from starcast.models.direct import add_direct_scores
from starcast.models.knn import predict_knn
from starcast.models.registry import STANDARD_MODELS, Model
from starcast.models.slope_one import predict_slope_one
from starcast.models.training import Training
from starcast.operators import keyed, normalization
from starcast.operators.neighbours.overlap import TileLimits
from starcast.plans.predictions_sql import PREDICT_SLOPE_ONE
from tests.comparison import collect_by_pair, assert_same_table, collect_all, run_sql
from tests.tables import (
    PAIRS_SCHEMA,
    make_skewed_ratings,
    make_df,
    make_low_rank_ratings,
)

SIX_RATINGS = [(1, 1, 5), (1, 2, 3), (2, 1, 4), (2, 3, 2), (3, 2, 1), (3, 3, 5)]
QUERY_PAIRS = [(1, 3), (2, 2), (3, 1), (1, 9), (9, 1), (9, 9)]
MEAN = 10 / 3


@pytest.fixture(scope="module")
def training(spark):
    return Training.of(make_df(spark, SIX_RATINGS))


@pytest.fixture(scope="module")
def predictions(spark, training):
    pairs = make_df(spark, QUERY_PAIRS, PAIRS_SCHEMA).selectExpr("*", "'kept' AS note")
    return collect_all(
        {
            name: partial(model.predict, training, pairs)
            for name, model in STANDARD_MODELS.items()
        }
    )


@pytest.mark.parametrize("name", STANDARD_MODELS)
def test_model_predicts_each_pair_once_and_preserves_extra_columns(predictions, name):
    rows = predictions[name].result().to_pandas()
    assert sorted(rows.columns) == ["movie_id", "note", "prediction", "user_id"]
    assert sorted(zip(rows.user_id, rows.movie_id)) == sorted(QUERY_PAIRS)
    assert rows.prediction.between(-1, 7).all()


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("global_median", [3.5] * 6),
        ("user_median", [4, 3, 3, 4, MEAN, MEAN]),
        ("movie_mean", [3.5, 2, 4.5, MEAN, 4.5, MEAN]),
        ("movie_mean_deviation_user", [25 / 6, 5 / 3, 25 / 6, 4, 4.5, MEAN]),
        ("movie_mean_rescaled", [4.5, 1.5, 4, 4, 13 / 3, MEAN]),
        ("slope_one", [5, 1, 5, 4, MEAN, MEAN]),
    ],
)
def test_predictions_match_hand_computed_values(predictions, name, expected):
    rows = predictions[name].result().to_pandas().set_index(["user_id", "movie_id"])
    assert list(rows.prediction[QUERY_PAIRS]) == pytest.approx(expected)


def test_rescaling_wrapper_matches_built_in_scorer(spark, training, predictions):
    pairs = make_df(spark, QUERY_PAIRS, PAIRS_SCHEMA).selectExpr("*", "'kept' AS note")
    actual = STANDARD_MODELS["movie_median"].rescaled().predict(training, pairs)
    assert_same_table(actual, predictions["movie_median_rescaled"].result())


def test_model_wraps_spark_ml_estimator(spark):
    training = Training(make_df(spark, [(user, 1, user) for user in (1, 2, 3)]))
    assembler = VectorAssembler(inputCols=["user_id"], outputCol="features")
    model = Model.of_estimator(
        Pipeline(stages=[assembler, LinearRegression(labelCol="rating")])
    )
    (row,) = model.predict(training, make_df(spark, [(4, 1)], PAIRS_SCHEMA)).collect()
    assert tuple(row) == pytest.approx((4, 1, 4))


def test_medians_of_fractional_ratings(spark):
    rows = [(1, 1, 0.5), (1, 2, 2.25), (1, 3, 7.0), (2, 1, 3.0)]
    training = Training(make_df(spark, rows, f"{PAIRS_SCHEMA}, rating double"))
    scorers = ["global_median", "user_median", "movie_median"]
    scores = add_direct_scores(
        training, make_df(spark, [(1, 1)], PAIRS_SCHEMA), scorers
    )
    assert collect_by_pair(scores, *scorers) == {(1, 1): (2.625, 2.25, 1.75)}


@pytest.mark.parametrize("method", normalization.METHODS)
def test_denormalize_inverts_normalize(training, method):
    normalized = normalization.normalize(training.ratings, training.users, method)
    predicted = normalized.withColumnRenamed("rating", "prediction")
    restored = normalization.denormalize(predicted, training.users, method)
    assert collect_by_pair(restored, "prediction") == pytest.approx(
        {row[:2]: row[2] for row in SIX_RATINGS}
    )


def test_baseline_with_zero_sweeps_predicts_global_mean(spark, training):
    predicted = predict_baseline(
        training, make_df(spark, QUERY_PAIRS, PAIRS_SCHEMA), BiasSettings(sweeps=0)
    )
    assert collect_by_pair(predicted, "prediction") == pytest.approx(
        dict.fromkeys(QUERY_PAIRS, MEAN)
    )


def test_biases_match_with_and_without_broadcast(spark, monkeypatch):
    ratings = make_df(spark, make_skewed_ratings(seed=1, hubs=1))
    broadcast = predict_baseline(
        Training(ratings), ratings, BiasSettings(sweeps=2)
    ).toArrow()
    monkeypatch.setattr(keyed, "MAX_BROADCAST_KEYS", 0)
    shuffled = predict_baseline(Training(ratings), ratings, BiasSettings(sweeps=2))
    assert_same_table(shuffled, broadcast)


def test_biases_above_broadcast_limit_are_fitted_without_joining_ratings(
    spark, monkeypatch
):
    ratings = make_df(spark, make_low_rank_ratings(60, 60, density=0.005)).withColumn(
        "rating", col("rating") / 3
    )
    settings = BiasSettings(sweeps=3, user_damping=0, movie_damping=2.5)
    expected = predict_baseline(
        Training(ratings), ratings, settings, explain=True
    ).toArrow()
    monkeypatch.setattr(keyed, "MAX_BROADCAST_KEYS", 0)
    monkeypatch.delattr(baseline, "_refit")
    assert_same_table(
        predict_baseline(Training(ratings), ratings, settings, explain=True), expected
    )


def test_biases_are_unchanged_when_skew_prevents_partitioning_by_user(
    spark, monkeypatch
):
    ratings = make_df(spark, make_low_rank_ratings(60, 60, density=0.017))
    expected = predict_baseline(
        Training(ratings), ratings, BiasSettings(sweeps=2)
    ).toArrow()
    monkeypatch.setattr(baseline, "task_count", lambda *_: 6)
    actual = predict_baseline(Training(ratings), ratings, BiasSettings(sweeps=2))
    assert_same_table(actual, expected)


@pytest.mark.parametrize("hub_side", [MOVIES, USERS], ids=["hub movies", "hub users"])
def test_tiled_predictions_match_plain_joins(spark, hub_side):
    rows = make_skewed_ratings(seed=8, hubs=2)
    query_pairs = [
        (other, hub) for other in {row[0] for row in rows} for hub in (0, 1, 5, 6, 99)
    ]
    schema = f"{hub_side.other.key} bigint, {hub_side.key} bigint"
    training = Training(make_df(spark, rows, f"{schema}, rating int"))
    pairs = make_df(spark, query_pairs, schema)

    def run_knn(limits):
        settings = {
            "k": 3,
            "biases": BiasSettings(sweeps=1),
            "explain": True,
            "limits": limits,
        }
        return predict_knn(training, pairs, hub_side.other, **settings)

    def run_slope_one(limits):
        return predict_slope_one(training, pairs, explain=True, limits=limits)

    joins_only, *tiled_limits = (
        TileLimits(reach=-1),
        TileLimits(),
        TileLimits(matches=900, reach=60),
    )
    results = collect_all(
        {
            (model, limits): lambda model=model, limits=limits: model(limits)
            for model in (run_knn, run_slope_one)
            for limits in (joins_only, *tiled_limits)
        }
    )
    for (model, _), result in results.items():
        assert_same_table(result.result(), results[model, joins_only].result())
