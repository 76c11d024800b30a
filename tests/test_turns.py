"""Tests that large model fits run sequentially and leave only their results on disk."""

from __future__ import annotations

import threading
import time

import pytest

from starcast import turns
from starcast.models.als import AlsSettings
from starcast.models.registry import Model, predict_wide, run_models
from starcast.models.training import Training
from starcast.parallel import map_concurrently
from starcast.scratch import materialize
from tests.disk import labels, track_stored_tables
from tests.tables import make_df, make_low_rank_ratings

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@pytest.fixture
def ratings(spark):
    df = make_df(spark, make_low_rank_ratings(30, 12, density=0.5))
    return materialize(
        df.selectExpr("*", "pmod(hash(user_id, movie_id), 2) AS fold"), "ratings"
    )


@pytest.fixture
def large_model(spark, monkeypatch):
    """Yield a model treated as large, asserting that its fits never overlap or leave scratch tables."""
    monkeypatch.setattr(turns, "RATINGS_PER_CORE", 0)
    tracked_tables = track_stored_tables(monkeypatch)
    fit_lock = threading.Lock()

    def predict(training, pairs):
        assert (
            fit_lock.acquire(blocking=False)
            and spark.conf.get(SHUFFLE_CLEANUP_CONF) == "true"
        )
        fitted_df = materialize(spark.range(1).selectExpr("3D AS prediction"), "fitted")
        time.sleep(0.1)
        fit_lock.release()
        return pairs.crossJoin(fitted_df)

    yield Model(predict)
    assert labels(tracked_tables).count("fitted") > 1 and "fitted" not in labels(
        tracked_tables, only_left=True
    )
    assert spark.conf.get(SHUFFLE_CLEANUP_CONF, None) is None


def test_small_fits_run_concurrently_and_nested_fits_do_not_block(spark):
    barrier = threading.Barrier(2, timeout=30)

    def fit(_):
        with turns.turn(spark, 10), turns.turn(spark, 10**12):
            barrier.wait()

    map_concurrently(spark, fit, range(2))


def test_run_models_trains_large_models_sequentially(ratings, large_model):
    prediction_dfs, _ = run_models(
        Training(ratings), ratings, {"a": large_model, "b": large_model}
    )
    assert [df.filter("prediction = 3").count() for df in prediction_dfs] == [
        ratings.count()
    ] * 2


def test_predict_wide_trains_large_models_sequentially(ratings, large_model):
    predictions_df = predict_wide(
        Training(ratings), ratings, {"a": large_model, "b": large_model}
    )
    assert predictions_df.filter("a = 3 AND b = 3").count() == ratings.count()
