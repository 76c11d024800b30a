"""Populate and update a fold store from precomputed predictions."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from starcast.operators.blending import ROUNDING_VARIANTS, filter_stored_models
from starcast.operators.keyed import collect_distinct_values
from starcast.parallel import MAX_CONCURRENT_JOBS, map_concurrently
from starcast.scratch import discard, materialize
from starcast.sources.fold_store import FoldStore

log = logging.getLogger(__name__)


def save_models(
    store: FoldStore,
    predictions: DataFrame,
    models: Sequence[str],
    max_workers: int = MAX_CONCURRENT_JOBS,
) -> None:
    """Save the named models' predictions concurrently, starting the writes in the given order."""
    # Partition by model first so that each save reads only its own partition.
    partitioned = materialize(
        predictions.filter(col("model").isin(list(models))), "models", "model"
    )

    def save_model(model: str) -> None:
        # An empty-string partition value is read back as null.
        store.save(model, partitioned.filter(coalesce("model", lit("")) == model))

    map_concurrently(store.spark, save_model, models, max_workers)
    discard(partitioned)


def save_missing_models(
    store: FoldStore, predictions: DataFrame, max_workers: int = MAX_CONCURRENT_JOBS
) -> list[str]:
    """Save models not yet stored, in name order, and return all model names in ``predictions``."""
    models = collect_distinct_values(predictions, "model")
    missing = [model for model in models if not store.has(model)]
    log.info(
        "%d of %d models are already stored", len(models) - len(missing), len(models)
    )
    save_models(store, predictions, missing, max_workers)
    return models


def update_store(
    store: FoldStore,
    updates: DataFrame,
    to_replace: Sequence[str],
    to_delete: Sequence[str] = (),
) -> DataFrame:
    """Overwrite the ``to_replace`` models, delete the ``to_delete`` models and reload the store.

    A model in ``to_replace`` with no rows in ``updates`` is left unchanged, as are unlisted models.
    """
    save_models(store, updates, filter_stored_models(updates, to_replace))
    for model in to_delete:
        store.delete(model)
    return store.load()


def add_rounded_variants(store: FoldStore, models: Sequence[str]) -> list[str]:
    """Save ceiling, floor and nearest-star variants of each model, and return their names."""
    # Load before saving anything, in case a model's name collides with another model's variant.
    originals = {model: store.load([model]) for model in models}

    def save_variant(variant: tuple[str, str]) -> str:
        model, suffix = variant
        rounded = originals[model].withColumn(
            "prediction", ROUNDING_VARIANTS[suffix]("prediction")
        )
        store.save(model + suffix, rounded)
        return model + suffix

    return map_concurrently(
        store.spark,
        save_variant,
        [(model, suffix) for model in models for suffix in ROUNDING_VARIANTS],
    )
