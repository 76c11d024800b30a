"""Registry of the named models that jobs run, cross-validate and blend.

A registry is a plain dict from name to ``Model``. Add your own predictor with
``{**STANDARD_MODELS, "mine": Model(predict_mine, {"damping": 5})}``.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.ml import Estimator
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode, lit, map_from_arrays

from starcast.columns import MOVIES, PAIR_COLUMNS, USERS
from starcast.models.als import AlsSettings, predict_als
from starcast.models.baseline import BiasSettings, predict_baseline
from starcast.models.direct import DIRECT_MODELS, add_direct_scores, predict_direct
from starcast.models.knn import predict_knn
from starcast.models.machine import BIASED_MF, FM, predict_by_ids
from starcast.models.ridge import PENALTY, predict_ridge
from starcast.models.sgd import predict_sgd
from starcast.models.slope_one import predict_slope_one
from starcast.models.stratified import descend
from starcast.models.training import Predictor, Training, rescaled
from starcast.operators.normalization import denormalize
from starcast.parallel import map_concurrently
from starcast.scratch import lasting_tables, materialize
from starcast.turns import materialize_in_fit_slot, turn

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Model:
    """A predictor with its parameters. If ``is_rescaled`` is set, it runs on normalized ratings."""

    predictor: Predictor
    parameters: Mapping[str, object] = field(default_factory=dict)
    is_rescaled: bool = False

    @classmethod
    def of_estimator(cls, estimator: Estimator) -> Model:
        """Wrap a ``pyspark.ml`` estimator or pipeline that adds a ``prediction`` column."""

        def fit_and_predict(training: Training, pairs: DataFrame) -> DataFrame:
            predictions = estimator.fit(training.ratings).transform(pairs)
            return predictions.selectExpr(*pairs.columns, "double(prediction)")

        return cls(fit_and_predict)

    def predict(self, training: Training, pairs: DataFrame) -> DataFrame:
        predictor = rescaled(self.predictor) if self.is_rescaled else self.predictor
        return predictor(training, pairs, **self.parameters)

    def using(self, **parameters: object) -> Model:
        """Return a copy with the given parameters, or fields of its ``settings``, overridden."""
        merged = dict(self.parameters)
        for name, value in parameters.items():
            if hasattr(merged.get("settings"), name):
                merged["settings"] = replace(merged["settings"], **{name: value})
            else:
                merged[name] = value
        return replace(self, parameters=merged)

    def describe(self) -> str:
        """Format the predictor and its parameters as text, stored with its fold predictions."""
        name = getattr(self.predictor, "__qualname__", type(self.predictor).__name__)
        text = f"{name}({', '.join(f'{k}={v!r}' for k, v in sorted(self.parameters.items()))})"
        return f"rescaled {text}" if self.is_rescaled else text

    @property
    def is_described(self) -> bool:
        """Whether ``describe`` uniquely identifies the model; false for lambdas and closures."""
        return "<" not in getattr(self.predictor, "__qualname__", "<object>")

    def rescaled(self) -> Model:
        """Return a copy that runs on normalized ratings."""
        return replace(self, is_rescaled=True)


DIRECT_SCORERS = {
    name: Model(predict_direct, {"scorer": name}) for name in DIRECT_MODELS
}

_FITTED_MODELS = {
    "als": Model(predict_als, {"size": AlsSettings.size}),
    "biased_mf": Model(predict_by_ids, {"settings": BIASED_MF}),
    "fm": Model(predict_by_ids, {"settings": FM}),
    "mf_ridge": Model(predict_ridge, {"penalty": PENALTY}),
    "mf_sgd": Model(predict_sgd),
    "baseline": Model(predict_baseline, {"settings": BiasSettings()}),
    "slope_one": Model(predict_slope_one),
    "knn_item": Model(predict_knn, {"side": MOVIES, "k": 60}),
    "knn_user": Model(predict_knn, {"side": USERS, "k": 300}),
}

# The thirty standard models. Slow models are listed first so that they are scheduled first.
STANDARD_MODELS = {
    **_FITTED_MODELS,
    **{f"{name}_rescaled": model.rescaled() for name, model in _FITTED_MODELS.items()},
    **DIRECT_SCORERS,
}
NEIGHBOUR_MODELS = {
    name: model for name, model in STANDARD_MODELS.items() if "knn" in name
}


def configure_models(
    models: Mapping[str, Model], settings: Mapping[str, Mapping[str, object]]
) -> dict[str, Model]:
    """Apply the parameter overrides in ``settings``, which is keyed by model name."""
    return {
        name: model.using(**settings.get(name, {})) for name, model in models.items()
    }


def group_models_by_job(models: Mapping[str, Model]) -> list[dict[str, Model]]:
    """Split the models into groups that each run as one job.

    Direct scorers share their joins, and SGD models trained on the same ratings share their
    stages. Every other model runs alone.
    """
    groups: dict[object, dict[str, Model]] = {}
    for name, model in models.items():
        if DIRECT_SCORERS.get(name) == model:
            key = predict_direct
        else:
            key = (
                (descend, model.is_rescaled)
                if hasattr(model.predictor, "plan")
                else name
            )
        groups.setdefault(key, {})[name] = model
    return list(groups.values())


def predict_group(
    training: Training, pairs: DataFrame, group: Mapping[str, Model]
) -> DataFrame:
    """Return ``pairs`` with a ``members`` array holding one prediction per model in ``group``.

    ``group`` must be one of the groups returned by ``group_models_by_job``.
    """
    first, *others = group.values()
    if not others:
        df = first.predict(training, pairs)
        columns = ["prediction"]
    elif hasattr(first.predictor, "plan"):
        columns = [f"_member_{i}" for i in range(len(group))]
        df = _predict_sgd_group(training, pairs, dict(zip(columns, group.values())))
    else:
        df = add_direct_scores(training, pairs, list(group))
        columns = list(group)
    return df.select(
        *pairs.columns, array(*columns).cast("array<double>").alias("members")
    )


def predict_wide(
    training: Training, pairs: DataFrame, models: Mapping[str, Model]
) -> DataFrame:
    """Add one prediction column per model to ``pairs``, which must be distinct."""

    def predict(name: str) -> DataFrame:
        fit = partial(models[name].predict, training, pairs)
        predictions = materialize_in_fit_slot(training.spark, training.size, fit)
        return predictions.withColumnRenamed("prediction", name)

    wide_df, *others = map_concurrently(training.spark, predict, models)
    for name, other in zip(list(models)[1:], others):
        wide_df = wide_df.join(other.select(*PAIR_COLUMNS, name), PAIR_COLUMNS)
    return wide_df


def run_models(
    training: Training, pairs: DataFrame, models: Mapping[str, Model]
) -> tuple[list[DataFrame], dict[str, float]]:
    """Return materialized predictions per model group, and each model's runtime in seconds.

    Each DataFrame holds ``pairs`` with ``model`` and ``prediction`` columns. Small fits run
    concurrently, so their runtimes overlap; models in the same group report the group's runtime.
    """
    runtimes = {}

    def run_group(group: Mapping[str, Model]) -> DataFrame:
        with turn(training.spark, training.size):
            start_time = time.monotonic()
            predictions = predict_group(training, pairs, group)
            with lasting_tables():
                df = materialize(predictions, "members")
        for name in group:
            runtimes[name] = time.monotonic() - start_time
            log.info("model %s took %.1f s", name, runtimes[name])
        exploded = explode(map_from_arrays(lit(list(group)), "members"))
        return df.select(*pairs.columns, exploded.alias("model", "prediction"))

    return (
        map_concurrently(training.spark, run_group, group_models_by_job(models)),
        runtimes,
    )


def _predict_sgd_group(
    training: Training, df: DataFrame, models: dict[str, Model]
) -> DataFrame:
    """Add one prediction column per model, with the same results as fitting each separately."""
    (is_rescaled,) = {model.is_rescaled for model in models.values()}
    fit_data = training.rescaled if is_rescaled else training
    plans = [
        model.predictor.plan(fit_data, **model.parameters) for model in models.values()
    ]
    fitted = descend(fit_data, [plan.schedule for plan in plans])
    for name, plan, vectors in zip(models, plans, fitted):
        df = plan.predict(vectors, df)
        df = denormalize(df, training.users) if is_rescaled else df
        df = df.withColumnRenamed("prediction", name)
    return df
