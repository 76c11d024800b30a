"""Admission control that limits concurrent model fits by their total training data size.

Small fits spend most of their time waiting on short stages, so many can share the cluster. A large
fit saturates all cores on its own, and running others alongside it would only raise peak disk usage.
"""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar, copy_context

from pyspark.sql import DataFrame, SparkSession

from starcast.scratch import materialize, temporary_tables
from starcast.session import freeing_shuffles

# Per-core limit on the total number of training ratings across concurrent fits.
RATINGS_PER_CORE = 1_250_000

_capacity_changed = threading.Condition()
_running_fit_sizes: list[int] = []
_has_fit_slot: ContextVar[bool] = ContextVar("has_turn", default=False)


@contextmanager
def turn(spark: SparkSession, n_ratings: int) -> Iterator[None]:
    """Acquire a fit slot, and clean up the fit's shuffle files and temporary tables on exit.

    Blocks until capacity is available. The fit must persist its result elsewhere. A nested fit
    reuses the slot of the enclosing fit.
    """
    with _reserve_capacity(spark, n_ratings), freeing_shuffles(spark), temporary_tables(
        spark
    ):
        yield


def materialize_in_fit_slot(
    spark: SparkSession, n_ratings: int, fit: Callable[[], DataFrame]
) -> DataFrame:
    """Run ``fit`` in a fit slot (see ``turn``), materialize its result and drop intermediate data."""
    caller_context = copy_context()
    with turn(spark, n_ratings):
        return caller_context.run(materialize, fit(), "predicted")


@contextmanager
def _reserve_capacity(spark: SparkSession, n_ratings: int) -> Iterator[None]:
    if _has_fit_slot.get():
        yield
        return
    capacity = RATINGS_PER_CORE * spark.sparkContext.defaultParallelism
    with _capacity_changed:
        _capacity_changed.wait_for(
            lambda: not _running_fit_sizes
            or sum(_running_fit_sizes) + n_ratings <= capacity
        )
        _running_fit_sizes.append(n_ratings)
    token = _has_fit_slot.set(True)
    try:
        yield
    finally:
        _has_fit_slot.reset(token)
        with _capacity_changed:
            _running_fit_sizes.remove(n_ratings)
            _capacity_changed.notify_all()
