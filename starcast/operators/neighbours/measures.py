"""Pairwise measures, each defined as a formula over sums across two entities' shared links.

The sums can be partially aggregated in any order, which lets the work be partitioned. Every formula
accepts NumPy arrays inside a tile and Spark columns elsewhere, with the same arithmetic for both.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, sign, when

from starcast.functions.arrays import DECIMAL_SCALE, round_to_precision
from starcast.functions.stars import MAX_STARS, MIN_STARS

Numbers = TypeVar("Numbers", np.ndarray, Column)

# One shared link's contribution to each sum. x and y are the ratings, as arrays or Spark columns.
TERMS = {
    "n": lambda x, y: x * 0 + 1,
    "x": lambda x, y: x,
    "y": lambda x, y: y,
    "xx": lambda x, y: x * x,
    "yy": lambda x, y: y * y,
    "xy": lambda x, y: x * y,
    "gap": lambda x, y: x - y,
    "squared_gap": lambda x, y: (x - y) ** 2,
}

# A variance this small relative to its sum of squares is floating-point error.
_ZERO_VARIANCE_TOLERANCE = 1e-14


@dataclass(frozen=True)
class Measure:
    """A formula and the names of its input sums, in argument order."""

    terms: tuple[str, ...]
    formula: Callable[..., Numbers]

    def __call__(self, sum_of: Callable[[str], Numbers]) -> Numbers:
        return self.formula(*map(sum_of, self.terms))

    def rounded(self) -> Measure:
        return Measure(self.terms, lambda *sums: _round_stable(self.formula(*sums)))

    def absolute(self) -> Measure:
        return Measure(self.terms, lambda *sums: _abs(self.formula(*sums)))


def _where(condition: Numbers, values: Numbers, otherwise: float) -> Numbers:
    if isinstance(condition, Column):
        return when(condition, values).otherwise(otherwise)
    return np.where(condition, values, otherwise)


def _abs(values: Numbers) -> Numbers:
    return (F if isinstance(values, Column) else np).abs(values)


def _round_stable(values: Numbers) -> Numbers:
    if isinstance(values, Column):
        return (values * DECIMAL_SCALE + sign(values) / 2).cast(
            "bigint"
        ) / DECIMAL_SCALE
    return round_to_precision(values)


def _cosine(xy: Numbers, xx: Numbers, yy: Numbers) -> Numbers:
    norm_product = (F if isinstance(xy, Column) else np).sqrt(xx * yy)
    return xy / _where(norm_product > 0, norm_product, np.inf)


def _pearson(n, x, y, xy, xx, yy) -> Numbers:
    def scaled_variance(total: Numbers, scaled_sum_sq: Numbers) -> Numbers:
        centred = scaled_sum_sq - total * total
        return _where(centred > scaled_sum_sq * _ZERO_VARIANCE_TOLERANCE, centred, 0.0)

    return _cosine(
        n * xy - x * y, scaled_variance(x, n * xx), scaled_variance(y, n * yy)
    )


def shrunk_cosine(shrinkage: float) -> Measure:
    """Return cosine similarity shrunk towards 0 for few shared links; a single link scores 0."""

    def formula(n, xy, xx, yy) -> Numbers:
        denominator = n - 1 + shrinkage
        return _cosine(xy, xx, yy) * (n - 1) / _where(denominator > 1, denominator, 1.0)

    return Measure(("n", "xy", "xx", "yy"), formula).rounded()


SHARED_LINKS = Measure(("n",), lambda n: n)
MEAN_DIFFERENCE = Measure(("n", "gap"), lambda n, diff_sum: diff_sum / n)
COSINE = Measure(("xy", "xx", "yy"), _cosine)
PEARSON = Measure(("n", "x", "y", "xy", "xx", "yy"), _pearson)
MSD = Measure(
    ("n", "squared_gap"),
    lambda n, sq_diff_sum: 1 - sq_diff_sum / n / (MAX_STARS - MIN_STARS) ** 2,
)

MOVIE_MEASURES = {
    "pearson": PEARSON.rounded(),
    "cosine": COSINE.rounded(),
    "msd": MSD.rounded(),
}
# Use absolute Pearson: a negatively correlated user is as informative as a positively correlated one.
USER_MEASURES = {**MOVIE_MEASURES, "pearson": PEARSON.absolute().rounded()}


def sum_columns(measures: Iterable[Measure]) -> list[Column]:
    """Return the aggregate expressions over columns ``x`` and ``y`` that the measures need."""
    names = sorted({name for measure in measures for name in measure.terms})
    x, y = expr("double(x)"), expr("double(y)")
    return [F.sum(TERMS[name](x, y)).alias(f"sum_{name}") for name in names]


def compute_measures(sums_df: DataFrame, measures: Mapping[str, Measure]) -> DataFrame:
    """Return ``(entity, other)`` and one column per measure, from the ``sum_columns`` aggregates."""
    measure_columns = [
        measure(lambda term: col(f"sum_{term}")).alias(name)
        for name, measure in measures.items()
    ]
    return sums_df.select("entity", "other", *measure_columns)


def pair_schema(measures: Iterable[str]) -> str:
    return ", ".join(
        ["entity bigint", "other bigint", *(f"{name} double" for name in measures)]
    )
