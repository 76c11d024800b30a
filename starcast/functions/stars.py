"""Column expressions for ratings and predictions: clipping, rounding and error metrics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expr,
    floor,
    greatest,
    least,
    lit,
    rint,
    sqrt,
    when,
)

MIN_STARS = 1
MAX_STARS = 5
STAR_VALUES = range(MIN_STARS, MAX_STARS + 1)

# Values are compared at this precision so that floating-point summation order never breaks a tie.
DECIMALS = 9


def as_column(value: Column | str) -> Column:
    """Parse a string as a SQL expression, or return a Column unchanged."""
    return expr(value) if isinstance(value, str) else value


def number(value: float | None) -> Column:
    """Return a double literal, or a null cast to double if the value is None."""
    return lit(None).cast("double") if value is None else lit(float(value))


def is_finite(value: Column | str) -> Column:
    """Return true unless the value is null, NaN or infinite."""
    return coalesce(F.abs(as_column(value)) < float("inf"), lit(False))


def clip(
    value: Column | str, low: float = MIN_STARS, high: float = MAX_STARS
) -> Column:
    """Clip a value to ``[low, high]``, by default the rating scale. Nulls are preserved."""
    value = as_column(value)
    return when(value.isNotNull(), least(greatest(value, number(low)), number(high)))


def round_to_precision(value: Column | str) -> Column:
    """Round off floating-point noise before comparing a value or converting it to whole stars."""
    return F.round(as_column(value), DECIMALS)


def nearest_star(value: Column | str) -> Column:
    """Round to the nearest integer (half to even), as a double that is never negative zero."""
    return rint(as_column(value)) + 0.0


def star_below(value: Column | str) -> Column:
    """Round down. Unlike ``floor`` this returns a double, so no finite value overflows."""
    nearest = nearest_star(value)
    return nearest - (nearest > as_column(value)).cast("double")


def star_above(value: Column | str) -> Column:
    """Round up, returning a double."""
    nearest = nearest_star(value)
    return nearest + (nearest < as_column(value)).cast("double")


def star_median(rating_col: str = "rating") -> Column:
    """Aggregate integer ratings to their exact median, using four sums instead of a sort.

    Starting from the midpoint of the scale, each threshold between adjacent stars adds half a star
    if most ratings lie above it, and subtracts half a star if most lie below it.
    """
    sign_sum = " + ".join(
        f"sign(sum(if({rating_col} > {star}, 1, -1)))" for star in STAR_VALUES[:-1]
    )
    return expr(f"({MIN_STARS + MAX_STARS} + {sign_sum}) / 2")


def squared_error(prediction: Column | str = "prediction") -> Column:
    """Return the squared error of a prediction against the ``rating`` column."""
    return F.pow(as_column(prediction) - col("rating"), 2)


def rmse(prediction: Column | str = "prediction") -> Column:
    """Aggregate to the root mean squared error against ``rating``; null for empty input."""
    return sqrt(avg(squared_error(prediction)))


def histogram_bin(value: Column | str, low: float, high: float, n_bins: int) -> Column:
    """Return the equal-width bin index, or null if out of range. The last bin includes ``high``."""
    value = as_column(value)
    position = (
        round_to_precision(n_bins * (value - low) / (high - low))
        if high != low
        else value * 0.0
    )
    in_range = position.between(0, n_bins)
    return when(in_range, least(floor(position), lit(n_bins - 1)).cast("int"))
