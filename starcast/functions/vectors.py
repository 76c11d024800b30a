"""Column expressions for numeric arrays, unrolled per element so that Spark codegen applies."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Longer unrolled sums would exceed the JVM's method size limit for compilation.
_MAX_UNROLLED_SIZE = 32


def dot(left: str, right: str, size: int) -> Column:
    """Return the dot product of two array columns of length ``size``; null if either is null."""
    if size > _MAX_UNROLLED_SIZE:
        products = f"zip_with({left}, {right}, (x, y) -> double(x) * y)"
        return expr(f"aggregate({products}, 0D, (total, product) -> total + product)")
    return expr(" + ".join(f"double({left}[{i}]) * {right}[{i}]" for i in range(size)))


def is_valid_vector(vector: str, size: int) -> Column:
    """Return true if the vector has exactly ``size`` elements and all are finite."""
    all_finite = " AND ".join(
        f"abs(get({vector}, {i})) < double('inf')" for i in range(size)
    )
    return expr(f"coalesce(array_size({vector}) = {size} AND {all_finite}, false)")


def weighted_sum(vector: str, weights: Sequence[float | None]) -> Column:
    """Return the weighted sum of a vector's elements, skipping those whose weight is None.

    The result is null if any included element is null.
    """
    terms = [
        f"double('{float(weight)!r}') * {vector}[{i}]"
        for i, weight in enumerate(weights)
        if weight is not None
    ]
    return expr(" + ".join(terms) or "double(NULL)")


def uniform_vector(
    key: str, size: int, seed: int, low: float = 0, high: float = 1
) -> Column:
    """Return pseudorandom values between ``low`` and ``high``, deterministic per key and seed."""
    unit_uniform = (
        f"shiftrightunsigned(xxhash64({seed}, '{key}', {key}, i), 11) / {2**53}D"
    )
    element = f"double({low}) + double({high - low}) * {unit_uniform}"
    return expr(f"transform(sequence(1, {size}), i -> {element})")
