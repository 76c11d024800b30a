"""Helpers for cleaning and padding embeddings and for measuring search recall."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit

from starcast.functions.arrays import spans


def clean_vectors(df: DataFrame) -> DataFrame:
    """Drop invalid rows and deduplicate by id, returning only ``(vec_id, vector)``.

    A row is invalid if its id or embedding is null, or if any component is null or non-finite. For
    duplicate ids, the lexicographically smallest embedding is kept.
    """
    is_finite = (
        "forall(embedding, x -> coalesce(abs(double(x)) < double('inf'), false))"
    )
    return (
        df.filter(f"vec_id IS NOT NULL AND {is_finite}")
        .groupBy(col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.min("embedding").alias("vector"))
    )


def pad_lists(
    lists: pa.Array | pa.ChunkedArray, width: int, fill_value: int = 0
) -> np.ndarray:
    """Convert a list array to a matrix, right-padding shorter rows to ``width``."""
    flat = pc.list_flatten(lists).to_numpy(zero_copy_only=False)
    if len(flat) == len(lists) * width:
        return flat.reshape(len(lists), width)
    sizes = pc.list_value_length(lists).to_numpy()
    matrix = np.full((len(lists), width), fill_value, flat.dtype)
    matrix[spans(np.zeros_like(sizes), sizes)] = flat
    return matrix


def recall(results: DataFrame, ground_truth: DataFrame) -> float | None:
    """Return the fraction of ``ground_truth (query_id, vec_id)`` in ``results``, or None if it is empty."""
    join_keys = ["query_id", "vec_id"]
    hits = ground_truth.join(
        results.select(*join_keys, lit(1).alias("hit")), join_keys, "left"
    )
    return hits.agg(avg(coalesce("hit", lit(0)))).first()[0]
