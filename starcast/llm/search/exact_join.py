"""Exact top-k search using a Voronoi-partitioned kNN join.

Lu, Shen, Chen and Ooi, "Efficient Processing of k Nearest Neighbor Joins using MapReduce" (2012).

1. Partition the queries and data into the Voronoi cells of at most ``MAX_PIVOTS`` pivots.
2. Summarise each cell: its query count and radius, and the k rows closest to its pivot.
3. Use the summaries to bound each cell's search radius, which determines the candidate rows it
   needs from other cells. Pack neighbouring query cells into groups.
4. Replicate each row only to the groups that need it.
5. Process each group in tiles of bounded size, so even a skewed cell holding a third of all rows
   is distributed evenly. Each tile returns k rows per query.

The size of the summaries and bounds depends only on the number of pivots. Pruning effectiveness
depends on the data: clustered vectors are replicated to few groups, while uniformly distributed
high-dimensional vectors are replicated to all of them.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    ceil,
    count,
    desc,
    expr,
    size,
    xxhash64,
)
from pyspark.sql.types import IntegralType

from starcast.functions.arrays import iter_slices, values
from starcast.llm.batches import make_arrow_udf, struct_array
from starcast.llm.search import voronoi
from starcast.llm.search.vectors import pad_lists, clean_vectors
from starcast.llm.search.voronoi import Euclidean
from starcast.llm.tables import stored, with_struct_fields
from starcast.operators.keyed import create_small_df
from starcast.operators.ranking import top_k
from starcast.scratch import discard

MAX_PIVOTS = 512
_SAMPLES_PER_PIVOT = 16
_BLOCK_NUMBERS = 1 << 20
_QUERY_BATCH_SIZE = 128
_TILE_KEYS = ["group", "slice", "block"]


def exact_top_k(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 10,
    measure: type[Euclidean] = Euclidean,
    skip_own_id: bool = True,
    group_size: int = 2048,
) -> DataFrame:
    """Return the exact top k matches for each query as ``(query_id, rank, vec_id, score)``.

    Both inputs have the columns ``(vec_id, embedding)``. Ties are broken by the smaller id, and all
    rows are returned if there are fewer than k. Inner products of integer vectors are exact
    integers, and an error is raised if a top-k score overflows 64 bits; other scores are doubles.
    Shorter vectors are zero-padded. See ``clean_vectors`` for invalid and duplicate rows.
    """
    spark = embeddings.sparkSession
    data_df, query_df = (
        stored(clean_vectors(df), "vectors") for df in (embeddings, queries)
    )
    use_integer_scores = measure.highest_is_best and all(
        isinstance(df.schema["vector"].dataType.elementType, IntegralType)
        for df in (data_df, query_df)
    )
    score_type = "bigint" if use_integer_scores else "double"
    n_rows = data_df.count()
    if not n_rows or query_df.isEmpty():
        return create_small_df(
            spark, [], f"query_id long, rank int, vec_id long, score {score_type}"
        )

    norm = expr("sqrt(aggregate(vector, 0d, (total, x) -> total + double(x) * x))")
    dim, max_norm = (
        data_df.union(query_df).agg(F.max(size("vector")), F.max(norm)).first()
    )
    space, dim = measure(max_norm), max(dim, 1)
    n_pivots = min(MAX_PIVOTS, math.isqrt(n_rows))
    sample = (
        data_df.orderBy(xxhash64("vec_id"))
        .limit(n_pivots * _SAMPLES_PER_PIVOT)
        .toArrow()
    )
    pivots = voronoi.choose_pivots(
        space.place_data(pad_lists(sample["vector"], dim)), n_pivots
    )

    data_with_cells = _assign_cells(data_df, space.place_data, pivots, dim)
    queries_with_cells = _assign_cells(query_df, space.place_queries, pivots, dim)
    discard(data_df, query_df)
    grouped_queries, candidates = replicate_to_groups(
        queries_with_cells,
        data_with_cells,
        pivots,
        k + skip_own_id,
        group_size,
        space.slack,
    )

    def search_tile(tile_queries: pa.Table, tile_data: pa.Table) -> pa.Table:
        score_dtype = np.int64 if use_integer_scores else np.float64
        return _top_k_in_tile(
            tile_queries, tile_data, space, score_dtype, dim, k, skip_own_id
        )

    query_tiles, data_tiles = _split_into_tiles(
        grouped_queries, candidates, max(1, _BLOCK_NUMBERS // max(dim, 16))
    )
    tiles = query_tiles.groupBy(*_TILE_KEYS).cogroup(data_tiles.groupBy(*_TILE_KEYS))
    tile_results = tiles.applyInArrow(
        search_tile, f"query_id bigint, vec_id bigint, score {score_type}"
    )
    order = desc("score") if measure.highest_is_best else asc("score")
    ranked = top_k(tile_results, ["query_id"], [order, "vec_id"], k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def replicate_to_groups(
    queries: DataFrame,
    data: DataFrame,
    pivots: np.ndarray,
    k: int,
    group_size: int,
    slack: float,
) -> tuple[DataFrame, DataFrame]:
    """Assign each query a ``group`` and replicate each row to every group that cannot prune it."""
    spark = data.sparkSession
    innermost = top_k(
        data.drop("vector"), ["cell"], ["distance", "vec_id"], k
    ).toArrow()
    innermost = values(innermost, "cell"), values(innermost, "distance")
    n_queries = np.zeros(len(pivots), int)
    radii = np.zeros(len(pivots))
    for cell, n, radius in (
        queries.groupBy("cell").agg(count("*"), F.max("distance")).collect()
    ):
        n_queries[cell], radii[cell] = n, radius

    cell_groups, bounds = [], []
    for group, cells in enumerate(voronoi.group_cells(pivots, n_queries, group_size)):
        n_slices = math.ceil(n_queries[cells].sum() / group_size)
        lower_bounds = [
            voronoi.pruning_lower_bounds(pivots, c, radii[c], innermost, k)
            for c in cells
        ]
        cell_groups += [(cell, group, n_slices) for cell in cells]
        bounds += [
            (c, group, n_slices, d - slack)
            for c, d in enumerate(np.min(lower_bounds, axis=0))
        ]
    cell_groups = create_small_df(
        spark, cell_groups, "cell int, group int, n_slices int"
    )
    bounds = create_small_df(
        spark, bounds, "cell int, group int, n_slices int, least double"
    )
    candidates = data.join(broadcast(bounds), "cell").filter("distance >= least")
    return queries.join(broadcast(cell_groups), "cell"), candidates


def _assign_cells(
    df: DataFrame,
    transform: Callable[[np.ndarray], np.ndarray],
    pivots: np.ndarray,
    dim: int,
) -> DataFrame:
    def find_nearest_pivot(vectors: pa.Array) -> pa.StructArray:
        cells, distances = voronoi.assign_to_pivots(
            transform(pad_lists(vectors, dim)), pivots
        )
        return struct_array(cell=cells, distance=distances)

    cell_udf = make_arrow_udf(
        df.sparkSession, find_nearest_pivot, "struct<cell: int, distance: double>"
    )
    return stored(
        with_struct_fields(df, cell_udf("vector"), ["cell", "distance"]), "cells"
    )


def _split_into_tiles(
    queries: DataFrame, candidates: DataFrame, block_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Split each group into query slices and data blocks. A tile is one (slice, block) pair."""
    n_blocks = ceil(count("*") / block_rows).cast("int").alias("n_blocks")
    block_counts = candidates.groupBy("group").agg(n_blocks).collect()

    def assign_tiles(df: DataFrame, hash_col: str, replicate_col: str) -> DataFrame:
        block_counts_df = create_small_df(
            df.sparkSession, block_counts, "group int, n_blocks int"
        )
        return df.join(broadcast(block_counts_df), "group").selectExpr(
            "group",
            f"pmod(hash(vec_id), n_{hash_col}s) AS {hash_col}",
            f"explode(sequence(0, n_{replicate_col}s - 1)) AS {replicate_col}",
            "vec_id",
            "vector",
        )

    return assign_tiles(queries, "slice", "block"), assign_tiles(
        candidates, "block", "slice"
    )


def _top_k_in_tile(
    queries: pa.Table,
    data: pa.Table,
    space: Euclidean,
    score_dtype: type[np.number],
    dim: int,
    k: int,
    skip_own_id: bool,
) -> pa.Table:
    """Shortlist candidates by matrix product, allowing for rounding error, then rescore exactly."""
    query_ids = values(queries, "vec_id")
    ids = values(data, "vec_id")
    query_vectors, vectors = (
        pad_lists(table["vector"], dim).astype(score_dtype) for table in (queries, data)
    )
    points = space.place_data(vectors)
    kth = min(k + skip_own_id, len(ids)) - 1
    # Fall back to Python ints when a product could exceed 64 bits: they are slow but cannot overflow.
    safe_dtype = (
        object if score_dtype is np.int64 and space.longest**2 >= 2**62 else score_dtype
    )
    results = [(query_ids[:0], ids[:0], np.zeros(0, score_dtype))]
    for batch in iter_slices(len(query_ids) if len(ids) else 0, _QUERY_BATCH_SIZE):
        sq_dist_matrix = voronoi.squared_distances(
            space.place_queries(query_vectors[batch]), points
        )
        for query_id, query, sq_dists in zip(
            query_ids[batch], query_vectors[batch], sq_dist_matrix
        ):
            shortlist = np.flatnonzero(
                sq_dists <= np.partition(sq_dists, kth)[kth] + space.slack**2
            )
            shortlist = (
                shortlist[ids[shortlist] != query_id] if skip_own_id else shortlist
            )
            scores = space.scores(query.astype(safe_dtype), vectors[shortlist])
            top_idx = np.lexsort(
                (ids[shortlist], -scores if space.highest_is_best else scores)
            )[:k]
            matches = ids[shortlist[top_idx]], scores[top_idx].astype(score_dtype)
            results.append((np.full(len(top_idx), query_id), *matches))
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )
