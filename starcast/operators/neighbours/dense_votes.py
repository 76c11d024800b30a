"""Aggregate k-nearest-neighbour votes for query pairs, using block matrix multiplication.

Tile similarities are split into *bands* of entities. Each task receives a band's full similarity
rows and the full rater lists of some stripes, so it scores all of that band's pairs on those links
at once. This avoids a row per rater and query pair, which on a dense matrix would mean billions.

Every band needs all ratings, so on a large matrix both the tiles and the bands run in waves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from starcast.functions.arrays import (
    DECIMAL_SCALE,
    flatten_list_column,
    iter_slices,
    to_fixed_point,
    values,
)
from starcast.operators.keyed import lookup
from starcast.operators.neighbours.dense import BlockMatrix, TileSums
from starcast.operators.neighbours.measures import Measure
from starcast.scratch import materialize
from starcast.tasks import apply_per_task
from starcast.waves import plan_waves, materialize_waves

VOTES_SCHEMA = "entity bigint, link bigint, k int, n_neighbours bigint, weight double, weighted double"

_CANDIDATE_BATCH_SIZE = 1 << 18
_RATING_BYTES, _SIMILARITY_BYTES = 20, 4


def dense_votes(
    matrix: BlockMatrix, pairs: DataFrame, measure: Measure, k_values: Sequence[int]
) -> DataFrame:
    """Return the neighbour count, total similarity and weighted rating sum per pair and k.

    The neighbours are the k other raters of the pair's link that are most similar to its entity.
    Only positive similarities count, and ties go to the smaller id. ``measure`` must be symmetric
    and at most 1.
    """
    height = matrix.height
    n_positions = matrix.height * matrix.n_blocks
    band_height = max(1, min(height, matrix.limits.similarities // n_positions))
    bands_per_block = math.ceil(height / band_height)
    n_bands = bands_per_block * matrix.n_blocks
    n_parts = min(matrix.parts(n_bands), matrix.n_stripes)

    def split_into_bands(tile: TileSums) -> Iterator[dict]:
        scaled_sims = to_fixed_point(measure(tile.sum_of)).clip(min=0).astype(np.int32)
        scaled_sims[tile.rows[:, None] == tile.columns] = 0
        for (rows, columns, _), tile_sims in zip(
            tile.both_ways(), (scaled_sims, scaled_sims.T)
        ):
            for band_idx, band in enumerate(iter_slices(height, band_height)):
                yield {
                    "band": [rows[0] // height * bands_per_block + band_idx],
                    "first": columns[:1],
                    "units": [tile_sims[band].tobytes()],
                }

    def compute_task_votes(queries: pa.Table, inputs: pa.Table) -> pa.Table:
        scaled_sims = np.zeros((band_height, n_positions), np.int32)
        strips = inputs.filter(inputs["first"].is_valid())
        for offset, strip in zip(values(strips, "first"), strips["units"]):
            strip = np.frombuffer(strip.as_buffer(), np.int32).reshape(-1, height)
            scaled_sims[: len(strip), offset : offset + height] = strip
        return _aggregate_votes(queries.sort_by("link"), inputs, scaled_sims, k_values)

    keys = (
        f"bigint({matrix.side.key}) AS entity",
        f"bigint({matrix.side.other.key}) AS link",
    )
    queries = (
        pairs.selectExpr(*keys)
        .dropna()
        .distinct()
        .withColumn("stripe", matrix.stripe())
    )
    queries = lookup(
        queries, matrix.positions, "entity", "inner", matrix.shape.n_entities
    )
    queries = queries.selectExpr(
        "*",
        f"position div {height} * {bands_per_block} + position % {height} div {band_height} band",
        f"position % {height} % {band_height} AS row",
    )

    def compute_strips(tiles: range) -> DataFrame:
        return matrix.in_tiles(
            [measure],
            split_into_bands,
            "band bigint, first bigint, units binary",
            tiles,
        )

    def compute_wave_votes(tasks: range) -> DataFrame:
        first_band = tasks[0] // n_parts
        last_band = tasks[-1] // n_parts
        wave_strips = strips.filter(f"band BETWEEN {first_band} AND {last_band}")
        wave_strips = wave_strips.selectExpr(
            "*", f"explode(sequence(0, {n_parts - 1})) AS stripe"
        )
        panels = matrix.panels.selectExpr(
            "*", f"explode(sequence({first_band}, {last_band})) AS band"
        )
        inputs = wave_strips.unionByName(panels, allowMissingColumns=True)
        task_expr = f"int(band * {n_parts} + stripe % {n_parts} - {tasks[0]}) AS task"
        in_wave = f"task BETWEEN 0 AND {len(tasks) - 1}"
        tables = [
            df.selectExpr("*", task_expr).filter(in_wave) for df in (queries, inputs)
        ]
        return apply_per_task(
            tables, "task", len(tasks), compute_task_votes, VOTES_SCHEMA
        )

    spark = matrix.spark
    panel_bytes = matrix.shape.n_ratings * _RATING_BYTES
    n_bytes = n_bands * panel_bytes + n_parts * n_positions**2 * _SIMILARITY_BYTES
    waves = plan_waves(spark, n_bands * n_parts, n_bytes)
    if len(waves) == 1:
        strips = compute_strips(range(matrix.n_tiles))
        return compute_wave_votes(*waves)
    tile_waves = plan_waves(spark, matrix.n_tiles, matrix.n_blocks * panel_bytes)
    strips = materialize_waves(spark, tile_waves, compute_strips, wide_rows=True)
    queries = materialize(queries, "wanted")
    return materialize_waves(spark, waves, compute_wave_votes)


def _aggregate_votes(
    queries: pa.Table,
    panels: pa.Table,
    scaled_sims: np.ndarray,
    k_values: Sequence[int],
) -> pa.Table:
    """Aggregate votes for query pairs, which must be sorted by link.

    ``scaled_sims[row, position]`` holds the similarities in fixed point.
    """
    positions, links, ratings = (
        flatten_list_column(panels, n) for n in ("position", "link", "value")
    )
    order = np.lexsort((positions, links))
    query_links, starts, counts = np.unique(
        values(queries, "link"), return_index=True, return_counts=True
    )
    rater_ranges = zip(
        *(links[order].searchsorted(query_links, side) for side in ("left", "right"))
    )

    rows = values(queries, "row")
    sums = np.zeros((3, len(k_values), queries.num_rows))
    for start, count, (lo, hi) in zip(starts, counts, rater_ranges):
        raters, n_raters = order[lo:hi], hi - lo
        for chunk in iter_slices(count, _CANDIDATE_BATCH_SIZE // max(1, n_raters)):
            query_slice = slice(start + chunk.start, start + chunk.stop)
            similarities = scaled_sims.take(
                rows[query_slice, None] * scaled_sims.shape[1] + positions[raters]
            )
            for k_idx, k in enumerate(k_values):
                top_k = _keep_top_k(similarities, k).astype(np.float64)
                n_selected = np.count_nonzero(top_k, axis=1)
                sums[:, k_idx, query_slice] = (
                    n_selected,
                    top_k.sum(axis=1),
                    top_k @ ratings[raters],
                )

    n_neighbours, total_weight, weighted_sum = sums.reshape(3, -1)
    return pa.table(
        {
            **{
                name: np.tile(values(queries, name), len(k_values))
                for name in ("entity", "link")
            },
            "k": np.repeat(np.int32(k_values), queries.num_rows),
            "n_neighbours": n_neighbours.astype(np.int64),
            "weight": total_weight / DECIMAL_SCALE,
            "weighted": weighted_sum / DECIMAL_SCALE,
        }
    )


def _keep_top_k(similarities: np.ndarray, k: int) -> np.ndarray:
    """Zero out all but the top k values of each row, breaking ties by lowest column index."""
    width = similarities.shape[1]
    if width <= k:
        return similarities
    sort_key = similarities * np.int64(width) - np.arange(width)
    return similarities * (
        sort_key > np.partition(sort_key, width - k - 1)[:, width - k - 1, None]
    )
