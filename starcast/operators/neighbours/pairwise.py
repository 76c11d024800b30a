"""Compute measures for every pair of entities that share a link."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame

from starcast.columns import Side
from starcast.operators.neighbours.dense import (
    BlockLimits,
    BlockMatrix,
    Limits,
    choose_limits,
)
from starcast.operators.neighbours.measures import SHARED_LINKS, Measure, pair_schema
from starcast.operators.neighbours.overlap import OverlapPlan
from starcast.operators.neighbours.tile import Tile


def compute_pairwise_measures(
    ratings: DataFrame,
    side: Side,
    measures: Mapping[str, Measure],
    limits: Limits = None,
) -> DataFrame:
    """Return ``(<side>_a, <side>_b, n_common)`` and one column per measure, where a < b.

    Each pair is fully aggregated within one tile, so the result is written without another shuffle.
    """
    all_measures = {"n_common": SHARED_LINKS, **measures}

    def process_tile(tile: Tile) -> Iterator[dict]:
        for pairs in tile.blocks(tile.askers, larger_ids_only=True):
            yield {
                "entity": tile.ids[pairs.askers][pairs.left],
                "other": tile.ids[pairs.right],
                **{
                    name: measure(pairs.sum_of)
                    for name, measure in all_measures.items()
                },
            }

    limits = limits or choose_limits(ratings, side)
    if isinstance(limits, BlockLimits):
        result = BlockMatrix(ratings, side, limits).pairs(all_measures)
    else:
        plan = OverlapPlan(ratings, side, larger_ids_only=True, limits=limits)
        result = plan.in_tiles(process_tile, pair_schema(all_measures))
        if plan.has_heavy:
            result = result.unionByName(
                plan.heavy_pairs(all_measures).filter("entity < other")
            )
    return result.selectExpr(
        f"entity AS {side.name}_a",
        f"other AS {side.name}_b",
        "bigint(n_common)",
        *measures,
    )
