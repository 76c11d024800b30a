"""Pairwise entity similarity for a dense rating matrix, using block matrix multiplication.

When every link has a tenth of all entities as raters, nearly every pair of entities shares dozens
of links. Enumerating those co-ratings costs far more than multiplying: each sum a measure needs is
a matrix product of the ratings, their squares or their 0/1 indicators with those of other entities.

Entities are indexed in id order and split into *blocks*, and links are hashed into *stripes*. A
*panel* holds the ratings of one block on one stripe, so its size is bounded regardless of entity or
link skew. A *tile* multiplies the panels of two blocks. If a tile is too large for one task, its
stripes are split across several tasks and the partial sums are merged.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
)

from starcast.columns import Side
from starcast.functions.arrays import (
    arrow_schema,
    flatten_list_column,
    to_fixed_point,
    values,
)
from starcast.operators.keyed import lookup
from starcast.operators.neighbours.measures import SHARED_LINKS, Measure, pair_schema
from starcast.operators.neighbours.overlap import TileLimits
from starcast.operators.ranking import with_position
from starcast.scratch import materialize
from starcast.tasks import ship_package, task_count

# A matrix product visits every cell, but roughly 1000x faster than enumerating a co-rating.
_DENSITY_THRESHOLD = 0.04
# Below this many co-ratings, enumerating them is faster than materializing the panels.
_MIN_MATCHES = 1_000_000
_TILES_PER_TASK = 16
_TILE_NUMBER = "(high * (high + 1) div 2 + low)"

# Each sum as matrix products: (coefficient, power of x, power of y). Power 0 is the 0/1 indicator.
_PRODUCTS = {
    "n": [(1, 0, 0)],
    "x": [(1, 1, 0)],
    "y": [(1, 0, 1)],
    "xx": [(1, 2, 0)],
    "yy": [(1, 0, 2)],
    "xy": [(1, 1, 1)],
    "gap": [(1, 1, 0), (-1, 0, 1)],
    "squared_gap": [(1, 2, 0), (1, 0, 2), (-2, 1, 1)],
}


@dataclass(frozen=True)
class BlockLimits:
    """Size limits: entities per block, links per stripe, and ratings and similarities per task."""

    entities: int = 1024
    links: int = 1024
    ratings: int = 8_000_000
    similarities: int = 32_000_000


class MatrixShape(NamedTuple):
    """Approximate counts of ratings, entities and links."""

    n_ratings: int
    n_entities: int
    n_links: int

    @classmethod
    def of(cls, ratings: DataFrame, side: Side) -> MatrixShape:
        distinct_counts = (
            approx_count_distinct(s.key, rsd=0.1) for s in (side, side.other)
        )
        return cls(*ratings.agg(count("*"), *distinct_counts).first())


# The limits type selects the comparison strategy; None defers to ``choose_limits``.
Limits = TileLimits | BlockLimits | None


def choose_limits(ratings: DataFrame, side: Side) -> TileLimits | BlockLimits:
    """Choose block products for a dense matrix, else co-rating enumeration. Results are the same."""
    n_ratings, n_entities, n_links = MatrixShape.of(ratings, side)
    is_dense = n_ratings >= _DENSITY_THRESHOLD * n_entities * n_links
    return (
        BlockLimits()
        if is_dense and n_ratings**2 > _MIN_MATCHES * n_links
        else TileLimits()
    )


class TileSums(NamedTuple):
    """Matrix products of two blocks, whose entity positions are ``rows`` and ``columns``."""

    rows: np.ndarray
    columns: np.ndarray
    products: Mapping[tuple[int, int], np.ndarray]

    def sum_of(self, term: str) -> np.ndarray:
        return sum(factor * self.products[x, y] for factor, x, y in _PRODUCTS[term])

    def both_ways(self) -> Iterator[TileSums]:
        """Yield the tile and, unless it is on the diagonal, its transpose."""
        yield self
        if self.rows[0] != self.columns[0]:
            transposed = {
                (y, x): product.T for (x, y), product in self.products.items()
            }
            yield TileSums(self.columns, self.rows, transposed)


TileFunction = Callable[[TileSums], Iterable[Mapping[str, Sequence]]]


class BlockMatrix:
    """Ratings materialized as ``panels (block, stripe, position, link, value)``.

    The last three columns are arrays.
    """

    def __init__(
        self, ratings: DataFrame, side: Side, limits: BlockLimits = BlockLimits()
    ):
        self.spark = ratings.sparkSession
        self.side = side
        self.limits = limits
        entries = ratings.selectExpr(
            f"{side.key} AS entity",
            f"bigint({side.other.key}) AS link",
            "double(rating) AS value",
        )
        self.positions = with_position(
            entries.select("entity").distinct(), ["entity"], "position"
        )
        self.shape = shape = MatrixShape.of(ratings, side)._replace(
            n_entities=self.positions.count()
        )
        self.height = max(1, min(limits.entities, math.ceil(shape.n_entities / 2)))
        self.n_blocks = max(1, math.ceil(shape.n_entities / self.height))
        self.n_tiles = math.comb(self.n_blocks + 1, 2)
        self.n_stripes = max(
            math.ceil(shape.n_links / limits.links), self.parts(self.n_blocks)
        )

        cells = lookup(entries, self.positions, "entity", "inner", shape.n_entities)
        panel_keys = expr(f"position div {self.height} AS block"), self.stripe().alias(
            "stripe"
        )
        cells_agg = expr(
            "collect_list(struct(int(position) AS position, link, value)) AS cells"
        )
        array_columns = (f"cells.{name}" for name in ("position", "link", "value"))
        panels = (
            cells.groupBy(*panel_keys)
            .agg(cells_agg)
            .select("block", "stripe", *array_columns)
        )
        self.panels = materialize(panels, "panels")

    def stripe(self) -> Column:
        """Return an expression that hashes the ``link`` column to its stripe."""
        return expr(f"pmod(xxhash64(link), {self.n_stripes})")

    def parts(self, n_bands: int) -> int:
        """Return the number of stripe partitions per band, where each band reads all ratings."""
        cores = self.spark.sparkContext.defaultParallelism
        return math.ceil(
            max(self.shape.n_ratings / self.limits.ratings, cores / n_bands)
        )

    def pairs(self, measures: Mapping[str, Measure]) -> DataFrame:
        """Return ``(entity, other)`` and the measures for pairs sharing a link, smaller id first."""

        def score_pairs(tile: TileSums) -> Iterator[dict]:
            indices = np.nonzero(
                (tile.sum_of("n") > 0) & (tile.rows[:, None] < tile.columns)
            )
            sum_of = cache(lambda term: tile.sum_of(term)[indices])
            scores = {name: measure(sum_of) for name, measure in measures.items()}
            yield {
                "entity": tile.rows[indices[0]],
                "other": tile.columns[indices[1]],
                **scores,
            }

        return self._with_ids(
            self.in_tiles(measures.values(), score_pairs, pair_schema(measures))
        )

    def shortlists(
        self, measures: Sequence[Measure], k: int, min_common: int
    ) -> DataFrame:
        """Return each entity's top k per block: ``(measure, entity, other, similarity, n_common)``."""

        def select_top_k(upper_tile: TileSums) -> Iterator[dict]:
            for tile in upper_tile.both_ways():
                n_common = tile.sum_of("n")
                width = len(tile.columns)
                eligible = (n_common >= max(1, min_common)) & (
                    tile.rows[:, None] != tile.columns
                )
                for measure_idx, measure in enumerate(measures):
                    with np.errstate(divide="ignore", invalid="ignore"):
                        similarity = measure(tile.sum_of)
                    sort_key = np.arange(width) - to_fixed_point(similarity) * width
                    sort_key[~eligible] = np.inf
                    cutoff = np.partition(sort_key, min(k, width) - 1)[
                        :, min(k, width) - 1, None
                    ]
                    top_k = np.nonzero(eligible & (sort_key <= cutoff))
                    yield {
                        "measure": np.full(len(top_k[0]), measure_idx),
                        "entity": tile.rows[top_k[0]],
                        "other": tile.columns[top_k[1]],
                        "similarity": similarity[top_k],
                        "n_common": n_common[top_k],
                    }

        schema = f"measure int, {pair_schema(['similarity', 'n_common'])}"
        return self._with_ids(self.in_tiles(measures, select_top_k, schema))

    def in_tiles(
        self,
        measures: Iterable[Measure],
        func: TileFunction,
        schema: str,
        tile_ids: range | None = None,
    ) -> DataFrame:
        """Apply ``func`` to the measures' sums for every tile on or above the diagonal.

        ``tile_ids`` selects a subset of the ``n_tiles`` tiles, so a large job can run in batches.
        """
        ship_package(self.spark)
        tiles = tile_ids or range(self.n_tiles)
        terms = {
            term for measure in (SHARED_LINKS, *measures) for term in measure.terms
        }
        powers = {(x, y) for term in terms for _, x, y in _PRODUCTS[term]}
        powers |= {(y, x) for x, y in powers}
        height = self.height
        pa_schema = arrow_schema(schema)

        def finalize_tile(key: tuple, products: Mapping) -> Iterator[pa.RecordBatch]:
            rows, columns = (
                block.as_py() * height + np.arange(height) for block in key[:2]
            )
            for result in func(TileSums(rows, columns, products)):
                yield pa.record_batch(dict(result), schema=pa_schema)

        def compute_tile(key: tuple, panels: pa.Table) -> pa.Table:
            products = _multiply_blocks(key, panels, height, powers)
            return pa.Table.from_batches(finalize_tile(key, products), pa_schema)

        def compute_partials(key: tuple, panels: pa.Table) -> pa.Table:
            tile_key = {"low": key[0].as_py(), "high": key[1].as_py()}
            products = _multiply_blocks(key, panels, height, powers).items()
            rows = [
                {**tile_key, "xy": xy, "sums": product.tobytes()}
                for xy, product in products
            ]
            return pa.Table.from_pylist(rows)

        def merge_partials(
            key: tuple, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            products = defaultdict(float)
            for partial in (row for batch in batches for row in batch.to_pylist()):
                products[tuple(partial["xy"])] += np.frombuffer(
                    partial["sums"]
                ).reshape(height, height)
            yield from finalize_tile(key, products)

        n_slabs = max(
            1, math.ceil(2 * self.shape.n_ratings / self.n_blocks / self.limits.ratings)
        )
        panels = (
            self.panels.withColumn(
                "partner", expr(f"explode(sequence(0, {self.n_blocks - 1}))")
            )
            .withColumn("low", least("block", "partner"))
            .withColumn("high", greatest("block", "partner"))
            .withColumn("slab", col("stripe") % n_slabs)
            .filter(f"{_TILE_NUMBER} BETWEEN {tiles[0]} AND {tiles[-1]}")
        )
        if n_slabs == 1:
            return self._by_tile(panels, len(tiles), 1).applyInArrow(
                compute_tile, schema
            )
        partials = self._by_tile(panels, len(tiles), n_slabs).applyInArrow(
            compute_partials, "low bigint, high bigint, xy array<bigint>, sums binary"
        )
        partials = partials.withColumn("slab", lit(0))
        return self._by_tile(partials, len(tiles), 1).applyInArrow(
            merge_partials, schema
        )

    def _by_tile(self, df: DataFrame, n_tiles: int, n_slabs: int) -> GroupedData:
        """Group by tile and slab, assigning the groups to tasks round-robin.

        Partitioning is explicit because tiles cost far more than their byte size suggests to Spark.
        """
        n_tasks = task_count(self.spark, n_tiles * n_slabs, 1, _TILES_PER_TASK)
        task_id = expr(f"int(({_TILE_NUMBER} * {n_slabs} + slab) % {n_tasks})")
        partitioned = df.withColumn("task", task_id).repartitionById(n_tasks, "task")
        return partitioned.groupBy("low", "high", "slab", "task")

    def _with_ids(self, df: DataFrame) -> DataFrame:
        """Map the positions in ``entity`` and ``other`` back to entity ids."""
        for name in ("entity", "other"):
            ids = self.positions.selectExpr(f"position AS {name}", "entity AS id")
            joined = lookup(df, ids, name, "inner", self.shape.n_entities)
            df = joined.withColumn(name, col("id")).select(*df.columns)
        return df


def _multiply_blocks(
    key: tuple, panels: pa.Table, height: int, powers: Iterable[tuple[int, int]]
) -> dict[tuple[int, int], np.ndarray]:
    """Compute the matrix products of a tile's two blocks, accumulating one stripe at a time."""
    products = {pair: np.zeros((height, height)) for pair in powers}
    for stripe in np.unique(values(panels, "stripe")):
        panel_pair = panels.filter(values(panels, "stripe") == stripe)
        links = np.unique(flatten_list_column(panel_pair, "link"))
        left, right = (
            _power_matrices(
                panel_pair.filter(values(panel_pair, "block") == block.as_py()),
                links,
                height,
            )
            for block in key[:2]
        )
        for (x, y), product in products.items():
            product += left[x] @ right[y].T
    return products


def _power_matrices(panel: pa.Table, links: np.ndarray, height: int) -> np.ndarray:
    """Return a panel's indicator, rating and squared-rating matrices, with 0 for missing ratings."""
    rows = flatten_list_column(panel, "position") % height
    columns = links.searchsorted(flatten_list_column(panel, "link"))
    matrices = np.zeros((3, height, len(links)))
    matrices[:, rows, columns] = np.vander(
        flatten_list_column(panel, "value"), 3, increasing=True
    ).T
    return matrices
