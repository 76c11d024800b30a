"""Partition the comparison of entities that share links, without a self-join of the ratings.

A *match* is a pair of entities co-occurring on one link; a link with n raters produces n^2 matches.
An entity's *reach* is its fan-out, i.e. its number of matches. The work is split three ways:

* **Tiles.** Entities are hash-partitioned into tiles of bounded total reach. A tile receives the
  rater list of each link it needs once, aggregates the matches in memory and emits only results.
* **Hubs.** A hot link that nearly every entity has is not exploded. Its rating is attached to each
  entity and added to the sums of pairs that match on other links. *Hub-only neighbours*, which
  share nothing but hubs with an entity, differ only in id and in their *pattern* of hub ratings,
  so the first few ids of each pattern serve as placeholders for the rest.
* **Heavy entities.** A skewed entity whose reach is too large for a tile is handled by a salted
  join with partial aggregation, which distributes its work across the cluster.

Summed over all tiles, the rater lists are as large as the matches. They are therefore packed before
the shuffle, and each task processes many tiles that share one copy of each list. If that would
exceed a task's disk budget, each task gets only a few tiles and the tasks run in waves.

The partitioning affects only performance, never the result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    desc,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from starcast import scratch
from starcast.columns import Side
from starcast.functions.arrays import arrow_schema
from starcast.operators.keyed import lookup
from starcast.operators.neighbours.delivery import (
    ROUTING_SCHEMA,
    routing_columns,
    rows_by_tile,
)
from starcast.operators.neighbours.measures import (
    Measure,
    compute_measures,
    sum_columns,
)
from starcast.operators.neighbours.rater_lists import PACKED_LISTS_SCHEMA, ListFormat
from starcast.operators.neighbours.tile import PATTERN_BASE, Hub, Tile
from starcast.operators.ranking import with_group_position
from starcast.parallel import run_concurrently
from starcast.scratch import discard, materialize
from starcast.session import freeing_shuffles
from starcast.tasks import map_batches, task_count
from starcast.waves import plan_waves, materialize_waves

# Each additional hub multiplies the number of rating patterns by six.
MAX_HUBS = 3
# A link becomes a hub if its matches exceed this fraction of the total for all smaller links.
_HUB_SHARE = 0.25
_MIN_TASK_SIZE = 100_000
_VISITS_PER_RATING = 8
_MATCHES_PER_LIST_ENTRY = 4
_PLACEHOLDERS_PER_ROW = 50_000
# Bytes of packed lists that a task keeps in memory throughout, per match of the one tile it has
# unpacked. The same amount again is buffered for upcoming tiles.
_PACKED_BYTES_PER_MATCH = 20
# Disk budget for one task's lists, as a multiple of a core's shuffle budget for one wave.
_WAVES_PER_TASK = 8
_RESULT_BYTES = 48

TileFunction = Callable[[Tile], Iterable[Mapping[str, np.ndarray]]]


@dataclass(frozen=True)
class TileLimits:
    """Match limits per tile (``matches``, about 60 bytes each) and per entity (``reach``)."""

    matches: int = 8_000_000
    reach: int = 1_000_000


class _LinkStats(NamedTuple):
    """The materialized ``(link, size, total)`` table, its hubs, and the largest non-hub size."""

    sizes: DataFrame
    hubs: list[Hub]
    largest: int
    n_ratings: int
    whole_stars: bool


class _Workload(NamedTuple):
    """Workload totals over all entities. Those with a reach above ``heavy_above`` are heavy."""

    heavy_above: int
    pattern_sizes: dict[int, int]
    longest_reach: int
    matches: int
    answers: int
    heavy_matches: int
    n_heavy: int
    n_unrolling: int


class OverlapPlan:
    """Execution plan that splits a pairwise comparison into tiles, hubs and heavy entities.

    Results are computed for the *query entities*: all entities by default, or those in ``only``,
    or those in the user-movie pairs of ``wanted``. For ``wanted`` pairs, the raters of each pair's
    link are included as well. ``depth`` is the maximum number of hub-only neighbours a result may
    list; it requires whole-star ratings. If ``with_means`` is set, tiles also receive each rater's
    mean rating. If ``larger_ids_only`` is set, an entity is compared only with larger ids, so a
    list is not sent to a tile just for its last rater.
    Constructing the plan collects statistics on the ratings, which triggers a few Spark jobs.
    """

    def __init__(
        self,
        ratings: DataFrame,
        side: Side,
        *,
        only: DataFrame | None = None,
        wanted: DataFrame | None = None,
        max_hubs: int = 0,
        depth: int = 0,
        with_means: bool = False,
        larger_ids_only: bool = False,
        limits: TileLimits = TileLimits(),
    ):
        self.spark = ratings.sparkSession
        self.limits = limits
        self.depth = depth
        self._larger_ids_only = larger_ids_only
        keys = [f"{side.key} AS entity", f"{side.other.key} AS link"]
        self.entries = ratings.selectExpr(
            *keys, f"{_rating_sql(whole_stars=depth > 0)} AS value"
        )
        self.wanted = None if wanted is None else wanted.selectExpr(*keys).distinct()

        self._links = _compute_link_stats(self.entries, max_hubs)
        self.hubs = self._links.hubs
        self._hub_columns = [f"hub_{index}" for index in range(len(self.hubs))]
        self._mean_columns = ["mean"] * with_means
        profiles = materialize(self._profile_entities(side, only), "entities")
        self._work = self._measure_workload(profiles)

        self.tiles = self._count_tiles()
        self._packing = ListFormat(len(self.hubs), self._links.whole_stars, with_means)
        self.tasks = self._count_tasks()
        self.has_heavy = self._work.n_heavy > 0
        heavy_work = self._work.heavy_matches + self._links.n_ratings
        self.heavy_tasks = task_count(
            self.spark, heavy_work, _MIN_TASK_SIZE, limits.matches
        )
        fits_in_tile = col("asks") & (col("reach") <= self._work.heavy_above)
        self.entities = profiles.withColumn("tile", when(fits_in_tile, self._tile()))
        self._all_ask = only is None and wanted is None

    def in_tiles(self, tile_func: TileFunction, schema: str) -> DataFrame:
        """Apply ``tile_func`` to every tile. It must yield column batches matching ``schema``."""
        hubs = self.hubs
        pattern_sizes = self._work.pattern_sizes
        out_schema = arrow_schema(schema)
        list_format = self._packing
        n_tasks = self.tasks
        group_size = self._tiles_at_once()
        buffer_bytes = _PACKED_BYTES_PER_MATCH * self.limits.matches

        requests = self.entities.filter("tile IS NOT NULL").selectExpr(
            "tile",
            "entity",
            "hub_reach IS NOT NULL AS unrolls_hubs",
            *self._hub_columns,
        )
        if self.wanted is not None:
            requests = self.wanted.join(requests, "entity")
        lists = self._rater_lists()
        if self.hubs and self.depth:
            lists = lists.unionByName(self._stand_ins(), allowMissingColumns=True)
        request_columns = requests.columns
        routing_exprs = (
            f"array(tile % {n_tasks}) AS task",
            "array(array(tile)) AS tiles",
        )
        requests = requests.selectExpr("*", *routing_exprs)
        inputs = self._packed(lists).unionByName(requests, allowMissingColumns=True)

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for queries, tile_lists in rows_by_tile(batches, buffer_bytes, group_size):
                queries = queries.select(request_columns)
                for batch in tile_func(
                    Tile(queries, tile_lists, list_format, hubs, pattern_sizes)
                ):
                    yield pa.record_batch(dict(batch), schema=out_schema)

        def run_wave(wave: range) -> DataFrame:
            payload_columns = inputs.drop("task", "tiles").columns
            df = inputs.select(*payload_columns, inline(arrays_zip("task", "tiles")))
            df = df.filter(col("task").between(wave[0], wave[-1]))
            return map_batches(
                df.repartitionById(len(wave), "task"), process_partition, schema
            )

        n_entries = min(self._work.matches, n_tasks * self._links.n_ratings)
        shuffle_bytes = n_entries * list_format.entry.itemsize
        waves = plan_waves(self.spark, n_tasks, shuffle_bytes)
        # Materializing the results saves no disk space if they are as large as the lists.
        if len(waves) == 1 or shuffle_bytes <= self._work.answers * _RESULT_BYTES:
            return run_wave(range(n_tasks))
        with freeing_shuffles(self.spark):
            inputs = materialize(inputs, "rater-lists")
        results = materialize_waves(self.spark, waves, run_wave)
        discard(inputs)
        return results

    def heavy_matches(self) -> DataFrame:
        """Return ``(entity, link, other, x, y)`` for all heavy-entity matches, including hubs."""
        return self._meet_raters(self.entries.withColumnRenamed("value", "x"))

    def heavy_pairs(self, measures: Mapping[str, Measure]) -> DataFrame:
        """Return ``(entity, other)`` and the measures for every neighbour of a heavy entity."""
        sums = (
            self.heavy_matches()
            .groupBy("entity", "other")
            .agg(*sum_columns(measures.values()))
        )
        return compute_measures(sums, measures)

    def heavy_witnesses(self, measure: Measure) -> DataFrame:
        """Return heavy entities' neighbours on wanted links: ``(entity, link, other, y, measure)``."""
        neighbours = self.heavy_pairs({"measure": measure})
        return self._meet_raters(self.wanted).join(neighbours, ["entity", "other"])

    def _meet_raters(self, df: DataFrame) -> DataFrame:
        """Join each heavy entity's rows to every ``other`` rater of the link and their rating ``y``.

        The join outputs far more rows than it reads, which Spark cannot estimate. Links with many
        raters are therefore salted, and the partition count is derived from the match count.
        """
        per_salt = math.isqrt(self.limits.matches)
        skewed_links = self._links.sizes.filter(col("size") > per_salt).select(
            "link", "size"
        )
        n_salts = f"(coalesce(size, 0) div {per_salt} + 1)"
        # Spark cannot tell how selective these filters are, and would shuffle all ratings to join.
        with_sizes = partial(
            lookup,
            table=skewed_links,
            on="link",
            n_keys=self._links.n_ratings // max(1, per_salt),
        )
        heavy_rows = lookup(
            df, self._heavy(), "entity", "left_semi", self._work.n_heavy
        )
        raters = with_sizes(self.entries).selectExpr(
            "link",
            f"pmod(xxhash64(entity), {n_salts}) AS part",
            "entity AS other",
            "value AS y",
        )
        return (
            with_sizes(heavy_rows)
            .selectExpr(*df.columns, f"explode(sequence(0, {n_salts} - 1)) AS part")
            .join(
                raters.repartition(self.heavy_tasks, "link", "part"), ["link", "part"]
            )
            .filter("entity != other")
            .drop("part")
        )

    def _tile(self) -> Column:
        return pmod(xxhash64("entity"), lit(self.tiles)).cast("int")

    def _heavy(self) -> DataFrame:
        return self.entities.filter("asks AND tile IS NULL").select("entity")

    def _with_profiles(self, edges: DataFrame) -> DataFrame:
        """Add each entity's ``tile`` and the other profile columns that the rater lists need."""
        if not self._all_ask or self._hub_columns or self._mean_columns:
            return edges.join(self.entities, "entity")
        # The tile is a hash of the id, so recompute it rather than shuffle the ratings for a join.
        edges = edges.filter("entity IS NOT NULL").withColumn("hub_reach", lit(None))
        if not self.has_heavy:
            return edges.withColumn("tile", self._tile())
        heavy = self._heavy().withColumn("is_heavy", lit(True))
        edges = lookup(edges, heavy, "entity", n_keys=self._work.n_heavy)
        return edges.withColumn("tile", when(isnull("is_heavy"), self._tile()))

    def _is_hub(self) -> Column:
        return col("link").isin([hub.link for hub in self.hubs])

    def _visits(self) -> DataFrame:
        """Return the entity-link edges whose raters are needed. Wanted links have a null value."""
        if self.wanted is None:
            return self.entries
        return self.entries.unionByName(self.wanted, allowMissingColumns=True)

    def _profile_entities(self, side: Side, only: DataFrame | None) -> DataFrame:
        """Compute the reach, query flag (``asks``) and hub ratings of each entity with ratings."""
        is_hub = self._is_hub()
        wanted_hub_reach = F.sum(when(is_hub & isnull("value"), col("size")))
        # Without placeholders, an entity that rated several hubs needs all raters of a wanted hub.
        is_multi_hub = count_if(is_hub & isnotnull("value")) > 1
        hub_ratings = [
            F.max(when(col("link") == hub.link, col("value"))).alias(name)
            for hub, name in zip(self.hubs, self._hub_columns)
        ]
        pattern_digits = [
            coalesce(name, lit(0)) * PATTERN_BASE**position
            for position, name in enumerate(self._hub_columns if self.depth else [])
        ]
        entities = (
            self._visits()
            .join(self._links.sizes, "link")
            .groupBy("entity")
            .agg(
                F.sum(when(is_hub, 0).otherwise(col("size"))).alias("reach"),
                when(is_multi_hub & lit(not self.depth), wanted_hub_reach).alias(
                    "hub_reach"
                ),
                count("value").alias("n_rated"),
                count_if(isnull("value")).alias("n_wanted"),
                *hub_ratings,
                *map(avg("value").alias, self._mean_columns),
            )
            .filter("n_rated > 0")
            .withColumn("reach", expr("reach + coalesce(hub_reach, 0)"))
            .withColumn("pattern", sum(pattern_digits, lit(0)))
        )
        if only is None:
            return entities.withColumn(
                "asks", lit(self.wanted is None) | expr("n_wanted > 0")
            )
        query_entities = only.selectExpr(
            f"{side.key} AS entity", "true AS asks"
        ).distinct()
        return entities.join(query_entities, "entity", "left").fillna(False, "asks")

    def _measure_workload(self, profiles: DataFrame) -> _Workload:
        workload = self._workload(profiles, self.limits.reach)
        # Placeholders per pattern grow with the maximum reach, and must also fit in the tile.
        sizes = [size for pattern, size in workload.pattern_sizes.items() if pattern]
        if sum(min(size, self.limits.reach) for size in sizes) <= self.limits.matches:
            return workload
        return self._workload(
            profiles, self.limits.matches // len(workload.pattern_sizes)
        )

    def _workload(self, profiles: DataFrame, heavy_threshold: int) -> _Workload:
        list_cost = _MATCHES_PER_LIST_ENTRY * self.depth
        if self.wanted is None:
            result_size = list_cost or "reach"
        else:
            result_size = f"least(n_wanted * {max(1, self.depth)}, reach + {list_cost})"
        light_filter = f"FILTER (WHERE asks AND reach <= {heavy_threshold})"
        heavy_filter = f"FILTER (WHERE asks AND reach > {heavy_threshold})"
        totals = {
            "matches": f"sum(reach + {list_cost}) {light_filter}",
            "answers": f"sum({result_size}) {light_filter}",
            "heavy_matches": f"sum(reach) {heavy_filter}",
            "n_heavy": f"count(*) {heavy_filter}",
            "n_unrolling": f"count(hub_reach) {light_filter}",
        }
        metrics = {"size": "count(*)", "reach": f"max(reach) {light_filter}", **totals}
        agg_exprs = [
            expr(f"coalesce({sql}, 0) AS {name}") for name, sql in metrics.items()
        ]
        pattern_stats = profiles.groupBy("pattern").agg(*agg_exprs).collect()
        return _Workload(
            heavy_threshold,
            pattern_sizes={row.pattern: row.size for row in pattern_stats},
            longest_reach=max((row.reach for row in pattern_stats), default=0),
            **{name: sum(row[name] for row in pattern_stats) for name in totals},
        )

    def _count_tiles(self) -> int:
        """Return a tile count that keeps each tile's rater lists and results within the limit."""
        limit = self.limits.matches
        # A tile holds each rating at most once. If all ratings fit, only run time limits its size.
        max_size = (
            limit * _VISITS_PER_RATING if self._links.n_ratings <= limit else limit
        )
        tiles_for_matches = task_count(
            self.spark, self._work.matches, _MIN_TASK_SIZE, max_size
        )
        return max(
            tiles_for_matches, task_count(self.spark, self._work.answers, limit, limit)
        )

    def _tiles_at_once(self) -> int:
        return max(1, _PACKED_BYTES_PER_MATCH // self._packing.entry.itemsize)

    def _count_tasks(self) -> int:
        """Return the fewest tasks that use all cores and fit on disk; each needs its own lists."""
        disk_budget = _WAVES_PER_TASK * scratch.SHUFFLE_BYTES_PER_CORE
        # A task receives each rating at most once, regardless of how many tiles it processes.
        always_fits = (
            self._links.n_ratings * self._packing.entry.itemsize <= disk_budget
        )
        max_tiles_per_task = self.tiles if always_fits else 2 * self._tiles_at_once()
        return task_count(self.spark, self.tiles, 1, max_tiles_per_task)

    def _rater_lists(self) -> DataFrame:
        """Return one row per link, with its raters sorted by id and the ``tiles`` that need them."""
        edges = (
            self._visits()
            if self._work.n_unrolling
            else self._visits().filter(~self._is_hub())
        )
        exploded = self.hubs if self._work.n_unrolling else []
        if (
            max([self._links.largest, *(hub.size for hub in exploded)])
            > self._work.longest_reach
        ):
            # Only heavy entities need links this large, so their raters are never collected.
            oversized_links = self._links.sizes.filter(
                col("size") > self._work.longest_reach
            )
            edges = edges.join(oversized_links, "link", "left_anti")
        needs_raters = ~self._is_hub() | expr("value IS NULL AND hub_reach IS NOT NULL")
        tile = when(needs_raters, col("tile"))
        fields = ["entity", "value", *self._hub_columns, *self._mean_columns]
        rater = when(isnotnull("value"), struct(*fields))
        df = self._with_profiles(edges).select("link", *fields, tile.alias("tile"))
        # Repartition first: map-side aggregation would not shrink the shuffle, and could spill.
        df = df.repartition("link")
        if self._larger_ids_only:
            has_larger_id = col("entity") < F.max("entity").over(
                Window.partitionBy("link")
            )
            df = df.withColumn("tile", when(has_larger_id, col("tile")))
        agg_exprs = collect_list(rater).alias("raters"), collect_set("tile").alias(
            "tiles"
        )
        lists = df.groupBy("link").agg(*agg_exprs)
        # A link with a single rater produces no pairs, so it matters only if the link is wanted.
        min_raters = 2 if self.wanted is None else 1
        return _as_arrays(
            lists.filter(f"size(tiles) > 0 AND size(raters) >= {min_raters}"), fields
        )

    def _stand_ins(self) -> DataFrame:
        """Return linkless placeholder rows that send each hub pattern's smallest ids to all tiles.

        An entity matches at most ``reach`` others on non-hub links, so sending that many ids in
        addition to ``depth`` leaves it ``depth`` hub-only neighbours of every pattern.
        """
        n_needed = self.depth + self._work.longest_reach + 1
        sizes = [size for pattern, size in self._work.pattern_sizes.items() if pattern]
        fields = ["entity", *self._hub_columns, *self._mean_columns]
        members = self.entities.filter("pattern != 0").select("pattern", *fields)
        if (
            sum(max(0, size - n_needed) for size in sizes) * self.tiles
            > self.limits.matches
        ):
            members = with_group_position(members, "pattern", ["entity"])
            members = members.filter(f"position < {n_needed}")
            sizes = [min(size, n_needed) for size in sizes]
        bucket = pmod(xxhash64("entity"), lit(sum(sizes) // _PLACEHOLDERS_PER_ROW + 1))
        rater = struct(*fields, expr("tinyint(0) AS value"))
        lists = members.groupBy(bucket).agg(collect_list(rater).alias("raters"))
        replicated = lists.selectExpr(
            "raters", f"sequence(0, {self.tiles - 1}) AS tiles"
        )
        return _as_arrays(replicated, [*fields, "value"])

    def _packed(self, lists: DataFrame) -> DataFrame:
        """Pack the lists and add routing columns: each target ``task`` and its target ``tiles``."""
        list_format, n_tasks = self._packing, self.tasks

        def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                packed = {
                    "link": batch["link"],
                    **list_format.pack(batch),
                    **routing_columns(batch, n_tasks),
                }
                yield pa.record_batch(packed)

        link_ddl = lists.select("link").schema.toNullable().toDDL()
        return map_batches(
            lists, pack_batches, f"{link_ddl}, {PACKED_LISTS_SCHEMA}, {ROUTING_SCHEMA}"
        )


def _compute_link_stats(entries: DataFrame, max_hubs: int) -> _LinkStats:
    stars_check = expr(
        f"bool_and(value IN {tuple(range(1, PATTERN_BASE))}) AS whole_stars"
    )
    totals = count("*").alias("size"), F.sum("value").alias("total")
    links = materialize(entries.groupBy("link").agg(*totals, stars_check), "link-sizes")
    sizes = links.drop("whole_stars")
    agg_exprs = (
        "sum(pow(size, 2))",
        "coalesce(sum(size), 0)",
        "bool_and(whole_stars) IS NOT FALSE",
    )
    top_links, (n_matches, n_ratings, whole_stars) = run_concurrently(
        entries.sparkSession,
        sizes.orderBy(desc("size"), "link").limit(max_hubs + 1).collect,
        links.selectExpr(*agg_exprs).first,
    )
    n_hubs = 0
    for rank, link in enumerate(top_links[:max_hubs], start=1):
        n_matches -= link.size**2
        if link.size**2 > _HUB_SHARE * n_matches:
            n_hubs = rank
    hubs = [Hub(*link) for link in top_links[:n_hubs]]
    non_hubs = top_links[n_hubs:]
    return _LinkStats(
        sizes, hubs, non_hubs[0].size if non_hubs else 0, n_ratings, whole_stars
    )


def _as_arrays(lists: DataFrame, fields: list[str]) -> DataFrame:
    """Sort the ``raters`` structs by id and split them into one array column per field."""
    sorted_df = lists.withColumn("raters", sort_array("raters"))
    return sorted_df.withColumns({name: col(f"raters.{name}") for name in fields}).drop(
        "raters"
    )


def _rating_sql(whole_stars: bool) -> str:
    if not whole_stars:
        return "rating"
    is_valid = f"rating BETWEEN 1 AND {PATTERN_BASE - 1} AND rating = floor(rating)"
    return f"if({is_valid}, tinyint(rating), raise_error('neighbour lists need whole stars'))"
