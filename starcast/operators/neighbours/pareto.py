"""Find each user's Pareto-optimal (non-dominated) neighbours.

Relative to user u, another user's *closeness* on a movie ranges from 5 for the same rating to 1 for
the opposite rating, and is 0 if they did not rate it. One user dominates another if they are at
least as close on every movie and have a higher total closeness. The non-dominated users are u's
*candidates*.

A dominating user must have rated every movie that the dominated user shares with u. It is therefore
enough to check the raters (*rivals*) of one of those movies, the *pivot*. The movie with the fewest
raters to check is chosen.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, count, desc, expr, lit

from starcast.columns import USERS
from starcast.functions.arrays import GroupIndex, run_starts, spans, stable_argsort
from starcast.functions.stars import MAX_STARS
from starcast.operators.keyed import lookup
from starcast.operators.neighbours.measures import (
    Measure,
    compute_measures,
    sum_columns,
)
from starcast.operators.neighbours.nearest import NeighbourSearch
from starcast.operators.neighbours.overlap import OverlapPlan, TileLimits
from starcast.operators.neighbours.tile import PairBlock, Tile
from starcast.operators.ranking import top_k
from starcast.scratch import materialize

_DUELS_AT_ONCE = 1 << 21
# For heavy users: rivals per profile in the first pass, and comparisons per salted join key.
FIRST_RIVALS = 8
DUELS_PER_SALT = 1 << 20
_COUNT_SCHEMA = (
    "entity bigint, n_considered bigint, n_candidates bigint, first_candidate bigint"
)


class _ParetoFront(NamedTuple):
    """A block's candidate pairs. The per-user counts include unlisted hub-only neighbours."""

    pairs: PairBlock
    candidates: np.ndarray
    n_candidates: np.ndarray
    n_considered: np.ndarray


class ParetoSearch(NeighbourSearch):
    """Neighbour search restricted to each user's non-dominated candidates."""

    # Dominance is evaluated by hub pattern, regardless of the minimum number of shared movies.
    _admits_strangers = True

    def candidates_in_tile(self, tile: Tile) -> Iterator[tuple[PairBlock, np.ndarray]]:
        return (
            (front.pairs, front.candidates)
            for front in _iter_pareto_fronts(tile, self.k)
        )

    def heavy_candidates(
        self, plan: OverlapPlan, measures: Mapping[str, Measure]
    ) -> DataFrame:
        return compute_measures(
            _find_heavy_candidates(plan, measures).filter("is_candidate"), measures
        )


def candidate_counts(
    ratings: DataFrame, only: DataFrame | None = None, limits: TileLimits = TileLimits()
) -> DataFrame:
    """Return each user's candidate count, dominated-user count and smallest candidate id."""

    def process_tile(tile: Tile) -> Iterator[dict]:
        for pairs, candidates, n_candidates, n_considered in _iter_pareto_fronts(
            tile, 1
        ):
            first_idx = np.full(len(pairs.askers), len(tile.ids) - 1)
            np.minimum.at(first_idx, pairs.left[candidates], pairs.right[candidates])
            yield {
                "entity": tile.ids[pairs.askers],
                "n_considered": n_considered,
                "n_candidates": n_candidates,
                "first_candidate": np.ma.array(
                    tile.ids[first_idx], mask=n_candidates == 0
                ),
            }

    plan = ParetoSearch(USERS, {}, k=1, limits=limits).plan(ratings, only=only)
    counts = plan.in_tiles(process_tile, _COUNT_SCHEMA)
    if plan.has_heavy:
        heavy_by_entity = _find_heavy_candidates(plan, {}).groupBy("entity")
        counts = counts.unionByName(
            heavy_by_entity.agg(
                expr("count(*) AS n_considered"),
                expr("count_if(is_candidate) AS n_candidates"),
                expr("min(other) FILTER (WHERE is_candidate) AS first_candidate"),
            )
        )
    users = plan.entities.filter("asks").select("entity", "n_rated")
    return (
        users.join(counts, "entity", "left")
        .fillna(0, ["n_considered", "n_candidates"])
        .selectExpr(
            "entity AS user_id",
            "n_rated",
            "n_candidates",
            "n_considered - n_candidates AS n_dominated",
            "first_candidate",
            "n_candidates / n_rated AS ratio",
        )
    )


def _find_heavy_candidates(
    plan: OverlapPlan, measures: Mapping[str, Measure]
) -> DataFrame:
    """Return ``(entity, other, is_candidate)`` and the measure sums for users too large for a tile.

    Neighbours with identical closeness on every movie are deduplicated by a 128-bit ``profile``
    hash. Only the smallest id of each profile is checked, and its result applies to all of them.
    """
    matches = plan.heavy_matches().withColumn(
        "close", expr(f"{MAX_STARS} - abs(x - y)")
    )
    matches = materialize(matches, "pareto-matches")
    hash_sql = "bit_xor(xxhash64({0}, link, close)) AS half_{0}"
    neighbours = matches.groupBy("entity", "other").agg(
        expr(f"struct({hash_sql.format(1)}, {hash_sql.format(2)}) AS profile"),
        expr("count(*) AS n_shared"),
        expr("sum(close) AS total"),
        expr("bit_or(shiftleft(1L, hash(link) & 63)) AS summary"),
        *sum_columns(measures.values()),
    )
    neighbours = materialize(neighbours, "pareto-others")
    profiles = neighbours.groupBy("entity", "profile", "n_shared", "total").agg(
        F.min("other").alias("other"), bit_or("summary").alias("summary")
    )
    profiles = materialize(profiles, "pareto-speakers")
    join_keys = ["entity", "other"]
    cells = lookup(matches.drop("x", "y"), profiles.drop("profile"), join_keys, "inner")
    dominated = _dominated_profiles(
        materialize(cells, "pareto-cells"), plan.heavy_tasks
    )
    flags = profiles.join(dominated, join_keys).selectExpr(
        "entity", "profile", "false AS is_candidate"
    )
    return lookup(neighbours, flags, ["entity", "profile"]).fillna(True, "is_candidate")


def _dominated_profiles(cells: DataFrame, tasks: int) -> DataFrame:
    """Return the dominated ``(entity, other)`` pairs, given one row per profile and shared movie.

    Most profiles are dominated by one of the top-ranked raters of their pivot. Dominance is
    transitive, so the remaining profiles only need to be compared with each other.
    """
    order = [desc("total"), desc("close"), "other"]
    top_rivals = top_k(cells, ["entity", "link"], order, FIRST_RIVALS)
    dominated = materialize(
        _filter_dominated(salted_comparisons(cells, top_rivals, tasks), cells),
        "pareto-beaten",
    )
    remaining = materialize(
        cells.join(dominated, ["entity", "other"], "anti"), "pareto-standing"
    )
    return dominated.union(
        _filter_dominated(salted_comparisons(remaining, remaining, tasks), remaining)
    )


def salted_comparisons(cells: DataFrame, rivals: DataFrame, tasks: int) -> DataFrame:
    """Return ``(entity, other, rival, salt)`` for rivals that could dominate a profile on its pivot.

    The profiles of a skewed pivot are spread over several salts, and its rivals are replicated to
    each salt. ``cells`` may have a ``summary`` column, a 64-bit Bloom filter with one bit set per
    movie of the profile. A rival missing one of those bits is missing a movie, and is pruned before
    the full comparison.
    """
    if "summary" not in cells.columns:
        cells, rivals = (df.withColumn("summary", lit(0)) for df in (cells, rivals))
    keys = ["entity", "link"]
    key_counts = cells.groupBy(keys).agg(count("*").alias("crowd"))
    n_salts = expr(f"int(ceil(crowd * count / {DUELS_PER_SALT})) AS n_salts")
    key_counts = key_counts.join(rivals.groupBy(keys).count(), keys).select(
        *keys, "crowd", n_salts
    )
    pivots = (
        lookup(cells, key_counts, keys, "inner")
        .groupBy("entity", "other", "total", "summary")
        .agg(expr("min(struct(crowd, link, close, n_salts)) AS pivot"))
        .select("entity", "other", "total", "summary", "pivot.*")
        .withColumn("salt", expr("pmod(hash(other), n_salts)"))
    )
    exploded_salts = expr("explode(sequence(0, n_salts - 1)) AS salt")
    rivals = _alias_as_rivals(rivals, "summary AS rival_summary")
    salted_rivals = lookup(
        rivals, key_counts.select(*keys, exploded_salts), keys, "inner"
    )
    return (
        pivots.repartition(tasks, *keys, "salt")
        .join(salted_rivals, [*keys, "salt"])
        .filter(
            "rival_close >= close AND rival_total > total AND (summary & ~rival_summary) = 0"
        )
        .select("entity", "other", "rival", "salt")
    )


def _filter_dominated(comparisons: DataFrame, cells: DataFrame) -> DataFrame:
    """Return the ``(entity, other)`` pairs that have a rival at least as close on every movie."""
    return (
        comparisons.join(cells, ["entity", "other"])
        .join(_alias_as_rivals(cells), ["entity", "rival", "link"])
        .filter("rival_close >= close")
        .groupBy("entity", "other", "n_shared", "rival")
        .count()
        .filter("count = n_shared")
        .select("entity", "other")
        .distinct()
    )


def _alias_as_rivals(cells: DataFrame, *extra_exprs: str) -> DataFrame:
    aliases = "other AS rival", "close AS rival_close", "total AS rival_total"
    return cells.selectExpr("entity", "link", *aliases, *extra_exprs)


def _iter_pareto_fronts(tile: Tile, depth: int) -> Iterator[_ParetoFront]:
    """Yield the candidates of a tile's query users, one block at a time.

    Hub-only neighbours, which share only hubs with the query user, are evaluated once per pattern,
    and only the first ``depth`` of each pattern are listed. A neighbour matched on a non-hub movie
    dominates the hub-only neighbours that are no closer on the hubs, and is never dominated by one.
    """
    stars = tile.pattern_stars
    by_pattern = GroupIndex(tile.pattern, len(stars))
    for query_pattern, query_users in tile.askers_by_pattern():
        sizes = np.array(
            [
                tile.pattern_sizes.get(p, 0) - (p == query_pattern)
                for p in range(len(stars))
            ]
        )
        closeness = np.where(
            (stars > 0) & (stars[query_pattern] > 0),
            MAX_STARS - abs(stars - stars[query_pattern]),
            0,
        )
        covers = (closeness[:, None] >= closeness).all(axis=2)
        shares_hub = closeness.any(axis=1)
        is_non_dominated = shares_hub & ~(covers & ~covers.T)[sizes > 0].any(axis=0)

        for pairs in tile.blocks(query_users, extra_work=depth):
            pattern = tile.pattern[pairs.right]
            n_users = len(pairs.askers)
            n_matched = np.bincount(
                pairs.left * len(stars) + pattern, minlength=n_users * len(stars)
            )
            n_matched = n_matched.reshape(n_users, len(stars))
            candidates = np.flatnonzero(
                ~_dominated_mask(pairs, pattern, closeness.sum(axis=1), covers)
            )
            is_eligible = is_non_dominated & ~((n_matched > 0) @ covers)
            n_candidates = (
                np.bincount(pairs.left[candidates], minlength=n_users)
                + is_eligible @ sizes
            )
            n_considered = n_matched @ ~shares_hub + sizes @ shares_hub

            left, eligible_pattern = np.nonzero(is_eligible)
            group_idx, right = by_pattern.members(eligible_pattern, most=depth + 1)
            is_other = pairs.askers[left[group_idx]] != right
            hub_only = pairs.include(left[group_idx][is_other], right[is_other])
            yield _ParetoFront(
                pairs, np.append(candidates, hub_only), n_candidates, n_considered
            )


def _dominated_mask(
    pairs: PairBlock, pattern: np.ndarray, hub_total: np.ndarray, covers: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of the dominated pairs among those matched on a non-hub movie."""
    closeness = (MAX_STARS - np.abs(pairs.x - pairs.y)).astype(np.int64)
    total = (
        np.bincount(pairs.pair, closeness, len(pairs)).astype(np.int64)
        + hub_total[pattern]
    )

    # Sort each movie's raters by descending closeness and total. Only a rater ranked strictly
    # higher can dominate.
    radix = total.max(initial=0) + 1
    sort_key = (
        pairs.cell * (MAX_STARS + 1) + MAX_STARS + 1 - closeness
    ) * radix - total[pairs.pair]
    order = stable_argsort(sort_key)
    sorted_pairs = pairs.pair[order]
    cell_start = run_starts(pairs.cell)
    n_rivals = run_starts(sort_key[order]) - cell_start

    # Sort each pair's matches by ascending number of rivals; the first match is its pivot.
    by_pair = stable_argsort(sorted_pairs * (n_rivals.max(initial=0) + 1) + n_rivals)
    checker = _DominanceChecker(pairs, closeness, order[by_pair])
    pivot = by_pair[checker.first]
    next_rival = cell_start[pivot]
    n_remaining = n_rivals[pivot]

    # Most pairs are dominated by one of their first rivals, so check rivals in growing batches.
    dominated = np.zeros(len(pairs), dtype=bool)
    pending = np.flatnonzero(n_remaining)
    batch_size = 1
    while len(pending):
        pending_idx, rival_pos = spans(
            next_rival[pending], np.minimum(n_remaining[pending], batch_size)
        )
        target, rival = checker.plausible(pending[pending_idx], sorted_pairs[rival_pos])
        eligible = np.flatnonzero(
            (total[rival] > total[target]) & covers[pattern[rival], pattern[target]]
        )
        dominated[checker.covered(target[eligible], rival[eligible])] = True
        next_rival[pending] += batch_size
        n_remaining[pending] -= batch_size
        pending = pending[
            np.flatnonzero(~dominated[pending] & (n_remaining[pending] > 0))
        ]
        batch_size = min(batch_size * 4, _DUELS_AT_ONCE // max(1, len(pending)) + 1)
    return dominated


class _DominanceChecker:
    """Checks whether a rival is at least as close as a target pair on all of that pair's movies."""

    def __init__(
        self, pairs: PairBlock, closeness: np.ndarray, matches_by_pair: np.ndarray
    ):
        self.pairs = pairs
        self.close = closeness
        self.matches_by_pair = matches_by_pair
        self.n_matches = np.bincount(pairs.pair, minlength=len(pairs))
        self.first = np.cumsum(self.n_matches) - self.n_matches
        self.sorted_keys = pairs.slot(pairs.cell, pairs.right[pairs.pair])
        bits = np.left_shift(1, pairs.cell[matches_by_pair] & 63)
        self.movie_bits = np.bitwise_or.reduceat(bits, self.first)

    def plausible(
        self, target: np.ndarray, rival: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Prune comparisons where the 64-bit Bloom filters show that the rival lacks a movie."""
        eligible = np.flatnonzero(
            self.movie_bits[target] & ~self.movie_bits[rival] == 0
        )
        return target[eligible], rival[eligible]

    def covered(self, target: np.ndarray, rival: np.ndarray) -> np.ndarray:
        """Return the targets whose rival is at least as close on every movie.

        The pivot is assumed to have been checked already.
        """
        dominated, n_checked = [target[:0]], 1
        while len(target):
            is_done = self.n_matches[target] == n_checked
            dominated.append(target[is_done])
            target, rival = target[~is_done], rival[~is_done]
            match = self.matches_by_pair[self.first[target] + n_checked]
            key = self.pairs.slot(self.pairs.cell[match], self.pairs.right[rival])
            rival_match = np.searchsorted(self.sorted_keys[:-1], key)
            is_covered = (self.sorted_keys[rival_match] == key) & (
                self.close[rival_match] >= self.close[match]
            )
            target = target[is_covered]
            rival = rival[is_covered]
            n_checked = n_checked + 1
        return np.concatenate(dominated)
