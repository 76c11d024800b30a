"""Per-task data for pairwise comparison: a bounded tile, processed in small blocks of entities.

Within a tile, entities are encoded as indices into the sorted ``Tile.ids``, preserving id order.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from starcast.functions.arrays import GroupIndex, iter_slices, spans, values
from starcast.functions.stars import MAX_STARS
from starcast.operators.neighbours.measures import TERMS
from starcast.operators.neighbours.rater_lists import ListFormat

# A hub pattern encodes an entity's hub ratings as one digit per hub, with 0 meaning unrated.
PATTERN_BASE = MAX_STARS + 1

_MATCHES_PER_BLOCK = 1 << 16
_SLOTS = 1 << 24


class Hub(NamedTuple):
    """A hot link with too many raters for a rater list; ``total`` is the sum of its ratings."""

    link: int
    size: int
    total: float


class CoRaters(NamedTuple):
    """Co-raters of requested links: request, block-local query entity, co-rater and rating."""

    request: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray


class Tile:
    """A set of query entities (``askers``) and the concatenated rater lists of their links.

    Request r belongs to entity ``asker[r]``. List l has ``sizes[l]`` entries starting at
    ``starts[l]``, and entry e is the rating ``value[e]`` by entity ``rater[e]``.
    ``hub_ratings[h, entity]`` is NaN if unrated. ``pattern_sizes`` counts entities across the full
    dataset, not just this tile. If the lists include means, ``means[entity]`` is each rater's mean
    rating.
    """

    def __init__(
        self,
        requests: pa.Table,
        lists: pa.Table,
        list_format: ListFormat,
        hubs: Sequence[Hub],
        pattern_sizes: Mapping[int, int],
    ):
        self.requests = requests
        self.lists = lists.select(["link"])
        self.hubs = hubs
        self.pattern_sizes = pattern_sizes

        raters = list_format.unpack(lists)
        query_ids = values(requests, "entity")
        codes, self.ids = pd.factorize(
            np.concatenate([query_ids, raters.ids]), sort=True
        )
        self.asker, self.rater = np.split(codes, [requests.num_rows])
        self.hub_ratings = np.empty((len(hubs), len(self.ids)))
        for hub_idx, ratings in enumerate(self.hub_ratings):
            ratings[self.asker] = values(requests, f"hub_{hub_idx}")
            ratings[self.rater] = raters.hub_ratings[hub_idx]
        if list_format.with_means:
            self.means = np.full(len(self.ids), np.nan)
            self.means[self.rater] = raters.means

        self.value = raters.value
        self.sizes = raters.sizes
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.requests_of = GroupIndex(self.asker, len(self.ids))
        self.askers = np.flatnonzero(self.requests_of.sizes)

        # Locate the query entities' own ratings, excluding hub and placeholder (null link) lists.
        own_entries = np.flatnonzero((self.requests_of.sizes > 0)[self.rater])
        own_list_idx = np.searchsorted(self.starts, own_entries, side="right") - 1
        is_rating = ~self._is_hub_or_none(lists)[own_list_idx]
        self.own = own_entries[is_rating]
        self.own_list = own_list_idx[is_rating]
        self.own_of = GroupIndex(self.rater[self.own], len(self.ids))

        # Dense lookup table from (block-local query entity, entity) to pair index, or -1 if absent.
        self.per_block = max(1, min(len(self.askers), _SLOTS // max(1, len(self.ids))))
        self.slots = np.full(self.per_block * len(self.ids), -1, dtype=np.int32)

    @cached_property
    def pattern(self) -> np.ndarray:
        """The encoded hub pattern of each entity."""
        place_values = PATTERN_BASE ** np.arange(len(self.hubs))
        return place_values @ np.nan_to_num(self.hub_ratings).astype(np.int64)

    @cached_property
    def pattern_stars(self) -> np.ndarray:
        """The decoded per-hub ratings of every possible pattern."""
        patterns = np.arange(PATTERN_BASE ** len(self.hubs))[:, None]
        return patterns // PATTERN_BASE ** np.arange(len(self.hubs)) % PATTERN_BASE

    @cached_property
    def wanted_lists(self) -> tuple[np.ndarray, np.ndarray]:
        """The offset and size of the rater list for each request; size 0 if there is no list."""
        match_idx = pc.index_in(
            self.requests["link"], self.lists["link"].combine_chunks()
        )
        is_listed = values(self.requests, "unrolls_hubs") | ~self._is_hub_or_none(
            self.requests
        )
        list_idx = np.where(is_listed, match_idx.fill_null(-1).to_numpy(), -1)
        return np.append(self.starts, 0)[list_idx], np.append(self.sizes, 0)[list_idx]

    @cached_property
    def hub_requests(self) -> np.ndarray:
        """The request index per (hub, entity); -1 if not requested or served by a rater list."""
        requests = np.full(self.hub_ratings.shape, -1)
        is_unlisted = self.wanted_lists[1] == 0
        for hub, request_by_entity in zip(self.hubs, requests):
            request_idx = np.flatnonzero(
                is_unlisted & (values(self.requests, "link") == hub.link)
            )
            request_by_entity[self.asker[request_idx]] = request_idx
        return requests

    @cached_property
    def reach(self) -> np.ndarray:
        """The total number of rater list entries scanned for each entity."""
        scan_sizes = np.bincount(
            self.rater[self.own], self.sizes[self.own_list], len(self.ids)
        )
        if "link" in self.requests.column_names:
            return scan_sizes + np.bincount(
                self.asker, self.wanted_lists[1], len(self.ids)
            )
        return scan_sizes

    def askers_by_pattern(self) -> Iterator[tuple[int, np.ndarray]]:
        patterns = self.pattern[self.askers]
        for pattern in np.flatnonzero(np.bincount(patterns)):
            yield pattern, self.askers[patterns == pattern]

    def blocks(
        self,
        query_entities: np.ndarray,
        larger_ids_only: bool = False,
        extra_work: int = 0,
    ) -> Iterator[PairBlock]:
        """Yield the query entities' pairs in blocks small enough to fit in the CPU cache."""
        cumulative_work = np.cumsum(self.reach[query_entities] + extra_work)
        split_points = (
            np.flatnonzero(np.diff(cumulative_work // _MATCHES_PER_BLOCK)) + 1
        )
        for chunk in np.split(query_entities, split_points):
            for block_slice in iter_slices(len(chunk), self.per_block):
                pairs = PairBlock(self, chunk[block_slice], larger_ids_only)
                yield pairs
                self.slots[pairs.slot(pairs.left, pairs.right)] = -1

    def _is_hub_or_none(self, table: pa.Table) -> np.ndarray:
        hub_or_null = pa.array(
            [None, *(hub.link for hub in self.hubs)], table["link"].type
        )
        return pc.is_in(table["link"], hub_or_null).to_numpy(zero_copy_only=False)


class PairBlock:
    """Candidate pairs for a block of query entities: pair p is ``(askers[left[p]], right[p])``.

    A match is a co-rating of one link. Match m belongs to pair ``pair[m]``, comes from the query
    rating at block-local index ``cell[m]``, and has the ratings ``x[m]`` and ``y[m]``.
    """

    def __init__(self, tile: Tile, query_entities: np.ndarray, larger_ids_only: bool):
        self.tile, self.askers = tile, query_entities
        cell_left, cells = tile.own_of.members(query_entities)
        own_entries = tile.own[cells]
        list_idx = tile.own_list[cells]
        scan_starts = own_entries if larger_ids_only else tile.starts[list_idx]
        match_counts = tile.starts[list_idx] + tile.sizes[list_idx] - scan_starts - 1
        self.cell, entry_idx = spans(scan_starts, match_counts)
        entry_idx += entry_idx >= np.repeat(own_entries, match_counts)
        self.x = np.repeat(tile.value[own_entries].astype(np.float64), match_counts)
        self.y = tile.value[entry_idx].astype(np.float64)

        self.left = self.right = np.empty(0, dtype=np.int64)
        self.pair = self.include(
            np.repeat(cell_left, match_counts), tile.rater[entry_idx]
        )

    def __len__(self) -> int:
        return len(self.left)

    def slot(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left * len(self.tile.ids) + right

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the index of each given pair, or -1 if it is not in the block."""
        return self.tile.slots[self.slot(left, right)]

    def include(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Deduplicate and insert any missing pairs, then return the index of each given pair."""
        slots = self.tile.slots
        keys = self.slot(left, right)
        missing = np.flatnonzero(slots[keys] < 0) if len(self) else np.arange(len(keys))
        missing_keys = keys[missing]
        slots[missing_keys] = missing
        new = missing[np.flatnonzero(slots[missing_keys] == missing)]
        slots[keys[new]] = np.arange(len(self), len(self) + len(new))
        self.left, self.right = np.append(self.left, left[new]), np.append(
            self.right, right[new]
        )
        self._sums, self._hub_matches = {}, None
        return slots[keys].astype(np.int64)

    def sum_of(self, term: str) -> np.ndarray:
        """Sum a term from ``TERMS`` for each pair over all shared links, including hubs."""
        if self._hub_matches is None:
            self._hub_matches = [
                self._match_on(ratings) for ratings in self.tile.hub_ratings
            ]
        if term not in self._sums:
            term_values = TERMS[term](self.x, self.y)
            sums = np.bincount(self.pair, term_values, len(self)).astype(
                np.float64, copy=False
            )
            for both_rated, x, y in self._hub_matches:
                sums += both_rated * TERMS[term](x, y)
            self._sums[term] = sums
        return self._sums[term]

    def witnesses(self) -> CoRaters:
        """Return each requested link's co-raters; for hubs, only those in the block's pairs."""
        tile = self.tile
        left, request = tile.requests_of.members(self.askers)
        starts, sizes = tile.wanted_lists
        span_idx, entry_idx = spans(starts[request], sizes[request])
        listed = (
            request[span_idx],
            left[span_idx],
            tile.rater[entry_idx],
            tile.value[entry_idx],
        )
        parts = [_filter_columns(self.askers[listed[1]] != listed[2], listed)]
        for ratings, requests in zip(tile.hub_ratings, tile.hub_requests):
            request_idx = requests[self.askers][self.left]
            rating = ratings[self.right]
            hub_columns = (request_idx, self.left, self.right, rating)
            parts.append(
                _filter_columns((request_idx >= 0) & ~np.isnan(rating), hub_columns)
            )
        return CoRaters(*map(np.concatenate, zip(*parts)))

    def _match_on(
        self, hub_ratings: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        x = hub_ratings[self.askers][self.left]
        y = hub_ratings[self.right]
        both_rated = ~np.isnan(x + y)
        return (
            both_rated.astype(np.float64),
            np.where(both_rated, x, 0),
            np.where(both_rated, y, 0),
        )


def _filter_columns(
    mask: np.ndarray, columns: Sequence[np.ndarray]
) -> list[np.ndarray]:
    indices = np.flatnonzero(mask)
    return [column[indices] for column in columns]
