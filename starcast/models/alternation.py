"""Block-partitioned alternating least squares that shuffles vectors instead of ratings.

Every ID has an owner (*home*) block, which holds its ratings and a routing table of the blocks that
need its vector. A half-step is one stage: each block solves for its IDs using the vectors it has
received, then sends the updated vectors according to the routing table.

The ratings of a *hot* ID would skew its owner block, so they are stored with its partners, the IDs
on the other side of those ratings. These blocks send only partial sums of the hot ID's normal
equations, and the owner sends the solved vector to all blocks. The number of blocks therefore
affects only the order of some summations.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from starcast.columns import PAIR_COLUMNS, SIDES, Side
from starcast.functions.arrays import (
    to_list_array,
    to_matrix,
    lookup_indices,
    iter_slices,
    stable_argsort,
    values,
)
from starcast.models.layout import Inbox, BlockLayout, Message, Step, indices_by_block
from starcast.models.least_squares import LeastSquares, normal_equations
from starcast.models.shards import shard_count
from starcast.models.training import Training, shared
from starcast.operators.keyed import lookup, union_all
from starcast.parallel import map_concurrently
from starcast.scratch import discard

_MIN_BLOCKS = 2
# An ID is hot if it has more than half the ratings of an average block.
_HOT_IDS_PER_BLOCK = 2
_ID_BATCH_SIZE = 1 << 14


class _GroupedRatings(NamedTuple):
    """Ratings sorted by the ID being solved for, with ``counts`` ratings per ``distinct`` ID.

    ``partner`` indexes into ``partners``. This data is reloaded in every half-step, so the
    representation is kept compact.
    """

    distinct: np.ndarray
    counts: np.ndarray
    partner: np.ndarray
    partners: np.ndarray
    stars: np.ndarray

    @classmethod
    def of(
        cls, ids: np.ndarray, partner_ids: np.ndarray, ratings: np.ndarray
    ) -> _GroupedRatings:
        unique_partners, partner_codes = _factorize_ids(partner_ids)
        unique_ids, id_codes = _factorize_ids(ids)
        counts = np.int32(np.bincount(id_codes, minlength=len(unique_ids)))
        order = np.int32(stable_argsort(partner_codes))
        id_codes = id_codes[order]
        order = order[stable_argsort(id_codes)]
        return cls(
            unique_ids,
            counts,
            partner_codes[order],
            unique_partners,
            _downcast_ratings(ratings)[order],
        )

    @property
    def ids(self) -> np.ndarray:
        """The ID of each rating."""
        return np.repeat(self.distinct, self.counts)

    def batches(
        self, vector_chunks: Iterable[_Vectors], problem: LeastSquares
    ) -> Iterable[tuple[np.ndarray, ...]]:
        """Batch the ratings whose partner has a vector, grouped as in ``LeastSquares.by_count``.

        ``vector_chunks`` are copied one at a time, so they need not all be in memory at once.
        """
        features = None
        has_vector = np.zeros(len(self.partners), bool)
        for vectors in vector_chunks if len(self.partners) else ():
            if features is None:
                features = np.empty((len(self.partners), *vectors.features.shape[1:]))
            indices = self.partners[:-1].searchsorted(vectors.ids)
            is_needed = self.partners[indices] == vectors.ids
            needed = slice(None) if is_needed.all() else is_needed
            features[indices[needed]], has_vector[indices[needed]] = (
                vectors.features[needed],
                True,
            )
        if not has_vector.any():
            return ()
        if has_vector.all():
            return problem.by_run(
                self.distinct, self.counts, self.partner, self.stars, features
            )
        mask = has_vector[self.partner]
        return problem.by_count(
            self.ids[mask], self.partner[mask], self.stars[mask], features
        )


class _Vectors(NamedTuple):
    ids: np.ndarray
    features: np.ndarray

    def at(self, indices: np.ndarray) -> _Vectors:
        valid_indices = indices[indices >= 0]
        return _Vectors(
            self.ids[valid_indices], self.features.take(valid_indices, axis=0)
        )


class _BlockPage(NamedTuple):
    """A block's data for one side.

    ``routes`` index into ``ids``, and ``lent`` holds the ratings whose partner is a hot ID.
    """

    ratings: _GroupedRatings
    ids: np.ndarray
    routes: dict[int, np.ndarray]
    lent: _GroupedRatings
    home_of_hot: dict[int, int]


def get_layout(training: Training, width: int) -> BlockLayout:
    """Return the cached user and movie block layout, sized for ``width`` parameters per ID."""
    n_shards = shard_count(training.spark, training.size, width)
    return _build_layout(training, max(_MIN_BLOCKS, n_shards))


def run_alternating_steps(
    layout: BlockLayout,
    side: Side,
    fixed_factors: DataFrame,
    problem: LeastSquares,
    returns: int = 0,
    other_problem: LeastSquares | None = None,
) -> DataFrame:
    """Solve for ``side``, then run ``returns`` more iterations, each ending on ``side``.

    ``fixed_factors`` holds the other side's ``features``: either one vector shared by all penalties
    or one per penalty. Ratings whose partner has no vector are skipped. The result is a
    materialized table ``(side.key, n_used, features)``. If ``other_problem`` is given, it is used
    for the other side.
    """
    steps = [
        half_step(side, problem),
        half_step(side.other, other_problem or problem),
    ] * returns
    row_bytes = 8 + 8 * len(problem.penalties) * problem.size
    messages = layout.relay(
        send_vectors(layout, side.other, fixed_factors, problem), steps, row_bytes
    )

    def solve_block(home: _BlockPage, inbox: Inbox) -> pa.Table:
        (ids, features), n_used = _solve(home, inbox, problem)
        return pa.table(
            {side.key: ids, "n_used": n_used, "features": to_list_array(features)}
        )

    schema = f"{side.key} bigint, n_used bigint, features array<double>"
    factors = layout.unpack(messages, SIDES.index(side), solve_block, schema)
    discard(messages)
    return factors


def send_vectors(
    layout: BlockLayout, side: Side, table: DataFrame, problem: LeastSquares
) -> DataFrame:
    """Build the messages that route one side's vectors in ``table`` to the other side."""

    def build_messages(home: _BlockPage, rows: pa.Table) -> Iterator[Message]:
        if rows.num_rows:
            vectors = _Vectors(
                values(rows, "id"), to_matrix(rows, "features", -1, problem.size)
            )
            yield from _send_messages(home, vectors, problem)

    rows = table.selectExpr(f"bigint({side.key}) AS id", "features")
    rows_with_block = rows.withColumn("block", _owner_block("id", layout.count))
    return layout.post(SIDES.index(side), build_messages, rows_with_block)


def half_step(side: Side, problem: LeastSquares) -> Step:
    """Create a step that solves for one side and sends its updated vectors."""
    return Step(SIDES.index(side), partial(_solve_and_send, problem=problem))


@shared
def _build_layout(training: Training, count: int) -> BlockLayout:
    ratings = training.ratings.select(*PAIR_COLUMNS, "rating")
    hot_ids = []
    max_hot_ids = _HOT_IDS_PER_BLOCK * count
    for side, stats in zip(
        SIDES, map_concurrently(training.spark, training.of_side, SIDES)
    ):
        hot_stats = stats.filter(col("n_ratings") > training.size / max_hot_ids)
        hot_flags = hot_stats.selectExpr(side.key, f"true AS hot_{side.name}")
        ratings = lookup(ratings, hot_flags, side.key, n_keys=max_hot_ids)
        hot_ids.append(
            hot_stats.selectExpr(
                f"{SIDES.index(side)} AS page", f"bigint({side.key}) AS id"
            )
        )

    side_structs = ", ".join(
        f"struct({page_index} AS page, bigint({page_side.key}) AS id, bigint({page_side.other.key}) AS partner, "
        f"hot_{page_side.name} <=> true AS is_hot, hot_{page_side.other.name} <=> true AS partner_is_hot)"
        for page_index, page_side in enumerate(SIDES)
    )
    rows = (
        ratings.selectExpr("double(rating) AS rating", f"inline(array({side_structs}))")
        .filter("partner_is_hot OR NOT is_hot")
        .withColumn("partner_home", _owner_block("partner", count))
    )
    tables = (
        table.withColumn("block", _owner_block("id", count))
        for table in (rows, union_all(hot_ids))
    )
    # At most one vector is sent per rating, and most transfers serve more than one rating.
    n_sent = training.size // 2
    return BlockLayout(
        count, len(SIDES), partial(_build_page, count=count), *tables, n_sent=n_sent
    )


def _owner_block(key: str, count: int) -> Column:
    return expr(f"int(pmod(xxhash64({key}), {count}))")


def _sorted_unique(*arrays: np.ndarray) -> np.ndarray:
    """Return the sorted distinct IDs of all arrays, using a single working copy."""
    sorted_ids = np.concatenate(arrays)
    sorted_ids.sort()
    is_first = np.ones(len(sorted_ids), bool)
    is_first[1:] = sorted_ids[1:] != sorted_ids[:-1]
    return sorted_ids[is_first]


def _factorize_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct IDs and the index of each input ID among them."""
    unique_ids = _sorted_unique(ids)
    codes = np.empty(len(ids), np.int32)
    for batch in iter_slices(len(ids), _ID_BATCH_SIZE):
        # Looking up IDs in sorted order improves CPU cache locality.
        order = np.argsort(ids[batch])
        codes[batch][order] = unique_ids.searchsorted(ids[batch][order])
    return unique_ids, codes


def _downcast_ratings(ratings: np.ndarray) -> np.ndarray:
    """Downcast ratings to int8 if the conversion is lossless."""
    with np.errstate(invalid="ignore"):
        int_ratings = ratings.astype(np.int8)
    return int_ratings if (int_ratings == ratings).all() else ratings


def _build_page(
    _block: int, _side: int, rows: pa.Table, hot_ids: pa.Table, count: int
) -> _BlockPage:
    row_ids, partners, ratings = (
        values(rows, name) for name in ("id", "partner", "rating")
    )
    partner_blocks = values(rows, "partner_home")
    partner_is_hot = values(rows, "partner_is_hot")
    is_regular = ~values(rows, "is_hot")
    regular = slice(None) if is_regular.all() else is_regular
    hot_partners, first_indices = np.unique(partners[partner_is_hot], return_index=True)
    ids, routes = _build_routes(
        row_ids,
        np.where(partner_is_hot, count, partner_blocks),
        values(hot_ids, "id"),
        count,
    )
    return _BlockPage(
        _GroupedRatings.of(row_ids[regular], partners[regular], ratings[regular]),
        ids,
        routes,
        _GroupedRatings.of(
            partners[partner_is_hot], row_ids[partner_is_hot], ratings[partner_is_hot]
        ),
        dict(
            zip(
                hot_partners.tolist(),
                partner_blocks[partner_is_hot][first_indices].tolist(),
            )
        ),
    )


def _build_routes(
    source_ids: np.ndarray, target_blocks: np.ndarray, hot_ids: np.ndarray, count: int
) -> tuple[np.ndarray, dict[int, np.ndarray]]:
    """Return the IDs whose vectors are sent and, for each block, the indices of those it needs.

    Hot IDs are routed to every block. A target block of ``count`` is a sentinel for no destination.
    """
    ids_by_block = (
        dict.fromkeys(range(count), _sorted_unique(hot_ids)) if len(hot_ids) else {}
    )
    groups = indices_by_block(target_blocks)
    ids_by_block |= {
        block: _sorted_unique(source_ids[groups[block]], hot_ids)
        for block in groups
        if block < count
    }
    del groups
    ids = _sorted_unique(hot_ids, *ids_by_block.values())
    return ids, {
        block: np.int32(ids.searchsorted(block_ids))
        for block, block_ids in ids_by_block.items()
    }


def _solve_and_send(
    home: _BlockPage, inbox: Inbox, problem: LeastSquares
) -> Iterator[Message]:
    return _send_messages(home, _solve(home, inbox, problem)[0], problem)


def _send_messages(
    home: _BlockPage, vectors: _Vectors, problem: LeastSquares
) -> Iterator[Message]:
    indices = lookup_indices(vectors.ids, home.ids)
    for block, route in home.routes.items():
        yield block, "vectors", vectors.at(indices[route])

    partial_sums = defaultdict(dict)
    for ids, partner_vectors, ratings in home.lent.batches([vectors], problem):
        for hot_id, equations in zip(
            ids.tolist(), normal_equations(partner_vectors, ratings)
        ):
            partial_sums[home.home_of_hot[hot_id]][hot_id] = (
                partner_vectors.shape[-1],
                equations,
            )
    for block, sums_by_id in partial_sums.items():
        yield block, "equations", sums_by_id


def _solve(
    home: _BlockPage, inbox: Inbox, problem: LeastSquares
) -> tuple[_Vectors, np.ndarray]:
    """Return the block's updated vectors and the number of ratings used to fit each."""
    empty_ids = np.empty(0, np.int64)
    solutions = [
        (empty_ids, np.empty((0, len(problem.penalties), problem.size)), empty_ids)
    ]
    solutions += problem.fit_each(home.ratings.batches(inbox.take("vectors"), problem))

    partial_sums = inbox["equations"].values()
    for hot_id in sorted(set().union(*partial_sums)):
        n_used, equations = map(
            sum, zip(*(sums[hot_id] for sums in partial_sums if hot_id in sums))
        )
        solutions.append(([hot_id], problem.solve(equations[None], n_used), [n_used]))
    ids, features, n_used = map(np.concatenate, zip(*solutions))
    return _Vectors(ids, features), n_used
