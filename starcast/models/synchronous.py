"""Full-batch training of a factorisation machine with features beyond user and movie.

With such features a rating updates the parameters of many movies, so no block grid can make tasks
independent. Instead, every pass computes the exact gradient over all ratings in two stages. Each
user shard pre-aggregates its gradients by id, so a popular id costs one row per shard. The id's
*owner* block adds up the partial sums, takes one Adam step (Kingma and Ba, 2015) and sends back the
new parameters. The number of shards therefore affects only the summation order.

A user with too many ratings for one shard is split across several. The mean of their history and
its gradient are also sums, which those shards exchange in two extra stages.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from starcast.columns import PAIR_COLUMNS
from starcast.functions.arrays import (
    GroupIndex,
    to_list_array,
    lookup_indices,
    spans,
    values,
)
from starcast.models.layout import Inbox, BlockLayout, Message, Step, indices_by_block
from starcast.models.shards import shard_count
from starcast.operators.keyed import lookup
from starcast.scratch import discard, materialize

# A block's two page indices, and the partial sums that a split user's shards exchange, in order.
_SHARD, _OWNER = 0, 1
_USER_SUMS = ("histories", "pulls")
_MIN_SHARDS = 2
# Shards use double precision and hold a few working arrays per field.
_ELEMENTS_PER_PARAMETER = 3
# Adam's decay rates (beta1, beta2) for the moving averages of the gradient and of its square.
_MOMENTUM, _SCALE_MEMORY = 0.6, 0.95
# Adam's epsilon: keeps a gradient that is only rounding error from being scaled up to a full step.
_MIN_SCALE = 1e-3


@dataclass(frozen=True)
class Field:
    """A feature field. ``key`` is the id column and ``weight`` an optional column that scales it.

    A ``pooled`` field is the mean over all the ids in that column among the user's ratings.
    ``penalty`` is the L2 coefficient applied once per id, regardless of its number of ratings.
    """

    key: str
    weight: str | None = None
    pooled: bool = False
    penalty: float = 0.0


@dataclass(frozen=True)
class DescentSettings:
    """``steps`` holds each pass's learning rate; ``penalty`` is an id's L2 coefficient per rating.

    ``start`` returns the initial vectors and biases, given a field's index and its ids.
    """

    size: int
    steps: Sequence[float]
    start: Callable[[int, np.ndarray], np.ndarray]
    intercept: float
    penalty: float = 0.0


def fit_full_batch(
    ratings: DataFrame,
    n_ratings: int,
    fields: Sequence[Field],
    descent: DescentSettings,
    shards: int | None = None,
) -> dict[Field, DataFrame]:
    """Fit a ``(key, features)`` table per field from materialized ratings with the field columns."""
    if sum(field.pooled for field in fields) > 1:
        raise ValueError("a machine has at most one pooled field")
    width = _ELEMENTS_PER_PARAMETER * len(fields) * (descent.size + 1)
    count = shards or max(
        _MIN_SHARDS, shard_count(ratings.sparkSession, n_ratings, width)
    )
    sharded_df, has_split_users = shard_ratings(ratings, n_ratings, count)

    def pack_page(block: int, page: int, rows: pa.Table) -> _Shard | int:
        return _Shard.of(block, count, rows, fields) if page == _SHARD else block

    # An id's parameters are sent at most once per rating; most transfers serve several ratings.
    n_sent = n_ratings * len(fields) // 2
    layout = BlockLayout(
        count, 2, pack_page, sharded_df.withColumn("page", lit(_SHARD)), n_sent=n_sent
    )
    steps = [Step(_OWNER, partial(_init_parameters, fields=fields, descent=descent))]
    for pass_index in range(len(descent.steps)):
        if has_split_users and any(field.pooled for field in fields):
            steps += [
                Step(_SHARD, partial(_send_user_sums, descent=descent, topic=t))
                for t in _USER_SUMS
            ]
        steps.append(Step(_SHARD, partial(_send_gradients, descent=descent)))
        steps.append(
            Step(_OWNER, partial(_update_parameters, descent=descent, done=pass_index))
        )
    messages = layout.relay(
        layout.post(_SHARD, _request_parameters), steps, 8 * (descent.size + 2)
    )
    fitted = layout.unpack(
        messages,
        _OWNER,
        _export_parameters,
        "field int, id long, features array<double>",
    )
    discard(messages, layout.table)
    return {
        field: fitted.where(f"field = {field_index}").selectExpr(
            f"id AS {field.key}", "features"
        )
        for field_index, field in enumerate(fields)
    }


def shard_ratings(
    ratings: DataFrame, n_ratings: int, count: int
) -> tuple[DataFrame, bool]:
    """Return the ratings with their shard as ``block``, and whether any user is split.

    A user is split across consecutive shards, with one part per half an average shard of ratings.
    """
    ratings_per_part = max(1, math.ceil(n_ratings / count / 2))
    split_users = (
        ratings.groupBy("user_id")
        .count()
        .selectExpr(
            "user_id", f"least({count}, ceil(count / {ratings_per_part})) AS n_parts"
        )
    )
    split_users = materialize(split_users.where("n_parts > 1"), "split-users")
    sharded_df = lookup(ratings, split_users, "user_id", n_keys=2 * count).fillna(
        1, "n_parts"
    )
    sharded_df = sharded_df.selectExpr(
        "*",
        f"pmod(xxhash64(user_id), {count}) AS first_shard",
        f"(first_shard + pmod(xxhash64(movie_id), n_parts)) % {count} AS block",
    )
    return sharded_df, not split_users.isEmpty()


class _ShardField(NamedTuple):
    """One field of a shard: its distinct ids by owner, and each rating's id and weight."""

    ids: np.ndarray
    routes: dict[int, np.ndarray]
    of_rating: np.ndarray
    ratings_of: GroupIndex
    weights: np.ndarray
    pooled: bool

    def to_owners(self, field_index: int, per_rating: np.ndarray) -> Iterator[Message]:
        sums = np.add.reduceat(
            per_rating[self.ratings_of.order], self.ratings_of.starts
        )
        for owner, indices in self.routes.items():
            yield owner, ("sums", field_index), (self.ids[indices], sums[indices])


class _Shard(NamedTuple):
    """Ratings sorted by user. ``peers`` maps other shards to the split users shared with them."""

    number: int
    stars: np.ndarray
    user_ids: np.ndarray
    user_starts: np.ndarray
    user_of: np.ndarray
    peers: dict[int, np.ndarray]
    fields: list[_ShardField]

    @classmethod
    def of(
        cls, shard_index: int, count: int, rows: pa.Table, fields: Sequence[Field]
    ) -> _Shard:
        rows = rows.sort_by([(name, "ascending") for name in PAIR_COLUMNS])
        user_ids, starts, user_indices = np.unique(values(rows, "user_id"), True, True)
        users, shards = spans(
            values(rows, "first_shard")[starts], values(rows, "n_parts")[starts]
        )
        peers = {
            peer: users[idx]
            for peer, idx in indices_by_block(shards % count).items()
            if peer != shard_index
        }

        shard_fields = []
        for field in fields:
            ids, id_indices = np.unique(
                np.int64(values(rows, field.key)), return_inverse=True
            )
            routes = indices_by_block(np.int64(pd.util.hash_array(ids) % count))
            weights = (
                values(rows, field.weight) if field.weight else np.ones(rows.num_rows)
            )
            grouping = id_indices, GroupIndex(id_indices, len(ids))
            shard_fields.append(
                _ShardField(ids, routes, *grouping, weights[:, None], field.pooled)
            )
        return cls(
            shard_index,
            values(rows, "rating"),
            user_ids,
            starts,
            user_indices,
            peers,
            shard_fields,
        )


class _GradientPass:
    """The gradient of half the squared error on a shard. The last parameter column is the bias."""

    def __init__(self, shard: _Shard, inbox: Inbox, descent: DescentSettings):
        self.shard, self.descent = shard, descent
        received = inbox.by_topic()
        self.inbox = defaultdict(
            dict, {**received.pop("kept", {}).get(shard.number, {}), **received}
        )

    @cached_property
    def selected(self) -> list[np.ndarray]:
        """Per field, the weighted parameters of each rating's id."""
        selected = []
        for field_index, field in enumerate(self.shard.fields):
            rows = np.empty((len(field.ids), self.descent.size + 1))
            for owner, parameters in self.inbox["parameters", field_index].items():
                rows[field.routes[owner]] = parameters
            selected.append(rows[field.of_rating] * field.weights)
        return selected

    @cached_property
    def histories(self) -> np.ndarray:
        """Per user, this shard's sums of pooled parameters and squared norms, and rating count."""
        (rows,) = (
            rows
            for rows, field in zip(self.selected, self.shard.fields)
            if field.pooled
        )
        return self._by_user(
            np.column_stack([rows, _squared_norms(rows), np.ones(len(rows))])
        )

    @cached_property
    def pulls(self) -> np.ndarray:
        """Per user, this shard's sum of ``slopes``."""
        return self._by_user(self.slopes)

    @cached_property
    def slopes(self) -> np.ndarray:
        """Per rating, the error times the sum of all its vectors, followed by the error itself."""
        totals = squares = 0
        for rows, field in zip(self.selected, self.shard.fields):
            if field.pooled:
                sums, pooled_squares, n_ratings = np.split(
                    self._whole("histories"), [-2, -1], axis=1
                )
                totals = totals + sums / n_ratings
                squares = squares + pooled_squares / n_ratings**2
            else:
                totals = totals + rows
                squares = squares + _squared_norms(rows)
        predictions = (
            self.descent.intercept
            + totals[:, -1:]
            + (_squared_norms(totals) - squares) / 2
        )
        totals[:, -1] = 1
        return totals * (predictions - self.shard.stars[:, None])

    def gradients(self) -> Iterator[Message]:
        """Yield gradient sums per id for the owners, excluding each vector's self-interaction."""
        for field_index, (rows, field) in enumerate(
            zip(self.selected, self.shard.fields)
        ):
            gradients, pool_weight = self.slopes, 1
            if field.pooled:
                gradients = self._whole("pulls")
                pool_weight = 1 / self._whole("histories")[:, -1:]
            self_term = rows * pool_weight * gradients[:, -1:]
            self_term[:, -1] = 0
            yield from field.to_owners(
                field_index, (gradients - self_term) * pool_weight * field.weights
            )

    def _by_user(self, rows: np.ndarray) -> np.ndarray:
        return np.add.reduceat(rows, self.shard.user_starts)

    def _whole(self, topic: str) -> np.ndarray:
        """Return, for each rating, its user's sums across all shards."""
        sums = getattr(self, topic).copy()
        for ids, peer_sums in self.inbox[topic].values():
            indices = lookup_indices(self.shard.user_ids, ids)
            sums[indices[indices >= 0]] += peer_sums[indices >= 0]
        return sums[self.shard.user_of]


class _ParameterState(NamedTuple):
    """The ids of a field that a block owns, with their parameters, penalties and Adam moments."""

    ids: np.ndarray
    rows: np.ndarray
    penalties: np.ndarray
    momentum: np.ndarray | float = 0.0
    scale: np.ndarray | float = 0.0

    def moved(
        self, gradients: np.ndarray, learning_rate: float, n_steps: int
    ) -> _ParameterState:
        """Take one Adam step. A vector's entries share one second moment; the bias has its own."""
        gradients = gradients + self.penalties * self.rows
        n_factors = gradients.shape[1] - 1
        squares = np.hstack(
            [_squared_norms(gradients) / n_factors, gradients[:, -1:] ** 2]
        )
        momentum = _MOMENTUM * self.momentum + (1 - _MOMENTUM) * gradients
        scale = _SCALE_MEMORY * self.scale + (1 - _SCALE_MEMORY) * squares
        denominators = np.sqrt(scale / (1 - _SCALE_MEMORY**n_steps)) + _MIN_SCALE
        updates = (
            momentum
            / (1 - _MOMENTUM**n_steps)
            / np.repeat(denominators, [n_factors, 1], axis=1)
        )
        return self._replace(
            rows=self.rows - learning_rate * updates, momentum=momentum, scale=scale
        )


def _squared_norms(rows: np.ndarray) -> np.ndarray:
    return np.vecdot(rows[:, :-1], rows[:, :-1])[:, None]


def _request_parameters(shard: _Shard) -> Iterator[Message]:
    for field_index, field in enumerate(shard.fields):
        yield from field.to_owners(field_index, np.where(field.weights != 0, 1.0, 0.0))


def _send_user_sums(
    shard: _Shard, inbox: Inbox, descent: DescentSettings, topic: str
) -> Iterator[Message]:
    gradient_pass = _GradientPass(shard, inbox, descent)
    yield shard.number, "kept", dict(gradient_pass.inbox)
    for peer, users in shard.peers.items():
        yield peer, topic, (shard.user_ids[users], getattr(gradient_pass, topic)[users])


def _send_gradients(
    shard: _Shard, inbox: Inbox, descent: DescentSettings
) -> Iterator[Message]:
    gradient_pass = _GradientPass(shard, inbox, descent)
    yield shard.number, "owned", gradient_pass.inbox["owned"][shard.number]
    yield from gradient_pass.gradients()


def _init_parameters(
    block: int, inbox: Inbox, fields: Sequence[Field], descent: DescentSettings
) -> Iterator[Message]:
    states = []
    for field_index, field in enumerate(fields):
        requested_ids = [ids for ids, _ in inbox["sums", field_index].values()]
        ids = np.unique(np.concatenate([np.empty(0, np.int64), *requested_ids]))
        penalties = field.penalty + descent.penalty * _sum_messages(
            inbox, field_index, ids, 1
        )
        states.append(_ParameterState(ids, descent.start(field_index, ids), penalties))
    return _send_parameters(block, inbox, states)


def _update_parameters(
    block: int, inbox: Inbox, descent: DescentSettings, done: int
) -> Iterator[Message]:
    states = []
    for field_index, state in enumerate(inbox["owned"][block]):
        gradients = _sum_messages(inbox, field_index, state.ids, descent.size + 1)
        states.append(state.moved(gradients, descent.steps[done], done + 1))
    return _send_parameters(block, inbox, states)


def _sum_messages(
    inbox: Inbox, field_index: int, ids: np.ndarray, width: int
) -> np.ndarray:
    totals = np.zeros((len(ids), width))
    for sent_ids, sums in inbox["sums", field_index].values():
        totals[ids.searchsorted(sent_ids)] += sums
    return totals


def _send_parameters(
    block: int, inbox: Inbox, states: list[_ParameterState]
) -> Iterator[Message]:
    yield block, "owned", states
    for field_index, state in enumerate(states):
        for shard, (ids, _) in inbox["sums", field_index].items():
            yield shard, ("parameters", field_index), state.rows[
                state.ids.searchsorted(ids)
            ]


def _export_parameters(block: int, inbox: Inbox) -> pa.Table:
    states = inbox["owned"][block]
    return pa.table(
        {
            "field": np.repeat(
                np.arange(len(states), dtype=np.int32), [len(s.ids) for s in states]
            ),
            "id": np.concatenate([state.ids for state in states]),
            "features": to_list_array(np.concatenate([state.rows for state in states])),
        }
    )
