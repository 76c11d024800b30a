"""Top-k recommendations of unrated movies for each user from a factor model.

Results are ``(user_id, rank, movie_id, score)``. Ranks start at 1 and are ordered by descending
score, rounded to nine decimals; ties are broken by ascending movie id.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, lit, pmod, xxhash64

from starcast.columns import PAIR_COLUMNS
from starcast.functions.arrays import (
    DECIMAL_SCALE,
    GroupIndex,
    to_matrix,
    run_starts,
    round_to_precision,
    iter_slices,
    values,
)
from starcast.models.factors import Factors
from starcast.operators.ranking import top_k
from starcast.parallel import run_concurrently
from starcast.scratch import materialize
from starcast.tasks import apply_per_task, task_count

log = logging.getLogger(__name__)

_SCHEMA = "user_id bigint, rank int, movie_id bigint, score double"
_SCORE_BATCH_SIZE = 1 << 18
_MIN_TILE_SIZE = 2_000_000
# Movies are assigned round-robin to lanes, whose maximum scores give a cheap pruning threshold.
# One step covers one movie per lane.
_LANES = 128
_INITIAL_DEPTH = 8
_PROBE_SPACE = 1 << 40


@dataclass(frozen=True)
class ScoreLimits:
    """Maximum number of users, movies and scores per task."""

    users: int = 200_000
    movies: int = 200_000
    scores: int = 4_000_000_000


def recommend_top_k(
    factors: Factors, rated: DataFrame, k: int, limits: ScoreLimits = ScoreLimits()
) -> DataFrame:
    """Return the exact top k movies per user, excluding the user-movie pairs in ``rated``.

    The score matrix is partitioned into tiles. Each task searches its tile in memory and emits k
    rows per user, so the user-movie cross join is never materialized.
    """
    spark, size = rated.sparkSession, factors.size
    n_users, n_movies = run_concurrently(
        spark, factors.users.count, factors.movies.count
    )
    n_cols = max(1, math.ceil(n_movies / limits.movies))
    min_rows = task_count(
        spark, n_users * n_movies / n_cols, _MIN_TILE_SIZE, limits.scores
    )
    n_rows = max(min_rows, math.ceil(n_users / limits.users))

    def assign_tiles(df: DataFrame) -> DataFrame:
        """Replicate users across a tile row and movies across a column; map pairs to one tile."""
        for key, count in zip(PAIR_COLUMNS, (n_rows, n_cols)):
            hashed = f"pmod(xxhash64({key}), {count})"
            exploded = f"explode(sequence(0, {count - 1}))"
            df = df.withColumn(
                f"{key}_part", expr(hashed if key in df.columns else exploded)
            )
        tile = expr(f"int(user_id_part * {n_cols} + movie_id_part)")
        return df.withColumn("tile", tile).drop("user_id_part", "movie_id_part")

    excluded = rated.select(PAIR_COLUMNS).distinct()
    for df, key in zip((factors.users, factors.movies), PAIR_COLUMNS):
        excluded = excluded.join(df.select(key), key, "left_semi")
    users = assign_tiles(factors.users.select("user_id", "features"))
    users_and_rated = users.unionByName(
        assign_tiles(excluded), allowMissingColumns=True
    )
    recs = apply_per_task(
        [users_and_rated, assign_tiles(factors.movies.select("movie_id", "features"))],
        "tile",
        n_rows * n_cols,
        lambda user_rows, movie_rows: _top_k_in_tile(user_rows, movie_rows, size, k),
        _SCHEMA,
    )
    return (
        recs
        if n_cols == 1
        else top_k(recs, ["user_id"], [desc("score"), "movie_id"], k)
    )


def recommend_top_k_approx(
    factors: Factors,
    rated: DataFrame,
    k: int,
    probes: int = 2000,
    miss_rate: float = 0.02,
) -> DataFrame:
    """Approximate ``recommend_top_k`` by scoring a shortlist instead of the full catalogue.

    Few movies appear in any user's top k, so the shortlist is built from exact recommendations for
    a sample of about ``probes`` users. The sample grows until the leave-one-out miss rate is at
    most ``miss_rate``. Users with fewer than k unrated shortlist movies fall back to exact scoring.
    """
    n_users = factors.users.count()
    while True:
        fraction = min(1.0, probes / max(n_users, 1))
        user_hash = pmod(xxhash64(lit("probe"), "user_id"), lit(_PROBE_SPACE))
        sample = replace(
            factors, users=factors.users.where(user_hash < fraction * _PROBE_SPACE)
        )
        counts = recommend_top_k(sample, rated, 2 * k).groupBy("movie_id")
        counts = counts.agg(
            expr("count(*) AS named"), expr(f"count_if(rank <= {k}) AS best")
        )
        counts = materialize(counts, "shortlist")
        (loo_miss_rate,) = counts.selectExpr(
            "sum(if(named = 1, best, 0)) / sum(best)"
        ).first()
        if fraction == 1 or (loo_miss_rate is not None and loo_miss_rate <= miss_rate):
            break
        probes *= 4
    log.info(
        "shortlist from %.2f%% of the users, expected miss rate %s",
        100 * fraction,
        loo_miss_rate,
    )

    shortlist = replace(
        factors, movies=factors.movies.join(counts, "movie_id", "left_semi")
    )
    recs = materialize(recommend_top_k(shortlist, rated, k), "shortlisted")
    covered_users = recs.where(f"rank = {k}").select("user_id")
    fallback_users = materialize(
        factors.users.join(covered_users, "user_id", "left_anti"), "short-of-movies"
    )
    if fallback_users.isEmpty():
        return recs
    exact_recs = recommend_top_k(replace(factors, users=fallback_users), rated, k)
    return recs.join(fallback_users, "user_id", "left_anti").unionByName(exact_recs)


def _top_k_in_tile(
    users_and_rated: pa.Table, movies: pa.Table, size: int, k: int
) -> pa.Table:
    """Return one tile's top k per user. ``users_and_rated`` holds user vectors and rated pairs."""
    is_user = pc.field("movie_id").is_null()
    users = users_and_rated.filter(is_user)
    rated = users_and_rated.filter(~is_user)
    batches = [
        _truncate_to_top_k(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0), k)
    ]
    if users.num_rows and movies.num_rows:
        batches.extend(_ScoreTile(users, movies, rated, size, k).lists())
    return pa.concat_tables(batches).combine_chunks()


def _truncate_to_top_k(
    user: np.ndarray, movie: np.ndarray, score: np.ndarray, k: int
) -> pa.Table:
    """Keep each user's top k candidates in a batch, so that ties never accumulate in a tile."""
    order = np.lexsort((movie, -score, user))
    rank = np.arange(len(order)) - run_starts(user[order]) + 1
    ranked = [user[order], rank.astype(np.int32), movie[order], score[order]]
    return pa.table(ranked, names=["user_id", "rank", "movie_id", "score"]).filter(
        rank <= k
    )


class _ScoreTile:
    """A tile of the score matrix, with movies sorted by descending distance from their centroid.

    By the Cauchy-Schwarz inequality, a movie's score exceeds the centroid's by at most its whitened
    distance (``oddity``) times the norm of the user's centred scores (``swing``). Scoring stops for
    each user once this upper bound rules out the remaining movies.
    """

    def __init__(
        self, users: pa.Table, movies: pa.Table, rated: pa.Table, size: int, k: int
    ):
        self.k, self.lanes = k, max(_LANES, k)
        self.tastes, vectors = (
            to_matrix(table, "features", size) for table in (users, movies)
        )
        centroid = vectors.mean(axis=0)
        whitened, singular_values, axes = np.linalg.svd(
            vectors - centroid, full_matrices=False
        )
        distances = np.linalg.norm(whitened, axis=1)
        order = np.argsort(-distances)
        self.oddity = distances[order]
        self.catalogue = np.pad(vectors[order].T, [(0, 0), (0, self.lanes)])
        self.average = self.tastes @ centroid
        self.swing = np.linalg.norm(self.tastes @ axes.T * singular_values, axis=1)
        # Scores that differ by less than this may be equal after rounding.
        self.margin = (
            2 + np.abs(self.tastes) @ np.abs(vectors).max(axis=0)
        ) / DECIMAL_SCALE

        self.user_ids = values(users, "user_id")
        self.movie_ids = values(movies, "movie_id")[order]
        user_idx = pd.Index(self.user_ids).get_indexer(values(rated, "user_id"))
        self.ratings_of = GroupIndex(user_idx, users.num_rows)
        self.rated_movie = pd.Index(self.movie_ids).get_indexer(
            values(rated, "movie_id")
        )

    def lists(self) -> Iterator[pa.Table]:
        """Yield the top k movies per user, one batch of users at a time."""
        depths = self._depths()
        for depth in np.unique(depths):
            for users, scores in self._scores(np.flatnonzero(depths == depth), depth):
                lane_maxima = scores.max(axis=1)
                threshold = self._bar(users, lane_maxima)[:, None]
                user, lane = np.nonzero(lane_maxima > threshold)
                hit, step = np.nonzero(scores[user, :, lane] > threshold[user])
                user, lane = user[hit], lane[hit]
                movie = self.movie_ids[step * self.lanes + lane]
                score = round_to_precision(scores[user, step, lane])
                yield _truncate_to_top_k(
                    self.user_ids[users[user]], movie, score, self.k
                )

    def _depths(self) -> np.ndarray:
        """Return the number of steps to score per user, using thresholds from the first movies."""
        depth = min(_INITIAL_DEPTH, math.ceil(len(self.oddity) / self.lanes))
        initial_batches = self._scores(np.arange(len(self.tastes)), depth)
        thresholds = [
            self._bar(users, scores.max(axis=1)) for users, scores in initial_batches
        ]
        min_distance = (np.concatenate(thresholds) - self.average) / np.maximum(
            self.swing, self.margin
        )
        n_movies = np.searchsorted(-self.oddity, -min_distance, side="right")
        return -(-n_movies // self.lanes)

    def _scores(
        self, users: np.ndarray, depth: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of users with their scores ``[user, step, lane]`` for ``depth`` steps."""
        length = depth * self.lanes
        for batch in iter_slices(len(users), _SCORE_BATCH_SIZE // length):
            scores = self.tastes[users[batch]] @ self.catalogue[:, :length]
            scores[:, len(self.movie_ids) :] = -np.inf
            user_idx, rating_idx = self.ratings_of.members(users[batch])
            movie_idx = self.rated_movie[rating_idx]
            scores[user_idx[movie_idx < length], movie_idx[movie_idx < length]] = (
                -np.inf
            )
            yield users[batch], scores.reshape(len(scores), depth, self.lanes)

    def _bar(self, users: np.ndarray, lane_maxima: np.ndarray) -> np.ndarray:
        """Return each user's pruning threshold: the k-th largest lane maximum minus the margin.

        At least k lanes reach that maximum, so no score at or below the threshold is in the top k.
        """
        return (
            np.partition(lane_maxima, -self.k, axis=1)[:, -self.k] - self.margin[users]
        )
