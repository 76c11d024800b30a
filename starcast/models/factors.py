"""Latent factor model that predicts a rating as the dot product of user and movie vectors."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, posexplode

from starcast.columns import MOVIES, PAIR_COLUMNS, USERS, Side
from starcast.functions.arrays import to_list_array, to_matrix, iter_slices
from starcast.functions.stars import clip
from starcast.functions.vectors import dot
from starcast.models.shards import Shards
from starcast.models.training import MovieMeans, Training

_ELEMENTS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class Factors:
    """Factor tables with schemas ``(user_id, features)`` and ``(movie_id, features)``.

    During hyperparameter search, ``features`` concatenates the vectors of several ``trials`` so
    that all trials share each shuffle.
    """

    users: DataFrame
    movies: DataFrame
    size: int
    trials: int = 1

    def by_side(self) -> dict[Side, DataFrame]:
        return {USERS: self.users, MOVIES: self.movies}

    def attach(self, pairs: DataFrame) -> DataFrame:
        """Add ``user_features`` and ``movie_features``, null for an id without a vector."""
        users = self.users.selectExpr("user_id", "features AS user_features")
        movies = self.movies.selectExpr("movie_id", "features AS movie_features")
        # The user join is more likely to shuffle, so run it first while the rows are narrow.
        return pairs.join(users, "user_id", "left").join(movies, "movie_id", "left")

    def score(self, pairs: DataFrame) -> DataFrame:
        """Add ``prediction``: the unclipped dot product, null if a vector is missing."""
        product = dot("user_features", "movie_features", self.size)
        return self.attach(pairs).select(*pairs.columns, product.alias("prediction"))

    def predict(
        self, means: Training | MovieMeans, pairs: DataFrame, clipped: bool
    ) -> DataFrame:
        """Add ``seen`` and ``prediction``, falling back to mean ratings for cold-start pairs."""
        scored = self.score(pairs).withColumn("seen", isnotnull("prediction"))
        estimate = clip("prediction") if clipped else col("prediction")
        return means.or_movie_mean(scored, estimate).select(
            *pairs.columns, "seen", "prediction"
        )

    def trial(self, index: int) -> Factors:
        """Return the factors of a single trial."""
        trial_features = F.slice("features", index * self.size + 1, self.size)
        users, movies = (
            table.withColumn("features", trial_features)
            for table in (self.users, self.movies)
        )
        return replace(self, users=users, movies=movies, trials=1)

    def score_trials(self, shards: Shards) -> DataFrame:
        """Score the sharded rows as in ``score``, returning one row per pair and ``trial``."""
        pairs = shards.rows.drop("shard")
        if self.trials == 1:
            return self.score(pairs).withColumn("trial", lit(0))
        shape = (self.trials, self.size)
        users, movies = (
            shards.address(table.select(side.key, "features"), side.key)
            for side, table in self.by_side().items()
        )
        scored = shards.apply(
            lambda rows, vectors: _score_shard(
                rows.drop_columns("shard"), vectors, shape
            ),
            f"{pairs.schema.toNullable().toDDL()}, seen boolean, products array<double>",
            users.unionByName(movies, allowMissingColumns=True),
        )
        exploded = scored.select("*", posexplode("products").alias("trial", "product"))
        return exploded.selectExpr(
            *pairs.columns, "if(seen, product, NULL) AS prediction", "trial"
        )


def _score_shard(rows: pa.Table, vectors: pa.Table, shape: tuple[int, int]) -> pa.Table:
    features = to_matrix(vectors, "features", *shape)
    user_idx, movie_idx = (
        pc.index_in(rows[key], vectors[key].combine_chunks()).fill_null(-1).to_numpy()
        for key in PAIR_COLUMNS
    )
    seen = (user_idx >= 0) & (movie_idx >= 0)
    seen_idx = np.flatnonzero(seen)
    products = np.zeros((rows.num_rows, shape[0]))
    for batch in iter_slices(len(seen_idx), _ELEMENTS_PER_BATCH // int(np.prod(shape))):
        idx = seen_idx[batch]
        products[idx] = np.einsum(
            "rtk,rtk->rt", features[user_idx[idx]], features[movie_idx[idx]]
        )
    columns = [*rows.columns, pa.array(seen), to_list_array(products)]
    return pa.table(columns, names=[*rows.column_names, "seen", "products"])
