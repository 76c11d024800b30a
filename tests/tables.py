"""Builders for small test datasets. All rows, including the corrupt lines, are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from starcast.functions.arrays import arrow_schema
from starcast.sources.tables import SCHEMAS

RATINGS_SCHEMA = "user_id bigint, movie_id bigint, rating int"
PAIRS_SCHEMA = "user_id bigint, movie_id bigint"
NAN, INF = float("nan"), float("inf")

EDGE_CASE_LINES = [
    "",
    " \r",
    "Id,Prediction",
    " Id,Prediction\r",
    "id,prediction",
    "r001_c0002,4.0\r",
    "  r3_c2,5  ",
    "\tr3_c2,1",
    " r3_c2,1",
    "r3_c2,1 ",
    "r3_c2\u0085,1",
    "r3_c2 ,1",
    "r3_c2, 1",
    "r3_c2,4.00",
    "r3_c2,6",
    "r3_c2,",
    "r3_c2,1,1",
    '"r3_c2",1',
    'r3_c2,"1',
    "r3_c2,\\",
    "R3_C2,1",
    "r-3_c2,1",
    "r３_c2,1",
    f"r{'9' * 18}_c2,2",
    f"r{'1' * 19}_c2,2",
    "r3_c2,1\rr3_c4,1",
    "r3_c2,1" * 2000,
]


def to_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    pa_schema = arrow_schema(schema)
    return pa.Table.from_pylist(
        [dict(zip(pa_schema.names, row)) for row in rows], pa_schema
    )


def make_df(
    spark: SparkSession, rows: list[tuple], schema: str = RATINGS_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def write_tables(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write every table as Parquet and return the directory. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_skewed_ratings(
    seed: int, hubs: int, n_users: int = 150, n_movies: int = 40
) -> list[tuple]:
    """Generate sparse, skewed ratings with many ties.

    Most users rate the first ``hubs`` movies, and a few users rate most movies.
    """
    rng = random.Random(seed)
    rows = []
    for user in range(n_users):
        user_density = rng.choice([0, 0, 0.03, 0.08]) if user % 37 else 0.7
        probabilities = [
            0.8 if movie < hubs else user_density for movie in range(n_movies)
        ]
        rated = [movie for movie, p in enumerate(probabilities) if rng.random() < p]
        rows += [
            (user * 7919 % 1009 - 500, movie, rng.randint(1, 5)) for movie in rated
        ]
    return rows


def make_low_rank_ratings(
    n_users: int, n_movies: int, density: float, seed: int = 0
) -> list[tuple]:
    """Generate ratings from user and movie biases plus two latent factors.

    User 0 rates every movie, and every user rates movie 0.
    """
    rng = np.random.default_rng(seed)
    interactions = rng.normal(0, 0.6, (n_users, 2)) @ rng.normal(0, 0.6, (2, n_movies))
    scores = (
        3.3
        + rng.normal(0, 0.5, (n_users, 1))
        + rng.normal(0, 0.5, n_movies)
        + interactions
    )
    ratings = np.clip(np.rint(scores + rng.normal(0, 0.2, scores.shape)), 1, 5)
    is_rated = rng.random(scores.shape) < density
    is_rated[0] = is_rated[:, 0] = True
    return [
        (int(u) << 33, int(m), int(ratings[u, m]))
        for u, m in zip(*np.nonzero(is_rated))
    ]


def make_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate all tables with extreme IDs, nulls, duplicates, invalid values and path-unsafe names."""
    rng = random.Random(5)
    users = [-(2**63), -1, *range(60), 2**53, 2**53 + 1, 2**63 - 1]
    movies = [2, 2**63 - 1, -(2**63), 0, *range(3, 25), 2**62, 2**62 + 1]
    pairs = [
        (user, movie)
        for user_idx, user in enumerate(users)
        for movie_idx, movie in enumerate(movies)
        if rng.random() < (0.85 if movie_idx < 2 else [0.3, 0, 0.1][user_idx % 3])
    ]
    pairs.append((999, 999))

    def random_timestamp() -> datetime | None:
        timestamps = [
            datetime(2024, 1, 31) + timedelta(hours=hours) for hours in (0, 24, 47)
        ]
        return rng.choice([None, *timestamps])

    def random_prediction() -> float | None:
        return rng.choice(
            [None, NAN, INF, -INF, -0.4, 2.5, 3.5, *[rng.uniform(0, 6)] * 60]
        )

    def random_vector() -> list | None:
        valid = [rng.choice([-0.5, 0, 0.5, 1, 1.5]) for _ in range(8)]
        return rng.choice(
            [None, [], valid * 2, [None, *valid[1:]], [NAN] * 8, *[valid] * 20]
        )

    def make_csv_lines(line_pairs: list[tuple]) -> list[tuple]:
        texts = [
            *(f"r{user}_c{movie},{rng.randint(1, 5)}" for user, movie in line_pairs),
            *EDGE_CASE_LINES,
        ]
        rng.shuffle(texts)
        files = ["a.csv", "A.csv", "b c/=%.csv", ""]
        return [(3 * i - 40, rng.choice(files), text) for i, text in enumerate(texts)]

    def shuffle_and_add_ids(rows: list[tuple]) -> list[tuple]:
        return [(i - 7, *row) for i, row in enumerate(rng.sample(rows, len(rows)))]

    rating_values = [None, 0, 6, -1, *[1, 2, 3, 4, 5] * 12]
    events = [
        (*pair, rng.choice(rating_values), random_timestamp())
        for pair in pairs + pairs[::6]
    ]
    events += [(None, 2, 3, random_timestamp()), (1, None, 3, random_timestamp())]
    events += [(70, movie, 4, random_timestamp()) for movie in movies]
    events += [
        (71, movie, 1 + 4 * (i % 2), random_timestamp())
        for i, movie in enumerate(movies)
    ]
    rating_rows = shuffle_and_add_ids(events)

    blend_models = [f"ext_{letter}" for letter in "abcdef"]
    models = [*blend_models, "ext_g", "EXT_A", "ext_a ", "", "a/b=c%[*", "été"]
    fold_keys = [
        (i % 3 - 1, *pair) for i, pair in enumerate([*pairs[::4], (5, 555), pairs[0]])
    ]
    query_pairs = [(rng.randrange(66), rng.randrange(28)) for _ in range(80)]
    entry_ids = [f"r{user}_c{movie}" for user, movie in query_pairs[10:]]
    entry_ids += [
        None,
        "r01_c02",
        "r1_c2",
        "r1_c2 ",
        "r1_c2\r",
        "R1_C2",
        "r1.0_c2.0",
        'r1,"c2',
        "",
    ]
    run_rows = [
        (run, entry_id, random_prediction())
        for run in ("run", "Run", "r/un =")
        for entry_id in entry_ids
    ]
    return {
        "ratings": rating_rows + rating_rows[::9],
        "rating_lines": make_csv_lines(pairs + pairs[::5]),
        "template_lines": make_csv_lines(query_pairs),
        "fold_predictions": shuffle_and_add_ids(
            [
                (model, *key, random_prediction())
                for model in models
                for key in fold_keys + fold_keys[::7]
            ]
            + [("never finite", 0, 1, 2, NAN)]
        ),
        "stored_predictions": shuffle_and_add_ids(
            [(m, *pair, random_prediction()) for m in models for pair in query_pairs]
        ),
        "submissions": shuffle_and_add_ids(
            [*run_rows, ("apart", "r777_c1", 3.0), ("no entries", "r1_c1", NAN)]
        ),
        "user_factors": [(user, random_vector()) for user in [*users, 4242]],
        "movie_factors": [(movie, random_vector()) for movie in movies],
        "blend_weights": [
            *[("equal", model, 1 / 6) for model in blend_models],
            *[
                ("stored", *member)
                for member in zip(blend_models, (0.9, -0.3, 0, 0.2, 0.1, 0.3))
            ],
            ("stale", "ext_a ", 0.5),
            ("stale", "ext_b", 0.0),
            ("stale", "nowhere", 0.5),
            ("no members", "never finite", 1.0),
        ],
    }
