"""Shared CTEs for the reference SQL (DuckDB dialect).

Model CTEs read from ``train`` and ``test``, which the enclosing statement must define first.
"""

RATINGS = """
r AS (
    SELECT * FROM ratings
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating BETWEEN 1 AND 5
    QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rating_id DESC) = 1
)"""

ALL_TRAIN = f"{RATINGS}, train AS (SELECT user_id, movie_id, rating FROM r)"

TRAIN_TEST_SPLIT = f"""{RATINGS},
train AS (SELECT user_id, movie_id, rating FROM r WHERE rating_id % 5 <> 0),
test AS (SELECT user_id, movie_id, rating FROM r WHERE rating_id % 5 = 0)"""

VALIDATION_SPLIT = f"""{RATINGS},
train AS (SELECT user_id, movie_id, rating FROM r WHERE rating_id % 100 <> 0),
test AS (SELECT user_id, movie_id, rating FROM r WHERE rating_id % 100 = 0)"""

RESCALED_TRAIN_TEST_SPLIT = f"""{RATINGS},
deviations AS (
    SELECT user_id, avg(rating) - avg(avg(rating)) OVER () AS deviation
    FROM r WHERE rating_id % 5 <> 0 GROUP BY user_id
),
train AS (
    SELECT user_id, movie_id, rating - deviation AS rating
    FROM r JOIN deviations USING (user_id) WHERE rating_id % 5 <> 0
),
test AS (SELECT user_id, movie_id, rating FROM r WHERE rating_id % 5 = 0)"""

STATISTICS = """
overall AS (SELECT avg(rating) AS mean, median(rating::DOUBLE) AS median FROM train),
users AS (
    SELECT user_id, count(*) AS n_ratings, avg(rating) AS user_mean,
           median(rating::DOUBLE) AS user_median, var_samp(rating) AS variance,
           avg(rating) - avg(avg(rating)) OVER () AS deviation
    FROM train GROUP BY user_id
),
movies AS (
    SELECT movie_id, count(*) AS n_raters, avg(rating) AS movie_mean,
           median(rating::DOUBLE) AS movie_median
    FROM train GROUP BY movie_id
)"""

FOLD_PREDICTIONS = """
p AS (
    SELECT model, fold, user_id, movie_id, arg_max(prediction, row_id) AS prediction
    FROM fold_predictions WHERE isfinite(prediction) GROUP BY ALL
)"""

VALID_VECTORS = """
user_vectors AS (
    SELECT user_id, [x FOR x IN features IF isfinite(x)] AS p FROM user_factors
    WHERE len(features) = 8 AND len(p) = 8
),
movie_vectors AS (
    SELECT movie_id, [x FOR x IN features IF isfinite(x)] AS q FROM movie_factors
    WHERE len(features) = 8 AND len(q) = 8
)"""


def clip_sql(expr: str, low: int = 1, high: int = 5) -> str:
    """Return SQL that clips ``expr`` to ``[low, high]``, preserving nulls."""
    return f"if({expr} < {low}, {low}, if({expr} > {high}, {high}, {expr}))"
