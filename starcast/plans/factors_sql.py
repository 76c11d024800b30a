"""Reference SQL for the ``factors`` queries that use a saved model."""

from starcast.plans.common_sql import RATINGS, VALID_VECTORS, clip_sql

FACTOR_MODEL_LOSS = f"""WITH {RATINGS}, {VALID_VECTORS},
scored AS (
    SELECT movie_id, rating, list_dot_product(p, q) AS score
    FROM r JOIN user_vectors USING (user_id) JOIN movie_vectors USING (movie_id)
),
by_movie AS (SELECT avg(pow({clip_sql("score")} - rating, 2)) AS mse FROM scored GROUP BY movie_id)
SELECT count(*) AS n_scored, (SELECT count(*) FROM r) - count(*) AS n_unscored,
       sqrt(avg(pow(score - rating, 2))) AS rmse,
       (SELECT sqrt(avg(mse)) FROM by_movie) AS macro_rmse
FROM scored"""

RECOMMEND_TOP_MOVIES = f"""WITH {RATINGS}, {VALID_VECTORS},
scored AS (
    SELECT user_id, movie_id, round(list_dot_product(p, q), 9) AS score
    FROM user_vectors, movie_vectors
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id)::INT AS rank,
       movie_id, score
FROM scored ANTI JOIN r USING (user_id, movie_id) QUALIFY rank <= 10"""
