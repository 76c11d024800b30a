"""Reference SQL for the queries in ``predictions``."""

from starcast.plans.common_sql import (
    TRAIN_TEST_SPLIT,
    RESCALED_TRAIN_TEST_SPLIT,
    STATISTICS,
    clip_sql,
)

DIRECT_SCORES = f"""{STATISTICS},
level AS (SELECT movie_id, rating - deviation AS x FROM train JOIN users USING (user_id)),
level_movies AS (SELECT movie_id, avg(x) AS x_mean, median(x) AS x_median FROM level GROUP BY ALL),
terms AS (
    SELECT test.*, mean AS global_mean, median AS global_median,
           coalesce(user_mean, mean) AS user_mean, coalesce(user_median, mean) AS user_median,
           coalesce(movie_mean, mean) AS movie_mean, coalesce(movie_median, mean) AS movie_median,
           coalesce(x_mean, (SELECT avg(x) FROM level)) AS level_mean,
           coalesce(x_median, (SELECT avg(x) FROM level)) AS level_median,
           coalesce(deviation, 0) AS d
    FROM overall, test LEFT JOIN users USING (user_id) LEFT JOIN movies USING (movie_id)
    LEFT JOIN level_movies USING (movie_id)
),
direct AS (
    SELECT * EXCLUDE (level_mean, level_median, d),
           level_mean + d AS movie_mean_rescaled, level_median + d AS movie_median_rescaled,
           movie_mean + d AS movie_mean_deviation_user,
           movie_median + d AS movie_median_deviation_user,
           level_mean + 2 * d AS movie_mean_deviation_user_rescaled,
           level_median + 2 * d AS movie_median_deviation_user_rescaled
    FROM terms
)"""

_BIAS_ITERATION_TEMPLATE = """
movie_biases_{now} AS MATERIALIZED (
    SELECT movie_id, sum(gap - user_bias) / (10 + count(*)) AS movie_bias
    FROM centred JOIN user_biases_{before} USING (user_id) GROUP BY movie_id
),
user_biases_{now} AS MATERIALIZED (
    SELECT user_id, sum(gap - movie_bias) / (15 + count(*)) AS user_bias
    FROM centred JOIN movie_biases_{now} USING (movie_id) GROUP BY user_id
)"""

BIAS_ESTIMATES = f"""
centred AS (SELECT user_id, movie_id, rating - avg(rating) OVER () AS gap FROM train),
user_biases_0 AS (SELECT DISTINCT user_id, 0 AS user_bias FROM train),
{",".join(_BIAS_ITERATION_TEMPLATE.format(before=iteration, now=iteration + 1) for iteration in range(10))},
residuals AS (
    SELECT user_id, movie_id, gap - user_bias - movie_bias AS residual
    FROM centred JOIN user_biases_10 USING (user_id) JOIN movie_biases_10 USING (movie_id)
),
estimates AS (
    SELECT test.*, coalesce(u.user_bias, 0) AS user_bias, coalesce(m.movie_bias, 0) AS movie_bias,
           (SELECT avg(rating) FROM train) + coalesce(u.user_bias, 0) + coalesce(m.movie_bias, 0)
               AS estimate
    FROM test
    LEFT JOIN user_biases_10 u USING (user_id)
    LEFT JOIN movie_biases_10 m USING (movie_id)
),
baseline AS (SELECT * EXCLUDE (estimate), {clip_sql("estimate")} AS prediction FROM estimates)"""

SLOPE_ONE = f"""{STATISTICS},
differences AS (
    SELECT a.movie_id AS i, b.movie_id AS j, avg(a.rating - b.rating) AS difference
    FROM train a JOIN train b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY ALL
),
leads AS (
    SELECT test.user_id, test.movie_id, count(*) AS n, avg(difference) AS ahead
    FROM test JOIN train USING (user_id)
    JOIN differences ON i = test.movie_id AND j = train.movie_id GROUP BY ALL
),
slope_one AS (
    SELECT test.*, coalesce(n, 0) AS n_relevant,
           {clip_sql("coalesce(user_mean + coalesce(ahead, 0), mean)")} AS prediction
    FROM overall, test LEFT JOIN users USING (user_id) LEFT JOIN leads USING (user_id, movie_id)
)"""

_KNN_TEMPLATE = f"""
{{name}}_similarities AS (
    SELECT a.{{entity}} AS own, b.{{entity}} AS other,
           round(coalesce(sum(a.residual * b.residual)
                          / nullif(sqrt(sum(pow(a.residual, 2)) * sum(pow(b.residual, 2))), 0), 0)
                 * (count(*) - 1) / (count(*) + 99), 9) AS similarity
    FROM residuals a JOIN residuals b ON a.{{link}} = b.{{link}} AND a.{{entity}} <> b.{{entity}}
    GROUP BY ALL HAVING similarity > 0
),
{{name}}_votes AS (
    SELECT user_id, movie_id, count(*) AS n, sum(similarity * residual) / sum(similarity) AS shift
    FROM (
        SELECT test.user_id, test.movie_id, similarity, residual
        FROM test JOIN {{name}}_similarities ON own = test.{{entity}}
        JOIN residuals ON residuals.{{entity}} = other AND residuals.{{link}} = test.{{link}}
        QUALIFY row_number() OVER (
            PARTITION BY test.user_id, test.movie_id ORDER BY similarity DESC, other) <= {{k}}
    ) GROUP BY ALL
),
{{name}} AS (
    SELECT user_id, movie_id, rating, coalesce(n, 0)::INT AS n_neighbours,
           {clip_sql("estimate + coalesce(shift, 0)")} AS prediction
    FROM estimates LEFT JOIN {{name}}_votes USING (user_id, movie_id)
)"""

KNN_ITEM = _KNN_TEMPLATE.format(
    name="knn_item", entity="movie_id", link="user_id", k=60
)
KNN_USER = _KNN_TEMPLATE.format(
    name="knn_user", entity="user_id", link="movie_id", k=300
)
KNN_USER_350 = _KNN_TEMPLATE.format(
    name="knn_user", entity="user_id", link="movie_id", k=350
)

PREDICT_GLOBAL_AND_USER = f"""WITH {TRAIN_TEST_SPLIT}, {DIRECT_SCORES}
SELECT user_id, movie_id, rating, global_mean, global_median, user_mean, user_median FROM direct"""

PREDICT_MOVIE_AVERAGE = f"""WITH {TRAIN_TEST_SPLIT}, {DIRECT_SCORES}
SELECT user_id, movie_id, rating, movie_mean, movie_median, movie_mean_rescaled,
       movie_median_rescaled
FROM direct"""

PREDICT_MOVIE_PLUS_DEVIATION = f"""WITH {TRAIN_TEST_SPLIT}, {DIRECT_SCORES}
SELECT user_id, movie_id, rating, movie_mean_deviation_user, movie_median_deviation_user,
       movie_mean_deviation_user_rescaled, movie_median_deviation_user_rescaled
FROM direct"""

PREDICT_WHOLE_STARS = f"""WITH {TRAIN_TEST_SPLIT}, {DIRECT_SCORES}
SELECT user_id, movie_id, rating, floor(x)::INT AS stars_down, ceil(x)::INT AS stars_up,
       round_even(x, 0)::INT AS stars_nearest
FROM (SELECT *, round(movie_mean_deviation_user, 9) AS x FROM direct)"""

RECOVER_PREDICTIONS = f"""WITH {TRAIN_TEST_SPLIT}, {STATISTICS},
normalised AS (
    SELECT movie_id, avg(rating - user_mean) AS centred,
           avg((rating - user_mean) / nullif(variance, 0)) AS scaled
    FROM train JOIN users USING (user_id) GROUP BY movie_id
)
SELECT test.*, user_mean + coalesce(centred, 0) AS by_mean,
       user_mean + variance * coalesce(scaled, 0) AS by_variance
FROM test LEFT JOIN users USING (user_id) LEFT JOIN normalised USING (movie_id)"""

PREDICT_BASELINE = f"WITH {TRAIN_TEST_SPLIT}, {BIAS_ESTIMATES} SELECT * FROM baseline"

PREDICT_SLOPE_ONE = f"WITH {TRAIN_TEST_SPLIT}, {SLOPE_ONE} SELECT * FROM slope_one"

PREDICT_KNN_ITEM = (
    f"WITH {TRAIN_TEST_SPLIT}, {BIAS_ESTIMATES}, {KNN_ITEM} SELECT * FROM knn_item"
)

PREDICT_KNN_USER = (
    f"WITH {TRAIN_TEST_SPLIT}, {BIAS_ESTIMATES}, {KNN_USER} SELECT * FROM knn_user"
)

PREDICT_RESCALED_BASELINE_SLOPE_ONE = f"""WITH {RESCALED_TRAIN_TEST_SPLIT}, {BIAS_ESTIMATES}, {SLOPE_ONE}
SELECT user_id, movie_id, rating,
       baseline.prediction + coalesce(deviation, 0) AS baseline_rescaled,
       slope_one.prediction + coalesce(deviation, 0) AS slope_one_rescaled
FROM baseline JOIN slope_one USING (user_id, movie_id, rating)
LEFT JOIN deviations USING (user_id)"""

PREDICT_RESCALED_KNN = f"""WITH {RESCALED_TRAIN_TEST_SPLIT}, {BIAS_ESTIMATES}, {KNN_ITEM}, {KNN_USER}
SELECT user_id, movie_id, rating,
       knn_item.prediction + coalesce(deviation, 0) AS knn_item_rescaled,
       knn_user.prediction + coalesce(deviation, 0) AS knn_user_rescaled
FROM knn_item JOIN knn_user USING (user_id, movie_id, rating)
LEFT JOIN deviations USING (user_id)"""
