"""Reference SQL for the queries in ``profiling``."""

from starcast.plans.common_sql import ALL_TRAIN, TRAIN_TEST_SPLIT, STATISTICS

_PROFILE_CTES = f"WITH {ALL_TRAIN}, {STATISTICS}"

RATING_MATRIX_SUMMARY = f"""{_PROFILE_CTES}
SELECT (SELECT count(*) FROM ratings) AS n_rows, count(*) AS n_ratings,
       count(DISTINCT user_id) AS n_users, count(DISTINCT movie_id) AS n_movies,
       min(user_id) AS min_user_id, max(user_id) AS max_user_id,
       min(movie_id) AS min_movie_id, max(movie_id) AS max_movie_id,
       min(rating) AS min_rating, max(rating) AS max_rating,
       avg(rating) AS mean_rating, median(rating::DOUBLE) AS median_rating,
       (SELECT avg(user_mean) FROM users) AS mean_of_user_means,
       (SELECT avg(movie_mean) FROM movies) AS mean_of_movie_means,
       count(*) / nullif(count(DISTINCT user_id) * count(DISTINCT movie_id), 0) AS density,
       count(*) / nullif(max(user_id)::DOUBLE * max(movie_id), 0) AS id_density
FROM train"""

USER_RATING_STATS = f"""{_PROFILE_CTES}
SELECT user_id, n_ratings, user_mean AS mean_rating, user_median AS median_rating, variance,
       deviation
FROM users"""

MOVIE_RATING_STATS = f"""{_PROFILE_CTES}
SELECT movie_id, n_raters AS n_ratings, movie_mean AS mean_rating, movie_median AS median_rating,
       row_number() OVER (ORDER BY n_raters DESC, movie_id) AS popularity_rank
FROM movies"""

PARTICIPATION_SUMMARY = f"""{_PROFILE_CTES},
counts AS (
    SELECT 'user' AS side, n_ratings AS n FROM users UNION ALL SELECT 'movie', n_raters FROM movies
)
SELECT side, count(n) AS n_ids, count(*) FILTER (n < 100) AS n_inactive, avg(n) AS mean,
       stddev_samp(n) AS stddev, min(n) AS minimum, quantile_cont(n, 0.25) AS q1,
       quantile_cont(n, 0.5) AS median, quantile_cont(n, 0.75) AS q3, max(n) AS maximum
FROM (VALUES ('user'), ('movie')) sides(side) LEFT JOIN counts USING (side)
GROUP BY side"""

INACTIVE_USERS = (
    f"{_PROFILE_CTES} SELECT user_id, n_ratings FROM users WHERE n_ratings < 100"
)

SPAMMER_SCREEN = f"""{_PROFILE_CTES},
judged AS (SELECT * REPLACE (round(variance, 9) AS variance) FROM users WHERE n_ratings >= 10)
SELECT user_id, if(variance < 0.1, 'uniform', 'random') AS kind, n_ratings,
       user_mean AS mean_rating, variance
FROM judged WHERE variance < 0.1 OR variance > 2.5"""

SPAMMER_REMOVAL_EFFECT = f"""WITH {TRAIN_TEST_SPLIT}, {STATISTICS},
variants(variant) AS (VALUES ('all'), ('no_spammers'), ('no_inactive')),
kept AS (
    SELECT variant, user_id, movie_id, rating FROM variants, train JOIN users USING (user_id)
    WHERE CASE variant
        WHEN 'no_spammers' THEN n_ratings < 10 OR round(variance, 9) BETWEEN 0.1 AND 2.5
        WHEN 'no_inactive' THEN n_ratings >= 100
        ELSE true END
),
totals AS (
    SELECT variant, count(DISTINCT user_id) AS n_users, count(rating) AS n_train,
           avg(rating) AS mean
    FROM variants LEFT JOIN kept USING (variant) GROUP BY variant
),
means AS (SELECT variant, movie_id, avg(rating) AS movie_mean FROM kept GROUP BY ALL),
errors AS (
    SELECT variant, sqrt(avg(pow(coalesce(movie_mean, mean) - rating, 2))) AS rmse
    FROM (SELECT * FROM totals, test) LEFT JOIN means USING (variant, movie_id) GROUP BY variant
)
SELECT variant, n_users, n_train, (SELECT count(*) FROM test) AS n_test, rmse
FROM totals LEFT JOIN errors USING (variant)"""

RATING_HISTOGRAM = f"""WITH {ALL_TRAIN}
SELECT rating::INT AS rating, count(user_id) AS n,
       count(user_id) / nullif((SELECT count(*) FROM train), 0) AS share
FROM range(1, 6) stars(rating) LEFT JOIN train USING (rating) GROUP BY 1"""

USER_PROFILE_HISTOGRAMS = f"""{_PROFILE_CTES},
measures AS (
    SELECT 'variance' AS measure, variance AS x, 0 AS low, 2.5 AS high FROM users
    UNION ALL SELECT 'count', n_ratings, 0, max(n_ratings) OVER () FROM users
    UNION ALL SELECT 'deviation', deviation, min(deviation) OVER (), max(deviation) OVER ()
    FROM users
),
placed AS (
    SELECT measure, if(high = low, 0, round(49 * (x - low) / (high - low), 9)) AS place
    FROM measures
),
binned AS (
    SELECT measure, least(floor(place), 48)::INT AS bin, place FROM placed WHERE place <= 49
),
frame AS (
    SELECT measure, bin::INT AS bin
    FROM (VALUES ('variance'), ('count'), ('deviation')) names(measure), range(49) bins(bin)
)
SELECT measure, bin, count(place) AS n_users
FROM frame LEFT JOIN binned USING (measure, bin) GROUP BY ALL"""

DENSE_MATRIX_COORDINATES = f"""WITH {ALL_TRAIN}
SELECT *, dense_rank() OVER (ORDER BY user_id) - 1 AS user_index,
       dense_rank() OVER (ORDER BY movie_id) - 1 AS movie_index
FROM train"""

NORMALIZE_RATINGS = f"""{_PROFILE_CTES}
SELECT user_id, movie_id, rating, rating - user_mean AS by_mean,
       (rating - user_mean) / nullif(variance, 0) AS by_variance,
       rating - deviation AS by_deviation
FROM train JOIN users USING (user_id)"""
