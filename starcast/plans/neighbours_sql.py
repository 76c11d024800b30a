"""Reference SQL for the queries in ``neighbours``, using brute-force all-pairs comparison."""

from starcast.plans.common_sql import (
    ALL_TRAIN,
    TRAIN_TEST_SPLIT,
    STATISTICS,
    VALIDATION_SPLIT,
)

_PAIR_STATS_TEMPLATE = """
cells AS (SELECT {entity} AS entity, {link} AS link, rating FROM train),
matches AS (
    SELECT a.entity, b.entity AS other, link, a.rating::DOUBLE AS x, b.rating::DOUBLE AS y
    FROM cells a JOIN cells b USING (link) WHERE a.entity <> b.entity
),
compared AS (
    SELECT entity, other, count(*) AS n_common, avg(x - y) AS mean_diff,
           {sign}(if(min(x) = max(x) OR min(y) = max(y), 0, corr(x, y))) AS pearson,
           sum(x * y) / sqrt(sum(x * x) * sum(y * y)) AS cosine,
           1 - sum(pow(x - y, 2)) / count(*) / 16 AS msd
    FROM matches GROUP BY ALL
)"""

MOVIE_PAIR_STATS = _PAIR_STATS_TEMPLATE.format(
    entity="movie_id", link="user_id", sign=""
)
USER_PAIR_STATS = _PAIR_STATS_TEMPLATE.format(
    entity="user_id", link="movie_id", sign="abs"
)

# Neighbours with identical distance vectors have the same dominance result, so check one per group.
NON_DOMINATED_USERS = f"""{USER_PAIR_STATS},
spoken_for AS (
    SELECT entity, other, n, min(other) OVER (PARTITION BY entity, distances) AS speaker
    FROM (
        SELECT entity, other, count(*) AS n,
               list_sort(list(link || ':' || abs(x - y)::INT))::VARCHAR AS distances
        FROM matches GROUP BY ALL
    )
),
gaps AS (
    SELECT entity, speaker, n, link, abs(x - y) AS gap
    FROM matches JOIN spoken_for USING (entity, other) WHERE other = speaker
),
dominated AS (
    SELECT entity, weak.speaker
    FROM gaps weak JOIN gaps rival USING (entity, link)
    WHERE rival.gap <= weak.gap AND rival.n >= weak.n
    GROUP BY entity, weak.speaker, rival.speaker, weak.n, rival.n
    HAVING count(*) = weak.n AND (rival.n > weak.n OR bool_or(rival.gap < weak.gap))
),
candidates AS (
    SELECT compared.* FROM compared JOIN spoken_for USING (entity, other)
    ANTI JOIN dominated USING (entity, speaker)
)"""

_TOP_50_NEIGHBOURS_TEMPLATE = """
SELECT measure, entity AS {key},
       row_number() OVER (PARTITION BY measure, entity ORDER BY similarity DESC, other)::INT
           AS rank,
       other AS neighbour_id, similarity
FROM (
    SELECT entity, other, unnest(['pearson', 'cosine', 'msd']) AS measure,
           round(unnest([pearson, cosine, msd]), 9) AS similarity
    FROM {pairs}
) QUALIFY rank <= 50"""

# Plain, weighted and mean-centred predictions for each pair in ``test`` and each value of k.
NEIGHBOUR_PREDICTIONS_TEMPLATE = f"""{STATISTICS},
lengths AS (SELECT unnest({{lengths}})::INT AS k),
lists AS (
    SELECT entity, other, {{similarity}} AS similarity,
           row_number() OVER (PARTITION BY entity ORDER BY {{similarity}} DESC, other) AS rank
    FROM {{pairs}}
),
means AS (SELECT entity, avg(rating) AS own_mean FROM cells GROUP BY entity),
tallies AS (
    SELECT user_id, movie_id, k, count(*) AS n, avg(cells.rating) AS plain_vote,
           sum(similarity * cells.rating) / nullif(sum(similarity), 0) AS weighted_vote,
           sum(similarity * (cells.rating - own_mean)) / nullif(sum(similarity), 0) AS shift
    FROM test JOIN lists ON lists.entity = test.{{entity}}
    JOIN cells ON cells.entity = other AND cells.link = test.{{link}}
    JOIN means ON means.entity = other JOIN lengths ON rank <= k
    GROUP BY ALL
),
votes AS (
    SELECT asked.*, coalesce(n, 0)::INT AS n_used,
           coalesce(plain_vote, movie_mean, mean) AS plain,
           coalesce(weighted_vote, movie_mean, mean) AS weighted,
           coalesce(own_mean + shift, movie_mean, mean) AS centred
    FROM overall, (SELECT * FROM test, lengths) asked
    LEFT JOIN tallies USING (user_id, movie_id, k) LEFT JOIN movies USING (movie_id)
    LEFT JOIN means ON means.entity = asked.{{entity}}
)"""

_ERRORS_BY_K = """
errors AS (
    SELECT k, unnest(['plain', 'weighted', 'centred']) AS method,
           unnest([plain, weighted, centred]) - rating AS miss, rating
    FROM lengths LEFT JOIN votes USING (k)
),
scores AS (
    SELECT method, k, count(rating) AS n, sqrt(avg(miss * miss)) AS rmse FROM errors GROUP BY ALL
)
SELECT *, rmse IS NOT NULL
          AND row_number() OVER (PARTITION BY method ORDER BY round(rmse, 9), k) = 1 AS is_best
FROM scores"""

_K_GRID = "range(50, 501, 50) || range(600, 1001, 100)"
USER_BASED_KEYS = {"entity": "user_id", "link": "movie_id"}
ITEM_BASED_KEYS = {"entity": "movie_id", "link": "user_id"}

SLOPE_ONE_DIFFERENCES = f"""WITH {ALL_TRAIN}, {MOVIE_PAIR_STATS}
SELECT entity AS movie_a, other AS movie_b, n_common AS n_users, mean_diff
FROM compared WHERE entity < other"""

MOVIE_SIMILARITIES = f"""WITH {ALL_TRAIN}, {MOVIE_PAIR_STATS}
SELECT entity AS movie_a, other AS movie_b, n_common, round(pearson, 9) AS pearson,
       round(cosine, 9) AS cosine, round(msd, 9) AS msd
FROM compared WHERE entity < other"""

MOVIE_NEIGHBOURS = f"""WITH {ALL_TRAIN}, {MOVIE_PAIR_STATS}
{_TOP_50_NEIGHBOURS_TEMPLATE.format(key="movie_id", pairs="compared")}"""

USER_NEIGHBOURS = f"""WITH {ALL_TRAIN}, {USER_PAIR_STATS}
{_TOP_50_NEIGHBOURS_TEMPLATE.format(key="user_id", pairs="compared")}"""

APPROX_USER_NEIGHBOURS = f"""WITH {ALL_TRAIN}, {USER_PAIR_STATS}
SELECT entity AS user_id, other AS neighbour_id,
       row_number() OVER (PARTITION BY entity ORDER BY round(pearson, 9) DESC, other)::INT AS rank,
       n_common, round(pearson, 9) AS similarity
FROM compared WHERE n_common >= 10 QUALIFY rank <= 50"""

PARETO_NEIGHBOURS = f"""WITH {ALL_TRAIN}, {NON_DOMINATED_USERS}
{_TOP_50_NEIGHBOURS_TEMPLATE.format(key="user_id", pairs="candidates")}"""

PARETO_CANDIDATE_COUNTS = f"""WITH {ALL_TRAIN}, {NON_DOMINATED_USERS},
rated AS (SELECT entity, count(*) AS n_rated FROM cells GROUP BY entity),
considered AS (SELECT entity, count(*) AS n FROM compared GROUP BY entity)
SELECT entity AS user_id, n_rated, count(other) AS n_candidates,
       coalesce(n, 0) - count(other) AS n_dominated, min(other) AS first_candidate,
       count(other) / n_rated AS ratio
FROM rated LEFT JOIN considered USING (entity) LEFT JOIN candidates USING (entity)
GROUP BY entity, n_rated, n"""

PREDICT_FROM_USER_NEIGHBOURS = f"""WITH {TRAIN_TEST_SPLIT}, {USER_PAIR_STATS},
{NEIGHBOUR_PREDICTIONS_TEMPLATE.format(pairs="compared", similarity="msd", lengths="[1000]", **USER_BASED_KEYS)}
SELECT * EXCLUDE (k) FROM votes"""

TUNE_ITEM_KNN_K = f"""WITH {VALIDATION_SPLIT}, {MOVIE_PAIR_STATS},
{NEIGHBOUR_PREDICTIONS_TEMPLATE.format(pairs="compared", similarity="round(msd, 9)", lengths=_K_GRID, **ITEM_BASED_KEYS)},
{_ERRORS_BY_K}"""

_PARETO_K_GRID = f"{_K_GRID} || [2000]"

TUNE_PARETO_KNN_K = f"""WITH {VALIDATION_SPLIT}, {NON_DOMINATED_USERS},
{NEIGHBOUR_PREDICTIONS_TEMPLATE.format(pairs="candidates", similarity="round(msd, 9)", lengths=_PARETO_K_GRID, **USER_BASED_KEYS)},
{_ERRORS_BY_K}"""
