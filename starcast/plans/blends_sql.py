"""Reference SQL for the ``blends`` queries that do not fit a model."""

from starcast.plans.common_sql import FOLD_PREDICTIONS, RATINGS, clip_sql

_BLENDED_CTES = f"""{FOLD_PREDICTIONS},
members AS (
    SELECT *, count(*) OVER (PARTITION BY blend) AS n_members FROM blend_weights
    WHERE weight <> 0 AND model IN (SELECT model FROM p)
),
blended AS (
    SELECT blend, fold, user_id, movie_id, sum(weight * prediction) AS prediction
    FROM members JOIN p USING (model) GROUP BY ALL HAVING count(*) = max(n_members)
)"""

_MEMBER_CTES = f"""{RATINGS}, {FOLD_PREDICTIONS},
members AS (
    SELECT rating,
           {", ".join(f"max(prediction) FILTER (model = 'ext_{x}') AS {x}" for x in "abcdef")}
    FROM p JOIN r USING (user_id, movie_id) GROUP BY fold, user_id, movie_id, rating
)"""

# Grid search over weights for columns a to f of ``members``, in steps of 0.1 and summing to 1.
GRID_SCORES = f"""
tenths AS (SELECT unnest(range(11))::INT AS n),
grid AS (
    SELECT a.n AS tenths_a, b.n AS tenths_b, c.n AS tenths_c, d.n AS tenths_d, e.n AS tenths_e,
           10 - a.n - b.n - c.n - d.n - e.n AS tenths_f
    FROM tenths a, tenths b, tenths c, tenths d, tenths e
    WHERE a.n + b.n + c.n + d.n + e.n <= 10
),
tried AS (
    SELECT grid.*, rating, {" + ".join(f"tenths_{x} / 10 * {x}" for x in "abcdef")} AS blend
    FROM grid, members
),
grid_scores AS (
    SELECT *, row_number() OVER (
        ORDER BY round(rmse, 9), tenths_a, tenths_b, tenths_c, tenths_d, tenths_e) = 1 AS is_best
    FROM (
        SELECT COLUMNS('tenths'), count(*) AS n_cases,
               sqrt(avg(pow({clip_sql("blend")} - rating, 2))) AS rmse
        FROM tried WHERE blend IS NOT NULL GROUP BY ALL
    )
)"""

BLEND_FOLD_PREDICTIONS = f"WITH {_BLENDED_CTES} SELECT * FROM blended"

BLEND_SCORES = f"""WITH {RATINGS}, {_BLENDED_CTES},
cases AS (SELECT blend, fold, prediction, rating FROM blended JOIN r USING (user_id, movie_id)),
folds AS (
    SELECT blend, fold, sqrt(avg(pow(prediction - rating, 2))) AS rmse FROM cases GROUP BY ALL
)
SELECT blend, (SELECT count(*)::INT FROM members m WHERE m.blend = b.blend) AS n_members,
       (SELECT count(*) FROM cases c WHERE c.blend = b.blend) AS n_cases,
       (SELECT avg(rmse) FROM folds f WHERE f.blend = b.blend) AS cv_rmse,
       (SELECT sqrt(avg(pow({clip_sql("prediction")} - rating, 2)))
        FROM cases c WHERE c.blend = b.blend) AS pooled_rmse
FROM (SELECT DISTINCT blend FROM blend_weights) b"""

BLEND_GRID_SEARCH = f"WITH {_MEMBER_CTES}, {GRID_SCORES} SELECT * FROM grid_scores"

BLEND_SWEEP = f"""WITH {_MEMBER_CTES}
SELECT *, row_number() OVER (ORDER BY round(rmse, 9), "percent") = 1 AS is_best FROM (
    SELECT w::INT AS "percent", count(*) AS n_cases,
           sqrt(avg(pow(w / 100 * a + (1 - w / 100) * f - rating, 2))) AS rmse
    FROM range(10, 100, 2) weights(w), members WHERE a + f IS NOT NULL GROUP BY ALL
)"""
