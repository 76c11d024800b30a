"""Reference SQL for the queries in ``validation``."""

from starcast.plans.common_sql import FOLD_PREDICTIONS, RATINGS, clip_sql
from starcast.plans.predictions_sql import BIAS_ESTIMATES, DIRECT_SCORES, KNN_USER_350

_FOLD_TEMPLATE = """
SELECT {fold} AS fold, * FROM (
    WITH dealt AS (SELECT *, (rating_id % {folds} + {folds}) % {folds} = {fold} AS held FROM r),
    train AS (SELECT user_id, movie_id, rating FROM dealt WHERE NOT held),
    test AS (SELECT user_id, movie_id, rating FROM dealt WHERE held),
    {predictions}
)"""


def _build_cross_validation_sql(predictions_sql: str, folds: int) -> str:
    """Build a query that computes each model's per-fold and mean RMSE.

    ``predictions_sql`` must continue a WITH clause and select model, rating and prediction.
    """
    fold_queries = (
        _FOLD_TEMPLATE.format(fold=k, folds=folds, predictions=predictions_sql)
        for k in range(folds)
    )
    return f"""WITH {RATINGS}, predicted AS ({" UNION ALL ".join(fold_queries)})
SELECT *, avg(rmse) OVER (PARTITION BY model) AS cv_rmse FROM (
    SELECT model, fold, count(*) AS n, sqrt(avg(pow(prediction - rating, 2))) AS rmse
    FROM predicted GROUP BY ALL
)"""


CROSS_VALIDATE_DIRECT_SCORERS = _build_cross_validation_sql(
    f"""{DIRECT_SCORES}
    SELECT model, rating, prediction FROM direct
    UNPIVOT INCLUDE NULLS (prediction FOR model IN (COLUMNS('mean|median')))""",
    folds=5,
)

CROSS_VALIDATE_USER_KNN = _build_cross_validation_sql(
    f"""{BIAS_ESTIMATES}, {KNN_USER_350}
    SELECT 'baseline' AS model, rating, prediction FROM baseline
    UNION ALL SELECT 'knn_user', rating, prediction FROM knn_user""",
    folds=2,
)

_SCORED_CTES = f"""WITH {RATINGS}, {FOLD_PREDICTIONS},
scored AS (
    SELECT p.*, rating, {clip_sql("prediction")} AS bounded FROM p JOIN r USING (user_id, movie_id)
)"""

STORED_FOLD_SCORES = f"""{_SCORED_CTES},
covered AS (SELECT fold, count(DISTINCT (user_id, movie_id)) AS n_pairs FROM scored GROUP BY fold)
SELECT model, fold, count(rating) AS n_scored, count(*) - count(rating) AS n_unrated,
       coalesce(max(n_pairs), 0) - count(rating) AS n_missing,
       sqrt(avg(pow(rating - prediction, 2))) AS rmse, avg(rating - prediction) AS signed_error
FROM p LEFT JOIN r USING (user_id, movie_id) LEFT JOIN covered USING (fold)
GROUP BY model, fold"""

STORED_MODEL_RANKING = f"""{_SCORED_CTES},
by_fold AS (
    SELECT model, count(*)::INT AS n_folds, avg(rmse) AS cv_rmse FROM (
        SELECT model, fold, sqrt(avg(pow(prediction - rating, 2))) AS rmse FROM scored GROUP BY ALL
    ) GROUP BY model
),
by_movie AS (
    SELECT model, sqrt(avg(mse)) AS macro_rmse FROM (
        SELECT model, movie_id, avg(pow(bounded - rating, 2)) AS mse FROM scored GROUP BY ALL
    ) GROUP BY model
),
pooled AS (
    SELECT model, count(*) AS n, sqrt(avg(pow(bounded - rating, 2))) AS pooled_rmse
    FROM scored GROUP BY model
)
SELECT model, row_number() OVER (ORDER BY round(cv_rmse, 9), model)::INT AS rank, n, n_folds,
       cv_rmse, pooled_rmse, macro_rmse
FROM pooled JOIN by_fold USING (model) JOIN by_movie USING (model)"""

STAR_CONFUSION = f"""{_SCORED_CTES}
SELECT *, n / sum(n) OVER (PARTITION BY model, rating) AS share FROM (
    SELECT model, rating, round_even(bounded, 0)::INT AS predicted_stars, count(*) AS n
    FROM scored GROUP BY ALL
)"""

PREDICTION_VARIANTS = f"""WITH {FOLD_PREDICTIONS}
SELECT model || unnest(['_ceil', '_floor', '_round']) AS model, fold, user_id, movie_id,
       unnest([ceil(prediction), floor(prediction), round_even(prediction, 0)]) AS prediction
FROM p"""
