"""Streaming jobs that score prediction requests and blend model outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from starcast.columns import PAIR_COLUMNS
from starcast.functions.pair_ids import format_pair_id
from starcast.functions.stars import clip, is_finite, number
from starcast.functions.vectors import weighted_sum
from starcast.models.factor_store import FactorStore
from starcast.models.training import Training
from starcast.operators.blending import Weights, pivot_predictions
from starcast.scratch import new_folder
from starcast.sources import lines
from starcast.sources.keyed_table import KeyedTable
from starcast.streaming.sinks import Outputs, RunningJob
from starcast.streaming.tables import BatchTable, UpsertTable

_PREDICTIONS_SCHEMA = "id string, prediction double, source string"
_BLENDED_SCHEMA = (
    "user_id bigint, movie_id bigint, prediction double, last_row_id bigint"
)


def answer_requests(
    template_lines: DataFrame,
    factors: FactorStore,
    training: Training,
    outputs: Outputs,
) -> RunningJob:
    """Append one row ``(id, prediction, source)`` to ``answers`` for each pair that is asked for.

    The source is the factor model if it knows both ids, else the movie's mean, else the overall
    mean. Bad lines are appended to ``bad_template_lines``.
    """
    classified_df = lines.judge_template_lines(template_lines)
    predictions_table = BatchTable(
        training.spark, outputs.path("answers"), _PREDICTIONS_SCHEMA
    )
    movie_means = training.movies.select("movie_id", "movie_mean")
    movie_means = KeyedTable.write(
        movie_means, "movie_id", new_folder(training.spark, "movie-means")
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        predictions_table.add(
            score_pair_batch(batch_df, factors, movie_means, training.mean), batch_id
        )

    new_pairs = (
        lines.filter_valid_lines(classified_df)
        .select(PAIR_COLUMNS)
        .dropDuplicates(PAIR_COLUMNS)
    )
    queries = [
        outputs.on_new_rows(new_pairs, "answers", process_batch),
        outputs.append(
            lines.filter_rejected_lines(classified_df), "bad_template_lines"
        ),
    ]
    return RunningJob(queries, predictions_table.read)


def score_pair_batch(
    pairs: DataFrame,
    factors: FactorStore,
    movie_means: KeyedTable,
    global_mean: float | None,
) -> DataFrame:
    """Score a materialized batch of pairs, reading only the buckets that contain its keys."""
    n_pairs = pairs.count()
    scored_df = factors.only_for(pairs, n_pairs).score(pairs)
    means_df = movie_means.rows_for(pairs, n_pairs)
    source_expr = """CASE WHEN prediction IS NOT NULL THEN 'factors'
                     WHEN movie_mean IS NOT NULL THEN 'movie_mean'
                     ELSE 'global_mean' END AS source"""
    return scored_df.join(means_df, "movie_id", "left").select(
        format_pair_id().alias("id"),
        coalesce(clip("prediction"), "movie_mean", number(global_mean)).alias(
            "prediction"
        ),
        expr(source_expr),
    )


def keep_blend(
    predictions: DataFrame, weights: Weights, outputs: Outputs
) -> RunningJob:
    """Upsert a pair into ``blended`` once all models have scored it, and on every later update."""
    last_row_id = F.max("row_id").alias("last_row_id")
    finite_df = predictions.filter(is_finite("prediction"))
    blended_col = clip(weighted_sum("members", list(weights.values()))).alias(
        "prediction"
    )
    pivoted_df = pivot_predictions(finite_df, list(weights), PAIR_COLUMNS, last_row_id)
    blended_df = pivoted_df.select(*PAIR_COLUMNS, blended_col, "last_row_id")
    table = UpsertTable(
        predictions.sparkSession, outputs.path("blended"), _BLENDED_SCHEMA, PAIR_COLUMNS
    )
    query = outputs.on_updates(
        blended_df.filter("prediction IS NOT NULL"), "blended", table.add
    )
    return RunningJob([query], table.read)
