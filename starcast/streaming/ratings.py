"""Streaming jobs that maintain the ratings table, user statistics and daily model error."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from starcast.columns import PAIR_COLUMNS
from starcast.functions.stars import clip
from starcast.models.factor_store import FactorStore
from starcast.operators.normalization import with_deviation
from starcast.sources import lines
from starcast.sources.tables import filter_valid_ratings
from starcast.streaming.revisions import track_rating_updates
from starcast.streaming.sinks import Outputs, RunningJob
from starcast.streaming.tables import TotalsTable, UpsertTable

_USER_TOTALS_SCHEMA = "user_id bigint, n_ratings bigint, stars bigint"
_CORRECTIONS_SCHEMA = "user_id bigint, movie_id bigint, correction bigint"
_DAILY_TOTALS_SCHEMA = (
    "day date, n_events bigint, n_scored bigint, errors double, squared_errors double"
)


def keep_rating_table(rating_lines: DataFrame, outputs: Outputs) -> RunningJob:
    """Upsert incoming lines into ``ratings``, keeping the highest ``line_id`` for each pair.

    Invalid lines are appended to ``bad_rating_lines`` and never fail the stream.
    """
    classified_df = lines.judge_rating_lines(rating_lines)
    latest_df = (
        lines.filter_valid_lines(classified_df)
        .groupBy(PAIR_COLUMNS)
        .agg(
            expr("max_by(rating, line_id) AS rating"),
            expr("max(line_id) AS line_id"),
            expr("count(*) AS n_lines"),
        )
    )
    schema = latest_df.schema.toNullable().toDDL()
    table = UpsertTable(
        classified_df.sparkSession, outputs.path("ratings"), schema, PAIR_COLUMNS
    )
    upsert_query = outputs.on_updates(latest_df, "ratings", table.add)
    quarantine_query = outputs.append(
        lines.filter_rejected_lines(classified_df), "bad_rating_lines"
    )
    return RunningJob([upsert_query, quarantine_query], table.read)


def keep_user_deviations(log: DataFrame, outputs: Outputs) -> RunningJob:
    """Maintain ``users`` from a rating log in which a pair's new rating replaces the previous one.

    Each micro-batch adds its new pairs to the per-user counts and sums, and upserts ``corrections``
    for pairs whose rating has since changed, without reading any stored table. A change in any mean
    affects every user's deviation, so deviations are computed at read time.
    """
    users_table = TotalsTable(
        log.sparkSession, outputs.path("users"), _USER_TOTALS_SCHEMA, ["user_id"]
    )
    corrections_table = UpsertTable(
        log.sparkSession, outputs.path("corrections"), _CORRECTIONS_SCHEMA, PAIR_COLUMNS
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        agg_exprs = expr("count(*) AS n_ratings"), expr("sum(booked) AS stars")
        users_table.add(
            batch_df.filter("is_new").groupBy("user_id").agg(*agg_exprs), batch_id
        )
        corrections_table.add(
            batch_df.select(*PAIR_COLUMNS, "correction").dropna(), batch_id
        )

    def read_result() -> DataFrame:
        # Corrections are written last and read first, so their pairs are always in the user totals.
        corrections_df = corrections_table.read().selectExpr(
            "user_id", "0", "correction"
        )
        combined_df = users_table.read().union(corrections_df)
        means_df = combined_df.groupBy("user_id").agg(
            expr("sum(n_ratings) AS n_ratings"),
            expr("sum(stars) / sum(n_ratings) AS mean_rating"),
        )
        return with_deviation(means_df, "mean_rating")

    query = outputs.on_new_rows(
        track_rating_updates(log), "users", process_batch, mode="update"
    )
    return RunningJob([query], read_result)


def watch_daily_error(
    log: DataFrame, factors: FactorStore, outputs: Outputs
) -> RunningJob:
    """Maintain ``daily_error``, the per-day error of a factor model's clipped predictions.

    Events are deduplicated by ``rating_id``, and late events count toward their event date.
    """
    events = (
        filter_valid_ratings(log)
        .filter("rated_at IS NOT NULL")
        .selectExpr("rating_id", *PAIR_COLUMNS, "rating", "date(rated_at) AS day")
        .dropDuplicates(["rating_id"])
    )
    daily_table = TotalsTable(
        log.sparkSession, outputs.path("daily_error"), _DAILY_TOTALS_SCHEMA, ["day"]
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        scored_df = factors.only_for(batch_df, batch_df.count()).score(batch_df)
        errors_df = scored_df.withColumn("error", col("rating") - clip("prediction"))
        totals_df = errors_df.groupBy("day").agg(
            expr("count(*) AS n_events"),
            expr("count(error) AS n_scored"),
            expr("sum(error) AS errors"),
            expr("sum(error * error) AS squared_errors"),
        )
        daily_table.add(totals_df, batch_id)

    def read_result() -> DataFrame:
        metric_exprs = (
            "sqrt(squared_errors / n_scored) AS rmse",
            "errors / n_scored AS signed_error",
        )
        return daily_table.read().selectExpr(
            "day", "n_events", "n_scored", *metric_exprs
        )

    return RunningJob(
        [outputs.on_new_rows(events, "daily_error", process_batch)], read_result
    )
