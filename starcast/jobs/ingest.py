"""Ingest raw input lines into tables and upsert new batches into the ratings table."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from starcast.columns import PAIR_COLUMNS
from starcast.functions.pair_ids import format_pair_id, parse_pair_id
from starcast.models.training import Training
from starcast.operators.keyed import create_small_df
from starcast.operators.normalization import normalize
from starcast.operators.subsets import dense_subsets
from starcast.parallel import run_concurrently
from starcast.scratch import materialize
from starcast.sources import csv_files, lines, tables
from starcast.sources.versioned import (
    VersionedFolder,
    table_exists,
    read_table,
    write_table,
)

RATING_SCHEMA = "user_id bigint, movie_id bigint, rating int"
SAMPLE_SIZES = (10, 20, 50, 100, 1000)


class TaskInputs(NamedTuple):
    """Inputs of a prediction job. The training ratings retain their ``line_id``."""

    training: Training
    wanted: DataFrame


class RescaledFiles(NamedTuple):
    """Normalized ratings and per-user deviations, as read back from their CSV files."""

    ratings: DataFrame
    deviations: DataFrame


def ingest_ratings(rating_lines: DataFrame, out_dir: str) -> DataFrame:
    """Write ``ratings``, deduplicated by pair, and ``bad_rating_lines``; return the ratings."""
    validated = lines.judge_rating_lines(rating_lines)
    return run_concurrently(
        validated.sparkSession,
        lambda: write_table(
            lines.extract_latest_ratings(validated), f"{out_dir}/ratings"
        ),
        lambda: write_table(
            lines.filter_rejected_lines(validated), f"{out_dir}/bad_rating_lines"
        ),
    )[0]


def ingest_template(template_lines: DataFrame, out_dir: str) -> DataFrame:
    """Write ``wanted_pairs`` and ``bad_template_lines``; return the pairs to predict."""
    validated = lines.judge_template_lines(template_lines)
    return run_concurrently(
        validated.sparkSession,
        lambda: write_table(lines.wanted_pairs(validated), f"{out_dir}/wanted_pairs"),
        lambda: write_table(
            lines.filter_rejected_lines(validated), f"{out_dir}/bad_template_lines"
        ),
    )[0]


def ingest_task(
    rating_lines: DataFrame, template_lines: DataFrame, out_dir: str
) -> TaskInputs:
    """Ingest the ratings and the template of a prediction job."""
    ratings, target_pairs = run_concurrently(
        rating_lines.sparkSession,
        lambda: ingest_ratings(rating_lines, out_dir),
        lambda: ingest_template(template_lines, out_dir),
    )
    return TaskInputs(Training(ratings), target_pairs.select(PAIR_COLUMNS))


def export_zero_based(rating_lines: DataFrame, out_dir: str) -> DataFrame:
    """Write ``zero_based_ratings``, converting one-based ids to zero-based matrix indices."""
    ratings = ingest_ratings(rating_lines, out_dir).withColumn("id", format_pair_id())
    shifted = ratings.withColumns(parse_pair_id("id", offset=-1)).select(
        "id", *PAIR_COLUMNS, "rating"
    )
    renamed = shifted.toDF("id", "user_index", "movie_index", "rating")
    return write_table(renamed, f"{out_dir}/zero_based_ratings")


def export_tables(rating_lines: DataFrame, out_dir: str) -> DataFrame:
    """Write ``tables``, a data directory for the named queries, and return its rating log."""
    spark = rating_lines.sparkSession
    valid = lines.filter_valid_lines(lines.judge_rating_lines(rating_lines))
    null_rated_at = lit(None).cast("timestamp_ntz").alias("rated_at")
    rating_log = valid.select(
        col("line_id").alias("rating_id"), *PAIR_COLUMNS, "rating", null_rated_at
    )

    def write(data_dir: str) -> None:
        rating_log.write.parquet(tables.get_table_path(data_dir, "ratings"))
        rating_lines.write.parquet(tables.get_table_path(data_dir, "rating_lines"))

    return tables.load(
        spark, VersionedFolder(spark, f"{out_dir}/tables").publish(write), "ratings"
    )


def seed_rating_table(ratings: DataFrame, out_dir: str) -> DataFrame:
    """Initialize the target table of ``merge_delivery`` from ratings that are unique per pair."""
    return write_table(ratings.select(*PAIR_COLUMNS, "rating"), f"{out_dir}/ratings")


def merge_delivery(rating_lines: DataFrame, out_dir: str) -> DataFrame:
    """Upsert a batch of rating lines into ``ratings`` and report the change type of each pair.

    The result is written as a new version, so an interrupted run leaves either the old table or the
    new one.
    """
    spark = rating_lines.sparkSession
    table_path = f"{out_dir}/ratings"
    existing = create_small_df(spark, [], RATING_SCHEMA)
    if table_exists(spark, table_path):
        existing = read_table(spark, table_path, RATING_SCHEMA)
    updates = ingest_ratings(rating_lines, f"{out_dir}/delivery").select(
        *PAIR_COLUMNS, "rating"
    )
    joined = existing.toDF(*PAIR_COLUMNS, "previous_rating").join(
        updates.toDF(*PAIR_COLUMNS, "new"), PAIR_COLUMNS, "full"
    )
    merged = joined.selectExpr(
        *PAIR_COLUMNS,
        "coalesce(new, previous_rating) AS rating",
        "previous_rating",
        """CASE WHEN new IS NULL THEN 'untouched'
                WHEN previous_rating IS NULL THEN 'inserted'
                WHEN new = previous_rating THEN 'confirmed'
                ELSE 'updated' END AS change""",
    )
    return write_table(merged, table_path)


def write_rescaled_files(training: Training, out_dir: str) -> RescaledFiles:
    """Write the CSV files ``rescaled_ratings`` and ``user_deviations``."""
    spark = training.spark
    normalized = normalize(training.ratings, training.users).withColumnRenamed(
        "rating", "prediction"
    )
    ratings_path, deviations_path = run_concurrently(
        spark,
        lambda: csv_files.write_submission(normalized, f"{out_dir}/rescaled_ratings"),
        lambda: csv_files.write_deviations(
            training.users, f"{out_dir}/user_deviations"
        ),
    )
    return RescaledFiles(
        csv_files.read_submission(spark, ratings_path).withColumnRenamed(
            "prediction", "rating"
        ),
        csv_files.read_deviations(spark, deviations_path),
    )


def export_rescaled_ratings(rating_lines: DataFrame, out_dir: str) -> DataFrame:
    """Write normalized ratings and deviations; read them back as ``(id, deviation, prediction)``."""
    files = write_rescaled_files(
        Training(ingest_ratings(rating_lines, out_dir)), out_dir
    )
    return files.ratings.join(files.deviations, "user_id").select(
        format_pair_id().alias("id"), "deviation", col("rating").alias("prediction")
    )


def export_trial_sets(
    rating_lines: DataFrame, out_dir: str, sizes: Sequence[int] = SAMPLE_SIZES
) -> DataFrame:
    """Write one dense subset of ratings per size to ``trial_sets``, with ids renumbered by rank."""
    subsets = materialize(
        dense_subsets(ingest_ratings(rating_lines, out_dir), sizes), "subsets"
    )
    renumbered = subsets.selectExpr(
        "n", "user_rank AS user_id", "movie_rank AS movie_id", "rating AS prediction"
    )
    csv_files.write_submission(renumbered, f"{out_dir}/trial_sets", "n")
    new_id = format_pair_id("user_rank", "movie_rank").alias("id")
    return subsets.select("n", new_id, *PAIR_COLUMNS, "rating")
