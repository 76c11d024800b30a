"""Schemas and loaders for the raw and cleaned Parquet tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcast.columns import PAIR_COLUMNS, Side
from starcast.functions.stars import MAX_STARS, MIN_STARS, is_finite
from starcast.functions.vectors import is_valid_vector
from starcast.operators.keyed import collect_bounded, latest_per_key
from starcast.session import apply_runtime_defaults

SCHEMAS = {
    "ratings": "rating_id bigint, user_id bigint, movie_id bigint, rating int, "
    "rated_at timestamp_ntz",
    "rating_lines": "line_id bigint, file_name string, line string",
    "template_lines": "line_id bigint, file_name string, line string",
    "fold_predictions": "row_id bigint, model string, fold int, user_id bigint, movie_id bigint, "
    "prediction double",
    "stored_predictions": "row_id bigint, model string, user_id bigint, movie_id bigint, "
    "prediction double",
    "submissions": "row_id bigint, run_name string, id string, prediction double",
    "user_factors": "user_id bigint, features array<double>",
    "movie_factors": "movie_id bigint, features array<double>",
    "blend_weights": "blend string, model string, weight double",
}

# Length of the vectors in the two factor tables.
NUM_STORED_FACTORS = 8


def get_table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Load a raw table without validation or deduplication."""
    apply_runtime_defaults(spark)
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        get_table_path(data_dir, table_name)
    )


def filter_valid_ratings(rating_log: DataFrame) -> DataFrame:
    """Keep rows with non-null user and movie ids and a rating within the valid range."""
    return rating_log.filter(
        "user_id IS NOT NULL AND movie_id IS NOT NULL "
        f"AND rating BETWEEN {MIN_STARS} AND {MAX_STARS}"
    )


def get_latest_ratings(rating_log: DataFrame) -> DataFrame:
    """Deduplicate a rating log, keeping each pair's latest valid row by ``rating_id``."""
    return latest_per_key(filter_valid_ratings(rating_log), PAIR_COLUMNS, "rating_id")


def load_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest valid rating for each user-movie pair."""
    return get_latest_ratings(load(spark, data_dir, "ratings"))


def load_prediction_log(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Load the rows with a finite prediction, including superseded ones."""
    return load(spark, data_dir, table_name).filter(is_finite("prediction"))


def load_fold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest finite prediction for each model, fold and pair."""
    prediction_log = load_prediction_log(spark, data_dir, "fold_predictions")
    return latest_per_key(
        prediction_log, ["model", "fold", *PAIR_COLUMNS], "row_id"
    ).drop("row_id")


def load_factors(spark: SparkSession, data_dir: str, side: Side) -> DataFrame:
    """Load the valid user or movie factor vectors of the saved model."""
    factors_df = load(spark, data_dir, f"{side.name}_factors")
    return factors_df.filter(is_valid_vector("features", NUM_STORED_FACTORS))


def load_blends(spark: SparkSession, data_dir: str) -> dict[str, dict[str, float]]:
    """Load the model weights of each manually configured blend, sorted by name."""
    blends: dict[str, dict[str, float]] = {}
    rows = collect_bounded(load(spark, data_dir, "blend_weights"), "blend weights")
    for blend, model, weight in sorted(rows):
        blends.setdefault(blend, {})[model] = weight
    return blends
