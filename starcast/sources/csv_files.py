"""CSV readers and writers for submissions, model predictions, deviations, weights and settings.

Each output is a directory of part files, each with its own header. For sorted outputs, reading the
part files in name order preserves the sort order. Small outputs have a single part file, and a
submission can also be written as one standalone file.
"""

from __future__ import annotations

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starcast.columns import PAIR_COLUMNS
from starcast.functions.pair_ids import format_pair_id, parse_pair_id
from starcast.operators.keyed import collect_bounded, create_small_df, union_all
from starcast.sources.file_order import with_file_order
from starcast.sources.single_file import publish_file
from starcast.sources.versioned import VersionedFolder, resolve_latest_version

SUBMISSION_SCHEMA = "Id string, Prediction double"
DEVIATION_SCHEMA = "user_id bigint, deviation double"
WEIGHT_SCHEMA = "model string, weight double"
SETTING_SCHEMA = "model string, parameter string, value string"

CSV_OPTIONS = {"header": True, "escape": '"'}


def write_csv(df: DataFrame, root: str, *partition_by: str) -> str:
    """Write ``df`` as a new CSV version under ``root`` and return its path."""
    writer = df.write.options(**CSV_OPTIONS).partitionBy(*partition_by)
    return VersionedFolder(df.sparkSession, root).publish(writer.csv)


def write_submission(predictions: DataFrame, root: str, *partition_by: str) -> str:
    """Write ``Id,Prediction`` rows ordered by movie, then user; a file per value of ``one_per``."""
    return write_csv(
        _to_submission_rows(predictions, *partition_by), root, *partition_by
    )


def write_submission_file(predictions: DataFrame, path: str) -> None:
    """Write a submission as a single file with one header, overwriting any existing file."""
    df = _to_submission_rows(predictions)
    publish_file(
        df.sparkSession, path, f"{','.join(df.columns)}\n".encode(), df.write.csv
    )


def read_submission_file(spark: SparkSession, path: str) -> DataFrame:
    """``(line_no, id, prediction)`` for the lines of one file after its header, which is line 1."""
    df = _read_csv(spark, path, SUBMISSION_SCHEMA, mode="FAILFAST").select(
        "*", "_metadata"
    )
    numbered_df = with_file_order(df, "row")
    return numbered_df.selectExpr(
        "row + 2 AS line_no", "Id AS id", "Prediction AS prediction"
    )


def read_submission(spark: SparkSession, path: str) -> DataFrame:
    """``(user_id, movie_id, prediction)`` from a file that ``write_submission`` wrote."""
    df = _read_csv(spark, path, SUBMISSION_SCHEMA, mode="FAILFAST")
    return df.withColumns(parse_pair_id("Id")).selectExpr(
        *PAIR_COLUMNS, "Prediction AS prediction"
    )


def read_runs(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """``(run_name, id, prediction, row_id)``: every row of the named submissions, unchecked."""
    df = _read_named_files(spark, paths, SUBMISSION_SCHEMA)
    return df.toDF("run_name", "id", "prediction", "row_id")


def write_predictions(predictions: DataFrame, root: str) -> str:
    """Write a model's output as a ``User,Movie,Rating`` file that later blends can load."""
    df = predictions.select(*PAIR_COLUMNS, "prediction").toDF("User", "Movie", "Rating")
    return write_csv(df, root)


def write_deviations(deviations: DataFrame, root: str) -> str:
    """Write the ``user_id,deviation`` sidecar file."""
    return write_csv(deviations.select("user_id", "deviation"), root)


def read_deviations(spark: SparkSession, path: str) -> DataFrame:
    """Read ``(user_id, deviation)`` from a sidecar file."""
    return _read_csv(spark, path, DEVIATION_SCHEMA, mode="FAILFAST")


def write_weights(spark: SparkSession, weights: Mapping[str, float], root: str) -> str:
    """Write a ``model,weight`` file that a prediction run can take."""
    df = create_small_df(spark, weights.items(), WEIGHT_SCHEMA)
    return write_csv(df.orderBy("model"), root)


def read_weights(spark: SparkSession, path: str) -> dict[str, float]:
    """The weights in a ``model,weight`` file, which must name each model once."""
    rows = collect_bounded(
        _read_csv(spark, path, WEIGHT_SCHEMA, mode="FAILFAST"), "blend weights"
    )
    weights = dict(rows)
    if len(weights) < len(rows) or any(None in row for row in rows):
        raise ValueError(f"{path} must give each model exactly one weight")
    return weights


def write_settings(
    spark: SparkSession, settings: Mapping[str, Mapping[str, object]], root: str
) -> str:
    """Write a ``model,parameter,value`` file with JSON-encoded values for use in later runs."""
    rows = [
        (m, name, json.dumps(value))
        for m in settings
        for name, value in settings[m].items()
    ]
    return write_csv(
        create_small_df(spark, rows, SETTING_SCHEMA).orderBy("model", "parameter"), root
    )


def read_settings(spark: SparkSession, path: str) -> dict[str, dict[str, object]]:
    """Read each model's parameters from a ``model,parameter,value`` file."""
    settings: dict[str, dict[str, object]] = {}
    df = _read_csv(spark, path, SETTING_SCHEMA, mode="FAILFAST")
    for model, parameter, value in collect_bounded(df, "settings"):
        settings.setdefault(model, {})[parameter] = json.loads(value)
    return settings


def _to_submission_rows(predictions: DataFrame, *partition_by: str) -> DataFrame:
    columns = [format_pair_id().alias("Id"), col("prediction").alias("Prediction")]
    return predictions.orderBy(*partition_by, "movie_id", "user_id").select(
        *partition_by, *columns
    )


def _read_csv(
    spark: SparkSession, path: str, schema: str, mode: str = "PERMISSIVE"
) -> DataFrame:
    """Read a CSV file, a directory of part files, or the latest version of a job's output.

    The header must match the column names and order of ``schema``, or the read fails.
    """
    reader = spark.read.schema(schema).options(
        **CSV_OPTIONS, mode=mode, enforceSchema=False
    )
    return reader.csv(resolve_latest_version(spark, path))


def _read_named_files(
    spark: SparkSession, paths: Mapping[str, str], schema: str
) -> DataFrame:
    """Union the files, adding each one's ``name`` and a ``row_id`` that increases within it."""
    if not paths:
        return create_small_df(spark, [], f"name string, {schema}, row_id bigint")
    dfs = [
        _read_csv(spark, path, schema).select(lit(name).alias("name"), "*", "_metadata")
        for name, path in paths.items()
    ]
    return with_file_order(union_all(dfs), "row_id")
