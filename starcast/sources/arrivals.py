"""Structured Streaming sources for files arriving in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from starcast.sources.file_order import with_arrival_order
from starcast.sources.lines import (
    LINE_LOG_OPTIONS,
    LINE_LOG_SCHEMA,
    parse_line_log,
    with_file_name,
)
from starcast.sources.tables import SCHEMAS

# Limits the micro-batch size when processing a backlog, which also bounds a hot key's rows in a join.
MAX_BYTES_PER_TRIGGER = 2 << 30


def stream_line_log(
    spark: SparkSession, folder: str, batch_bytes: int = MAX_BYTES_PER_TRIGGER
) -> DataFrame:
    """Stream CSV files with the columns ``line_id,file_name,line``."""
    reader = _create_stream_reader(spark, LINE_LOG_SCHEMA, batch_bytes).options(
        **LINE_LOG_OPTIONS
    )
    return parse_line_log(reader.csv(folder))


def stream_plain_files(
    spark: SparkSession, folder: str, batch_bytes: int = MAX_BYTES_PER_TRIGGER
) -> DataFrame:
    """The lines of ``Id,Prediction`` files, of which the last modified counts as written last.

    Files of equal time count in order of name, as in a batch job. A large file is split over many
    tasks, so ``line_id`` is not a number but the compound key of ``with_arrival_order``.
    """
    lines_df = _create_stream_reader(spark, "line string", batch_bytes).text(
        folder, lineSep="\n"
    )
    return with_arrival_order(with_file_name(lines_df), "line_id").select(
        "line_id", "file_name", "line"
    )


def stream_table(
    spark: SparkSession,
    folder: str,
    table_name: str,
    batch_bytes: int = MAX_BYTES_PER_TRIGGER,
) -> DataFrame:
    """Stream Parquet files using the schema of ``table_name``."""
    return _create_stream_reader(spark, SCHEMAS[table_name], batch_bytes).parquet(
        folder
    )


def _create_stream_reader(
    spark: SparkSession, schema: str, batch_bytes: int
) -> DataStreamReader:
    return spark.readStream.schema(schema).option("maxBytesPerTrigger", batch_bytes)
