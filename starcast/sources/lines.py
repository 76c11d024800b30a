"""The lines of ``Id,Prediction`` rating and template files, and the verdict on each.

Jobs take *lines*: a table ``(line_id, file_name, line)`` in which a higher ``line_id`` was written
later. It comes from the plain files, or from a line log that has already numbered them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnull, regexp_extract, when

from starcast.columns import PAIR_COLUMNS
from starcast.functions.pair_ids import PAIR_ID_PATTERN
from starcast.operators.keyed import latest_per_key
from starcast.scratch import materialize
from starcast.sources.file_order import unescaped, with_file_order

LINE_SCHEMA = "line_id bigint, file_name string, line string"
# Spark stores the raw text of malformed records in the _corrupt_record column.
LINE_LOG_SCHEMA = f"{LINE_SCHEMA}, _corrupt_record string"
HEADER = "Id,Prediction"

# A line log quotes each line to preserve its commas, quotes, padding and carriage returns.
LINE_LOG_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "quoteAll": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# These files do not use CSV quoting, so raw lines are matched by regex instead of a CSV parser.
_PADDING_PATTERN = r"[ \r]*"
_ID_PREFIX_PATTERN = rf"\A{_PADDING_PATTERN}{PAIR_ID_PATTERN},"
_RATING_LINE_PATTERN = rf"{_ID_PREFIX_PATTERN}([1-5])(?:\.0)?{_PADDING_PATTERN}\z"
_TEMPLATE_LINE_PATTERN = rf"{_ID_PREFIX_PATTERN}[^,]*\z"


def read_plain_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a file or directory, treating file name order as write order."""
    text_df = spark.read.schema("line string").text(path, lineSep="\n")
    return with_file_order(with_file_name(text_df), "line_id").select(
        "line_id", "file_name", "line"
    )


def with_file_name(text_df: DataFrame) -> DataFrame:
    """Add ``file_name`` to a text scan, keeping the ``_metadata`` column needed for ordering."""
    return text_df.selectExpr(
        f"{unescaped('file_name')} AS file_name", "line", "_metadata"
    )


def read_line_log(spark: SparkSession, path: str) -> DataFrame:
    """Read lines from CSV files with the columns ``line_id,file_name,line``."""
    return parse_line_log(
        spark.read.schema(LINE_LOG_SCHEMA).options(**LINE_LOG_OPTIONS).csv(path)
    )


def parse_line_log(records: DataFrame) -> DataFrame:
    """Convert line log records to lines. Corrupt records get a null ``line_id``."""
    is_parsed = "_corrupt_record IS NULL"
    return records.selectExpr(
        f"if({is_parsed}, line_id, NULL) AS line_id",
        f"if({is_parsed}, coalesce(file_name, ''), _metadata.file_name) AS file_name",
        "coalesce(_corrupt_record, line, '') AS line",
    )


def judge_rating_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate lines, adding ``user_id``, ``movie_id``, ``rating`` and ``verdict``.

    The verdict is the first match among bad_record (null ``line_id``), blank, header, bad_shape,
    bad_id, bad_rating and good.
    """
    classified_df = _classify_lines(
        lines, _RATING_LINE_PATTERN, [*PAIR_COLUMNS, "rating"]
    )
    return classified_df.withColumn("rating", col("rating").cast("int"))


def judge_template_lines(lines: DataFrame) -> DataFrame:
    """Like ``judge_rating_lines``, but the value is a placeholder and is not validated."""
    return _classify_lines(lines, _TEMPLATE_LINE_PATTERN, PAIR_COLUMNS)


def filter_valid_lines(classified_df: DataFrame) -> DataFrame:
    return classified_df.filter("verdict = 'good'")


def filter_rejected_lines(classified_df: DataFrame) -> DataFrame:
    """Return the lines to quarantine, with their raw text and rejection reason."""
    rejected_df = classified_df.filter("verdict LIKE 'bad%'")
    return rejected_df.selectExpr("file_name", "line_id", "line", "verdict AS reason")


def extract_latest_ratings(classified_df: DataFrame) -> DataFrame:
    """Return ``(user_id, movie_id, rating, line_id)`` from the latest valid line for each pair."""
    return latest_per_key(
        filter_valid_lines(classified_df).select(*PAIR_COLUMNS, "rating", "line_id"),
        PAIR_COLUMNS,
        "line_id",
    )


def wanted_pairs(classified_df: DataFrame) -> DataFrame:
    """Return ``(user_id, movie_id, n_lines)`` for each pair requested by a valid template line."""
    return (
        filter_valid_lines(classified_df)
        .groupBy(PAIR_COLUMNS)
        .agg(count("*").alias("n_lines"))
    )


def audit_lines(classified_df: DataFrame) -> DataFrame:
    """Summarize lines as ``(file_name, verdict, n_lines, first_line_id)``.

    Valid lines are reported as either ``kept`` or ``superseded``.
    """
    classified_df = materialize(
        classified_df.select("file_name", "line_id", *PAIR_COLUMNS, "verdict"),
        "verdicts",
    )
    # Use line_id as the join key because it is unique even when a pair has many duplicates.
    latest_df = (
        filter_valid_lines(classified_df)
        .groupBy(PAIR_COLUMNS)
        .agg(F.max("line_id").alias("line_id"))
    )
    flagged_df = classified_df.join(
        latest_df.selectExpr("line_id", "'kept' AS outcome"), "line_id", "left"
    )
    verdict = expr(
        "if(verdict = 'good', coalesce(outcome, 'superseded'), verdict) AS verdict"
    )
    return flagged_df.groupBy("file_name", verdict).agg(
        count("*").alias("n_lines"), F.min("line_id").alias("first_line_id")
    )


def _classify_lines(
    lines: DataFrame, valid_pattern: str, fields: list[str]
) -> DataFrame:
    """Add a ``verdict`` and extract ``fields`` from the capture groups of ``valid_pattern``.

    That pattern is checked first, so the other regexes only run on lines that do not match it.
    """
    line = col("line")
    verdict = (
        when(isnull("line_id"), "bad_record")
        .when(line.rlike(valid_pattern), "good")
        .when(line.rlike(rf"\A{_PADDING_PATTERN}\z"), "blank")
        .when(
            line.rlike(rf"\A{_PADDING_PATTERN}{HEADER}{_PADDING_PATTERN}\z"), "header"
        )
        .when(~line.rlike(r"\A[^,]*,[^,]*\z"), "bad_shape")
        .when(~line.rlike(_ID_PREFIX_PATTERN), "bad_id")
        .otherwise("bad_rating")
    )
    parsed_columns = [
        regexp_extract(line, valid_pattern, group).try_cast("bigint").alias(name)
        for group, name in enumerate(fields, start=1)
    ]
    return lines.select("*", *parsed_columns, verdict.alias("verdict"))
