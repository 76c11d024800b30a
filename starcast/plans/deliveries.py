"""Data quality reports for incoming rating files and outgoing submissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starcast.operators import submissions
from starcast.sources import lines
from starcast.sources.tables import load


def rating_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each rating file's lines by status: kept, superseded, skipped or rejected."""
    return lines.audit_lines(
        lines.judge_rating_lines(load(spark, data_dir, "rating_lines"))
    )


def compare_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the predictions of each pair of runs to check that submissions are reproducible."""
    return submissions.compare(
        submissions.parse_submission_entries(load(spark, data_dir, "submissions"))
    )


def submission_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each submission's invalid, duplicate, out-of-range, extra and missing rows."""
    template = lines.judge_template_lines(load(spark, data_dir, "template_lines"))
    return submissions.check(
        load(spark, data_dir, "submissions"), lines.wanted_pairs(template)
    )


def submission_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of each submission's original and stretched predictions."""
    entries = submissions.parse_submission_entries(load(spark, data_dir, "submissions"))
    return submissions.prediction_histogram(submissions.stretch(entries))
