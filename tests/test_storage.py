"""Tests for file I/O, versioned outputs, the fold store and scratch storage."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import Mock

import pytest

from starcast import scratch
from starcast.parallel import map_concurrently
from starcast.sources import csv_files, lines
from starcast.sources.versioned import VersionedFolder, read_table, write_table
from tests.tables import EDGE_CASE_LINES, PAIRS_SCHEMA, make_df

PREDICTIONS_SCHEMA = f"model string, fold int, {PAIRS_SCHEMA}, prediction double"


def get_file_mtimes(directory: Path) -> dict:
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }


@pytest.fixture
def predictions(spark):
    return make_df(
        spark,
        [(m, fold, 1, fold, 2.5) for m in "abc" for fold in (0, 1)],
        PREDICTIONS_SCHEMA,
    )


def test_plain_file_lines_are_numbered_in_order_across_input_splits(spark, tmp_path):
    files = {
        "a.csv": EDGE_CASE_LINES,
        "b.csv": [f"r{i}_c1,3" for i in range(3000)],
        "c.csv": ["x"],
    }
    for name, file_lines in files.items():
        (tmp_path / name).write_bytes("\n".join([*file_lines, ""]).encode())
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    written_lines = [
        (name, text) for name, file_lines in files.items() for text in file_lines
    ]
    actual = lines.read_plain_files(session, str(tmp_path)).collect()
    assert sorted(actual) == [
        (line_id, *line) for line_id, line in enumerate(written_lines)
    ]


def test_line_log_round_trip_is_lossless(spark, tmp_path):
    rows = [(line_id, " a,b.csv", text) for line_id, text in enumerate(EDGE_CASE_LINES)]
    log_df = make_df(spark, rows, lines.LINE_SCHEMA)
    log_df.write.options(**lines.LINE_LOG_OPTIONS).csv(f"{tmp_path}/log")
    assert sorted(lines.read_line_log(spark, f"{tmp_path}/log").collect()) == rows


def test_submission_is_sorted_by_movie_then_user_and_round_trips(spark, tmp_path):
    rows = [(10, 2, 1 / 3), (9, 2, 4.0), (1, 10, 2.5), (2**40, 1, 3.0)]
    submission_df = make_df(spark, rows, f"{PAIRS_SCHEMA}, prediction double")
    path = csv_files.write_submission(submission_df, str(tmp_path))
    (part_file,) = Path(path).glob("*.csv")
    assert [line.split(",")[0] for line in part_file.read_text().split()] == [
        "Id",
        f"r{2**40}_c1",
        "r9_c2",
        "r10_c2",
        "r1_c10",
    ]
    assert sorted(csv_files.read_submission(spark, path).collect()) == sorted(rows)


def test_read_weights_rejects_duplicate_models(spark, tmp_path):
    (tmp_path / "weights.csv").write_text("model,weight\nals,0.5\nals,0.5\n")
    with pytest.raises(ValueError, match="exactly one weight"):
        csv_files.read_weights(spark, str(tmp_path))


def test_interrupted_write_preserves_previous_version(spark, tmp_path):
    def write_then_fail(path):
        spark.range(5).write.parquet(path)
        raise InterruptedError

    write_table(spark.range(3), str(tmp_path))
    with pytest.raises(InterruptedError):
        VersionedFolder(spark, str(tmp_path)).publish(write_then_fail)
    assert read_table(spark, str(tmp_path), "id bigint").count() == 3
    write_table(spark.range(10), str(tmp_path))
    assert read_table(spark, str(tmp_path), "id bigint").count() == 10


def test_discard_deletes_only_scratch_tables_in_checkpoint_dir(spark, tmp_path):
    scratch_df = scratch.materialize(spark.range(3), "test")
    external_df = write_table(spark.range(3), str(tmp_path))
    path = Path(scratch_df.inputFiles()[0].removeprefix("file:"))
    assert path.is_relative_to(
        scratch.get_checkpoint_folder(spark).removeprefix("file:")
    )
    scratch.discard(scratch_df, external_df)
    assert not path.exists() and external_df.count() == 3


def test_cluster_requires_shared_checkpoint_dir():
    cluster_session = Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_folder(cluster_session)


def test_map_concurrently_skips_pending_jobs_after_failure(spark):
    job = Mock(side_effect=[1, ZeroDivisionError, 3])
    with pytest.raises(ZeroDivisionError):
        map_concurrently(spark, job, range(3), at_once=1)
    assert job.call_count == 2
