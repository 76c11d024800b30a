"""Tests for streaming jobs with late data, duplicate records and restarts."""

from __future__ import annotations

import os
import random
import re
from datetime import date, datetime

import pytest

from starcast.models.factor_store import FactorStore
from starcast.models.factors import Factors
from starcast.models.training import Training
from starcast.sources import lines
from starcast.sources.arrivals import stream_line_log, stream_plain_files, stream_table
from starcast.sources.tables import SCHEMAS
from starcast.streaming import predictions, ratings
from starcast.streaming.sinks import Outputs
from starcast.streaming.tables import BatchTable, TotalsTable, UpsertTable
from tests.comparison import collect_by_pair, get_physical_plan
from tests.tables import NAN, PAIRS_SCHEMA, make_df

JANUARY = datetime(2024, 1, 1, 23, 59)
JUNE = datetime(2024, 6, 30)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends input rows, runs a job until caught up and returns its sorted output."""

    def append_and_run(start_job, table_name, rows):
        input_dir = f"{tmp_path}/inbox"
        writer = make_df(spark, rows, SCHEMAS[table_name]).write.mode("append")
        if table_name.endswith("_lines"):
            writer.options(**lines.LINE_LOG_OPTIONS).csv(input_dir)
            stream_df = stream_line_log(spark, input_dir)
        else:
            writer.parquet(input_dir)
            stream_df = stream_table(spark, input_dir, table_name)
        job = start_job(stream_df, Outputs(str(tmp_path)))
        job.wait()
        return sorted(job.result().collect())

    return append_and_run


@pytest.fixture
def interrupt(deliver, monkeypatch):
    """Like ``deliver``, but the job fails just before or after writing the micro-batch."""
    original_add = BatchTable.add

    def run_with_failure(start_job, table_name, rows, fail_after_write=True):
        def failing_add(*args):
            if fail_after_write:
                original_add(*args)
            raise InterruptedError("stopped half way")

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped half way"
        ):
            patch.setattr(BatchTable, "add", failing_add)
            deliver(start_job, table_name, rows)

    return run_with_failure


@pytest.fixture(scope="module")
def factors(spark, tmp_path_factory):
    users_df = make_df(spark, [(1, [2.0])], SCHEMAS["user_factors"])
    movies_df = make_df(spark, [(1, [2.0]), (2, [9.0])], SCHEMAS["movie_factors"])
    return FactorStore.publish(
        Factors(users_df, movies_df, 1), str(tmp_path_factory.mktemp("factors"))
    )


def test_upsert_keeps_highest_line_id_regardless_of_arrival_order(
    spark, deliver, interrupt, tmp_path
):
    start_job = ratings.keep_rating_table
    interrupt(start_job, "rating_lines", [(9, "b", "r1_c1,5"), (10, "b", "r1_c1,7")])
    late_rows = [(1, "a", "r01_c1,2"), (2, "a", "r2_c1,3"), (3, "a", "")]
    assert deliver(start_job, "rating_lines", late_rows) == [
        (1, 1, 5, 9, 2),
        (2, 1, 3, 2, 1),
    ]
    quarantined = spark.read.parquet(f"{tmp_path}/bad_rating_lines").collect()
    assert quarantined == [("b", 10, "r1_c1,7", "bad_rating")]


def test_plain_files_are_ingested_or_quarantined(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    # The malformed line is synthetic test data.
    (input_dir / "old.csv").write_text(
        "Id,Prediction\nr2_c1,1\nr2_c1,3\nbroken\nr1_c1,2\n"
    )
    (input_dir / "new.csv").write_text("Id,Prediction\r\nr1_c1,5\r\n")
    os.utime(input_dir / "old.csv", (0, os.path.getmtime(input_dir / "new.csv") - 60))
    ingested, reasons = [], []
    for reader in (stream_plain_files, stream_line_log):
        outputs = Outputs(f"{tmp_path}/{reader.__name__}")
        job = ratings.keep_rating_table(reader(spark, str(input_dir)), outputs)
        job.wait()
        ingested.append(sorted(row[:3] for row in job.result().collect()))
        quarantined = spark.read.parquet(outputs.path("bad_rating_lines")).collect()
        reasons.append([row.reason for row in quarantined])
    assert ingested == [[(1, 1, 5), (2, 1, 3)], []]
    assert reasons == [["bad_shape"], ["bad_record"] * 5]


def test_stream_matches_batch_for_split_files_with_equal_mtime(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    rng = random.Random(3)
    input_dir.mkdir()
    # These file names would sort differently if URL-encoded.
    for name in ("a.csv", "a b.csv", "a!b.csv", "a+b.csv", "a|b.csv"):
        pair_ids = (f"r{rng.randrange(60)}_c{rng.randrange(9)}" for _ in range(700))
        (input_dir / name).write_text(
            "".join(f"{pair_id},{rng.randint(1, 5)}\n" for pair_id in pair_ids)
        )
        os.utime(input_dir / name, (1_700_000_000, 1_700_000_000))
    written_lines = [
        line
        for file in sorted(input_dir.iterdir())
        for line in file.read_text().split()
    ]
    parsed_rows = [
        tuple(map(int, re.findall("[0-9]+", line))) for line in written_lines
    ]
    expected = {(user, movie): rating for user, movie, rating in parsed_rows}

    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    session.conf.set("spark.sql.files.openCostInBytes", "0")
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "37")
    job = ratings.keep_rating_table(
        stream_plain_files(session, str(input_dir)), Outputs(str(tmp_path))
    )
    job.wait()
    validated_df = lines.judge_rating_lines(
        lines.read_plain_files(session, str(input_dir))
    )
    assert (
        collect_by_pair(lines.extract_latest_ratings(validated_df), "rating")
        == expected
    )
    assert collect_by_pair(job.result(), "rating") == expected
    line_ids = [row.line_id for row in job.result().collect()]
    assert (
        len(set(line_ids)) == len(line_ids)
        and len({line_id.split_start for line_id in line_ids}) >= 3
    )


@pytest.mark.parametrize("stored", [False, True])
def test_interrupted_batch_is_applied_exactly_once(deliver, interrupt, stored):
    start_job = ratings.keep_user_deviations
    first_batch = [(5, 1, 1, 5, JUNE), (6, 1, 2, 3, JUNE), (7, 2, 1, 2, None)]
    assert deliver(start_job, "ratings", first_batch) == [
        (1, 2, 4.0, 1.0),
        (2, 1, 2.0, -1.0),
    ]
    second_batch = [
        first_batch[0],
        (1, 1, 1, 1, JANUARY),
        (8, 1, 2, 1, JUNE),
        (9, 2, 1, 99, JUNE),
    ]
    interrupt(start_job, "ratings", second_batch, stored)
    assert deliver(start_job, "ratings", []) == [(1, 2, 3.0, 0.5), (2, 1, 2.0, -0.5)]
    assert deliver(start_job, "ratings", [(10, 1, 2, 5, JUNE)]) == [
        (1, 2, 5.0, 1.5),
        (2, 1, 2.0, -1.5),
    ]


def test_user_means_handle_out_of_order_updates(deliver):
    rng = random.Random(0)
    ids = [-(2**63), -1, 0, 7, 8, 2047, 2048, 2**53 + 1, 2**63 - 1]
    events = [
        (n, rng.choice(ids), rng.choice(ids), rng.randint(1, 5), JUNE)
        for n in range(300)
    ]
    latest = {(user, movie): rating for _, user, movie, rating, _ in events}
    ratings_by_user = {
        user: [rating for pair, rating in latest.items() if pair[0] == user]
        for user in ids
    }
    rng.shuffle(events)
    deliver(ratings.keep_user_deviations, "ratings", events[:170])
    user_stats = deliver(ratings.keep_user_deviations, "ratings", events[130:])
    expected = [
        (user, len(values), sum(values) / len(values))
        for user, values in ratings_by_user.items()
    ]
    assert [row[:3] for row in user_stats] == expected


def test_small_batch_updates_only_affected_state_and_users(spark, deliver, tmp_path):
    jobs = []

    def start_job(stream_df, outputs):
        jobs.append(ratings.keep_user_deviations(stream_df, outputs))
        return jobs[-1]

    deliver(start_job, "ratings", [(user, user, 1, 3, JUNE) for user in range(800)])
    deliver(start_job, "ratings", [(800, 5, 1, 1, JUNE)])
    (state_metrics,) = jobs[-1].queries[0].lastProgress.stateOperators
    assert (state_metrics.numRowsTotal, state_metrics.numRowsUpdated) == (800, 1)
    users, corrections = (
        spark.read.parquet(f"{tmp_path}/{table_name}/v00002-batch-1-level-0").collect()
        for table_name in ("users", "corrections")
    )
    assert users == [] and corrections == [(5, 1, -2)]
    plan = get_physical_plan(jobs[-1].queries[0])
    assert "StateStoreSave" in plan and not re.search("Python|Pandas|Arrow", plan)


def test_batch_loads_only_required_factors(spark, factors):
    batch_factors = factors.only_for(make_df(spark, [(7, 2), (8, 2)], PAIRS_SCHEMA), 2)
    assert batch_factors.users.collect() == [] and batch_factors.movies.collect() == [
        (2, [9.0])
    ]


def test_daily_error_groups_late_events_by_event_date_and_deduplicates(
    deliver, interrupt, factors
):
    def start_job(stream_df, outputs):
        return ratings.watch_daily_error(stream_df, factors, outputs)

    interrupt(start_job, "ratings", [(1, 1, 2, 3, JUNE)])
    rows = [
        (1, 1, 2, 3, JUNE),
        (2, 1, 1, 2, JUNE),
        (3, 7, 1, 4, JANUARY),
        (4, 1, 1, 4, None),
    ]
    assert deliver(start_job, "ratings", rows) == [
        (date(2024, 1, 1), 1, 0, None, None),
        (date(2024, 6, 30), 2, 2, 2.0, -2.0),
    ]


def test_each_requested_pair_gets_exactly_one_prediction(
    spark, deliver, interrupt, factors
):
    training = Training(make_df(spark, [(1, 1, 2), (1, 3, 5)]))

    def start_job(stream_df, outputs):
        return predictions.answer_requests(stream_df, factors, training, outputs)

    interrupt(start_job, "template_lines", [(1, "a", "r1_c2,")])
    rows = [
        (2, "b", "r1_c2,3"),
        (3, "b", "r7_c1,3"),
        (4, "b", "r1_c9,3"),
        (5, "b", "r1"),
    ]
    assert deliver(start_job, "template_lines", rows) == [
        ("r1_c2", 5.0, "factors"),
        ("r1_c9", 3.5, "global_mean"),
        ("r7_c1", 2.0, "movie_mean"),
    ]


def test_blend_waits_for_all_models_and_applies_updates(deliver):
    def start_job(stream_df, outputs):
        return predictions.keep_blend(stream_df, {"a": 0.5, "b": 0.5}, outputs)

    table_name = "stored_predictions"
    assert (
        deliver(start_job, table_name, [(5, "a", 1, 1, 2.0), (99, "other", 1, 1, 1.0)])
        == []
    )
    assert deliver(
        start_job, table_name, [(3, "b", 1, 1, 4.0), (1, "a", 1, 1, 5.0)]
    ) == [(1, 1, 3.0, 5)]
    assert deliver(
        start_job, table_name, [(6, "b", 1, 1, 20.0), (7, "a", 1, 1, NAN)]
    ) == [(1, 1, 5.0, 6)]


def test_compaction_keeps_latest_row_per_key(spark, tmp_path):
    schema = "key int, value int"
    table = UpsertTable(spark, str(tmp_path), schema, ["key"], compact_after=2)
    for batch_id in range(1, 6):
        table.add(make_df(spark, [(0, batch_id), (batch_id, None)], schema), batch_id)
    assert dict(table.read().collect()) == {0: 5, **dict.fromkeys(range(1, 6))}
    assert table.read().count() == 6
    assert [len(list(tmp_path.glob(f"*-level-{level}"))) for level in range(4)] == [
        5,
        2,
        1,
        0,
    ]


def test_totals_table_is_idempotent_and_does_not_rewrite_older_levels(spark, tmp_path):
    schema = "key int, total bigint"
    table = TotalsTable(spark, str(tmp_path), schema, ["key"], compact_after=2)
    for batch_id in (1, 2, 2, 3, 4, 5, 6):
        table.add(make_df(spark, [(0, batch_id), (batch_id, 1)], schema), batch_id)
    assert dict(table.read().collect()) == {0: 21, **dict.fromkeys(range(1, 7), 1)}
    assert dict(spark.read.parquet(table.folder.current_path()).collect()) == {
        0: 11,
        5: 1,
        6: 1,
    }
    with pytest.raises(ValueError, match="ahead of"):
        table.add(make_df(spark, [], schema), 0)
