"""End-to-end job tests, from raw input files to submissions, mostly run through the CLI."""

from __future__ import annotations

import logging
from datetime import date, datetime
from functools import partial
from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from starcast import cli
from starcast.jobs import ingest
from starcast.models.als import AlsSettings
from starcast.models.registry import STANDARD_MODELS, Model
from starcast.sources.lines import read_plain_files
from tests.comparison import collect_by_pair, assert_same_table, collect_all
from tests.tables import make_df, make_low_rank_ratings, write_tables

ROWS = make_low_rank_ratings(60, 30, density=0.5)
REQUESTED_PAIRS = sorted(
    {row[:2] for row in ROWS[::40]} | {(5, 1), (0, 77), (5, 77)}, key=lambda p: p[::-1]
)
IDS = [f"r{user}_c{movie}" for user, movie in REQUESTED_PAIRS]
MEAN = np.mean([row[2] for row in ROWS])


@pytest.fixture(scope="module")
def files(tmp_path_factory) -> Path:
    input_dir = tmp_path_factory.mktemp("files")
    valid_lines = [f"r{user}_c{movie},{rating}" for user, movie, rating in ROWS]
    # The malformed lines are synthetic test data.
    lines_by_file = {
        "train.csv": ["Id,Prediction", "r0_c0,1", *valid_lines, "r0_c0,9"],
        "template.csv": [
            "Id,Prediction",
            *(f"{pair_id},3" for pair_id in IDS[::-1] * 2),
            "broken",
        ],
        "outside.csv": [
            "User,Movie,Rating",
            "5,1,1.0",
            "5,1,2.0",
            "5,1,NaN",
            "6,6,5.0",
        ],
        "weights.csv": ["model,weight", "user_mean,0.75", "outside,0.5"],
    }
    for name, lines in lines_by_file.items():
        (input_dir / name).write_text("\n".join(lines))
    return input_dir


@pytest.fixture(scope="module")
def run(spark, files):
    def run_command(command: str, output_dir: Path):
        task_args = f"--ratings {files}/train.csv --template {files}/template.csv"
        argv = command.format(files=files, task=task_args).split()
        options = cli.build_parser().parse_args([*argv, "--out", str(output_dir)])
        return options.run(spark, options)

    return run_command


@pytest.fixture(scope="module")
def task(spark, files):
    return [
        read_plain_files(spark, f"{files}/{name}.csv") for name in ("train", "template")
    ]


def read_csv(root: Path, pattern: str = "*.csv") -> pd.DataFrame:
    return pd.concat(map(pd.read_csv, sorted(max(root.glob("v*")).glob(pattern))))


def test_predict_blends_trained_and_stored_models(run, tmp_path):
    command = "predict {task} --weights {files}/weights.csv --stored outside={files}/outside.csv"
    result_pdf = (
        run(f"{command} --models user_mean", tmp_path).toPandas().set_index("id")
    )
    assert sorted(result_pdf.index) == sorted(IDS)
    unseen_user_predictions = np.stack(result_pdf.members[["r5_c1", "r5_c77"]])
    np.testing.assert_allclose(unseen_user_predictions, [[2, MEAN], [MEAN, MEAN]])
    np.testing.assert_allclose(
        result_pdf.prediction, np.clip(np.stack(result_pdf.members) @ [0.5, 0.75], 1, 5)
    )
    assert list(read_csv(tmp_path / "timings").model) == ["user_mean"]


def test_zero_based_subtracts_one_from_source_ids(run, tmp_path):
    result_df = run("prepare zero-based --ratings {files}/train.csv", tmp_path)
    assert result_df.columns == ["id", "user_index", "movie_index", "rating"]
    assert sorted(result_df.collect()) == sorted(
        (f"r{u}_c{m}", u - 1, m - 1, r) for u, m, r in ROWS
    )


def test_submission_is_single_file_overwritten_on_rerun(run, files, tmp_path):
    submission_path = tmp_path / "hand-in" / "submission.csv"
    result_pdf = (
        run(f"hand-in {submission_path} {{task}}", tmp_path)
        .toPandas()
        .sort_values("line_no")
    )
    written_pdf = pd.read_csv(submission_path, float_precision="round_trip")
    assert list(written_pdf.Id) == list(result_pdf.id) == IDS
    assert list(written_pdf.Prediction) == list(result_pdf.prediction)
    assert list(result_pdf.line_no) == list(range(2, 2 + len(IDS)))

    (tmp_path / "weights.csv").write_text("model,weight\nglobal_mean,1")
    blend_args = f"--weights {tmp_path}/weights.csv --models global_mean"
    run(f"predict {{task}} {blend_args} --file {submission_path}", tmp_path)
    assert list(submission_path.parent.iterdir()) == [submission_path]
    assert (
        list(pd.read_csv(submission_path).Id) == IDS
        and pd.read_csv(submission_path).Prediction.nunique() == 1
    )
    with pytest.raises(ValueError, match="overwrite"):
        run(f"hand-in {files}/train.csv {{task}}", tmp_path)


def test_description_uniquely_identifies_model():
    baseline = STANDARD_MODELS["baseline"]
    assert baseline.describe() != baseline.rescaled().describe()
    assert all(model.is_described for model in STANDARD_MODELS.values())
    assert not Model(lambda training, pairs: pairs).is_described


def test_stored_models_rerun_only_with_redo_flag(run, tmp_path):
    command = (
        "cross-validate --ratings {files}/train.csv --folds 2 --models global_mean"
    )
    for flag, n_versions in (("", 1), ("", 1), ("--redo", 2)):
        run(f"{command} {flag}", tmp_path)
        assert (
            len(list(tmp_path.glob("fold_store/*/model=global_mean/v*"))) == n_versions
        )


def test_blend_excludes_incomplete_pairs_from_submission(run, tmp_path, caplog):
    (tmp_path / "means.csv").write_text("User,Movie,Rating\n5,1,4.0\n")
    stored_args = f"--stored outside={{files}}/outside.csv --stored user_mean={tmp_path}/means.csv"
    command = f"blend --weights {{files}}/weights.csv {stored_args} --stored extra={tmp_path}/means.csv"
    with caplog.at_level(logging.WARNING):
        result_df = run(command, tmp_path)
    assert sorted(result_df.collect()) == [("r5_c1", 2, 4.0), ("r6_c6", 1, None)]
    assert read_csv(tmp_path / "submission").to_numpy().tolist() == [["r5_c1", 4.0]]
    assert "extra" in caplog.text and "1 pairs lack a model" in caplog.text


def test_merge_is_idempotent(spark, run, tmp_path):
    (tmp_path / "new.csv").write_text("r1_c1,5\nr1_c2,3\nr2_c1,4\n")
    ingest.seed_rating_table(
        make_df(spark, [(1, 1, 2), (1, 2, 3), (1, 3, 1)]), str(tmp_path)
    )
    first_df, second_df = (
        run(f"prepare merge --ratings {tmp_path}/new.csv", tmp_path) for _ in range(2)
    )
    assert collect_by_pair(first_df, "rating", "previous_rating", "change") == {
        (1, 1): (5, 2, "updated"),
        (1, 2): (3, 3, "confirmed"),
        (1, 3): (1, 1, "untouched"),
        (2, 1): (4, None, "inserted"),
    }
    merged = collect_by_pair(first_df, "rating")
    assert (
        collect_by_pair(second_df, "rating")
        == collect_by_pair(second_df, "previous_rating")
        == merged
    )


def test_rescale_outputs_reconstruct_original_ratings(run, tmp_path):
    result_pdf = run("prepare rescale --ratings {files}/train.csv", tmp_path).toPandas()
    restored = dict(zip(result_pdf.id, result_pdf.prediction + result_pdf.deviation))
    assert restored == pytest.approx(
        {f"r{user}_c{movie}": rating for user, movie, rating in ROWS}
    )
    assert (
        np.ptp(
            result_pdf.groupby(result_pdf.id.str.split("_").str[0]).prediction.mean()
        )
        < 1e-12
    )


def test_trial_sets_keep_and_reindex_most_frequent_ids(run, tmp_path):
    result_pdf = run(
        "prepare trial-sets --ratings {files}/train.csv", tmp_path
    ).toPandas()
    top_ten_pdf = result_pdf[result_pdf.n == 10].set_index("id")
    assert top_ten_pdf.user_id.nunique() == top_ten_pdf.movie_id.nunique() == 10
    assert (top_ten_pdf.user_id["r1_c1"], top_ten_pdf.movie_id["r1_c1"]) == (0, 0)
    assert (
        dict(read_csv(tmp_path / "trial_sets", "n=10/*.csv").to_numpy())
        == top_ten_pdf.rating.to_dict()
    )
    assert (result_pdf.n == 1000).sum() == len(ROWS)


def test_stretch_deduplicates_pairs_keeping_last_row(run, tmp_path):
    (tmp_path / "run.csv").write_text(
        "Id,Prediction\nr1_c1,3\nr01_c1,5\nr2_c1,1\nr3_c1 ,2\n"
    )
    result_pdf = run(
        f"stretch --submission mine={tmp_path}/run.csv", tmp_path
    ).toPandas()
    assert dict(zip(result_pdf.id, result_pdf.prediction)) == pytest.approx(
        {"r1_c1": 5, "r2_c1": 0.6}
    )


def test_submissions_are_validated_and_compared(run, tmp_path):
    (tmp_path / "a.csv").write_text("Id,Prediction\nr5_c1,3\nr5_c1,6\nr9_c9,2\nr5,1\n")
    (tmp_path / "b.csv").write_text("Id,Prediction\nr5_c1,4.5\n")
    first_arg, second_arg = (
        f"--submission {name}={tmp_path}/{name}.csv" for name in "ab"
    )
    validation_df = run(
        f"check {first_arg} --template {{files}}/template.csv", tmp_path
    )
    assert validation_df.collect() == [("a", 4, 1, 0, 1, 2, 1, 1, len(IDS) - 1)]
    comparison_df = run(f"compare {first_arg} {second_arg}", tmp_path)
    assert comparison_df.collect() == [("a", "b", 1, 1, 0, 1.5, 1.5, 1.5)]


def test_saved_model_can_be_reused_in_blend(run, tmp_path):
    assert run("save-model user_mean {task}", tmp_path).count() == len(IDS)
    stored_arg = f"--stored user_mean={tmp_path}/predictions/user_mean"
    command = "blend --weights {files}/weights.csv --stored outside={files}/outside.csv"
    (row,) = run(f"{command} {stored_arg}", tmp_path).dropna().collect()
    assert (row.id, row.prediction) == ("r5_c1", pytest.approx(0.75 * MEAN + 0.5 * 2))


def test_rating_files_are_ingested_as_queryable_tables(run, tmp_path):
    run("prepare tables --ratings {files}/train.csv", tmp_path)
    summary = run(
        f"query rating_matrix_summary --data {tmp_path}/tables", tmp_path
    ).first()
    assert (summary.n_rows, summary.n_ratings) == (len(ROWS) + 1, len(ROWS))
    assert summary.mean_rating == pytest.approx(MEAN)


def test_each_stream_processes_available_input(run, tmp_path):
    tables = {
        "ratings": [(1, 1, 2, 4, datetime(2024, 3, 1, 12))],
        "user_factors": [(1, [1.0] * 8)],
        "movie_factors": [(2, [0.25] * 8)],
        "stored_predictions": [(1, "user_mean", 1, 2, 4.0), (2, "outside", 1, 2, 1.0)],
    }
    data_dir = write_tables(tmp_path, tables)
    (tmp_path / "lines.csv").write_text('line_id,file_name,line\n7,a.csv,"r1_c2,4"\n')
    (tmp_path / "plain.csv").write_text("Id,Prediction\nr1_c2,3\n")
    expected = {
        f"ratings --line-log --inbox {data_dir}/lines*": (1, 2, 4, 7, 1),
        f"deviations --inbox {data_dir}/ratings*": (1, 1, 4, 0),
        f"errors --inbox {data_dir}/ratings* --data {data_dir}": (
            date(2024, 3, 1),
            1,
            1,
            2,
            2,
        ),
        f"answers --inbox {data_dir}/plain* --data {data_dir}": ("r1_c2", 2, "factors"),
        f"blend --inbox {data_dir}/stored* --weights {{files}}/weights.csv": (
            1,
            2,
            3.5,
            2,
        ),
    }
    results = collect_all(
        {
            command: partial(run, f"stream-{command}", tmp_path / "out" / command[:5])
            for command in expected
        }
    )
    for command, expected_row in expected.items():
        assert [
            tuple(row.values()) for row in results[command].result().to_pylist()
        ] == [expected_row]


def test_every_command_and_named_query_is_documented():
    root = Path(__file__).parent.parent
    docs_text = "".join(
        path.read_text() for path in [root / "README.md", *root.glob("docs/*.md")]
    )
    names = [*cli.QUERIES, *cli.PREPARE_JOBS, *cli.SUBMIT_JOBS, *cli.TUNING_JOBS]
    assert [name for name in names if f"{name}`" not in docs_text] == []


def test_named_query_result_is_written_to_parquet(spark, run, small_dir, tmp_path):
    result_df = run(f"query kfold_equal --data {small_dir}", tmp_path)
    assert_same_table(
        spark.read.parquet(f"{tmp_path}/files/v00001"), result_df.toArrow()
    )
