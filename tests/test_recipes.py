"""End-to-end tests for the CLI jobs that run all 30 models, in sequence on a shared output folder."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from starcast import cli
from starcast.models.registry import STANDARD_MODELS
from tests.tables import make_low_rank_ratings

RATINGS = make_low_rank_ratings(60, 30, density=0.5)
SUBMISSION_IDS = [
    f"r{user}_c{movie}" for user, movie in [(5, 1), (7, 2), (0, 77), (99, 3)]
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> Path:
    folder = tmp_path_factory.mktemp("recipes")
    (folder / "train.csv").write_text(
        "".join("r{}_c{},{}\n".format(*row) for row in RATINGS)
    )
    (folder / "template.csv").write_text(
        "".join(f"{pair_id},3\n" for pair_id in SUBMISSION_IDS)
    )
    return folder


@pytest.fixture(scope="module")
def run(spark, folder):
    def run_command(command: str) -> pd.DataFrame:
        argv = f"{command} --ratings {folder}/train.csv --out {folder}".split()
        args = cli.build_parser().parse_args(argv)
        return args.run(spark, args).toPandas()

    return run_command


@pytest.fixture(scope="module")
def validated(run):
    return run("cross-validate --folds 2").set_index("model")


@pytest.fixture(scope="module")
def pruned(run, folder, validated):
    report = run(f"prune-blend --folds 2 --keep 3 --template {folder}/template.csv")
    return (
        report.set_index("model"),
        read_latest_version(folder / "timings"),
        count_model_versions(folder),
    )


@pytest.fixture(scope="module")
def tuned(run, folder, pruned):
    grid_args = "--grid als=2,3 --grid mf_ridge=19,200 --grid knn_item=1,60,70"
    model_args = "--models als als_rescaled mf_ridge knn_item user_mean"
    command = f"tune-blend --folds 2 --template {folder}/template.csv {grid_args} {model_args}"
    return run(command).set_index("model"), read_latest_version(folder / "submission")


def read_latest_version(root: Path) -> pd.DataFrame:
    return pd.concat(map(pd.read_csv, sorted(max(root.glob("v*")).glob("*.csv"))))


def count_model_versions(folder: Path) -> dict[str, int]:
    return {
        name: len(list(folder.glob(f"*/*/model={name}/v*"))) for name in STANDARD_MODELS
    }


def test_cross_validate_covers_all_models_and_blend_has_lowest_rmse(validated):
    assert set(validated.index) == {*STANDARD_MODELS, "blend"} and set(validated.n) == {
        len(RATINGS)
    }
    assert validated.cv_rmse.idxmin() == "blend"
    folds = np.array(RATINGS)[::2, 2], np.array(RATINGS)[1::2, 2]
    fold_rmses = [
        np.sqrt(np.mean((test - train.mean()) ** 2))
        for test, train in (folds, folds[::-1])
    ]
    assert validated.cv_rmse["global_mean"] == pytest.approx(np.mean(fold_rmses))


def test_prune_blend_reuses_stored_predictions_and_trains_only_selected_models(
    validated, pruned
):
    report, timings, version_counts = pruned
    assert list(report["rank"]) == list(range(1, 31)) and set(
        version_counts.values()
    ) == {1}
    assert report.set_rmse.iloc[-1] == pytest.approx(validated.cv_rmse["blend"])
    assert (np.diff(report.set_rmse) < 1e-6).all()
    assert (
        set(timings.model)
        == set(report.index[:3])
        == set(report.index[report.weight != 0])
    )


def test_tune_blend_uses_best_settings_and_recomputes_only_changed_models(
    folder, tuned
):
    report, submission = tuned
    assert (report.setting["mf_ridge"], report.setting["knn_item"]) == (19, 60)
    assert report.setting["als_rescaled"] == report.setting["als"]
    for name in ("als", "mf_ridge", "knn_item"):
        assert report.cv_rmse[name] == pytest.approx(min(report.grid_rmse[name]))
    assert [name for name, n in count_model_versions(folder).items() if n > 1] == [
        "als",
        "als_rescaled",
    ]
    assert sorted(submission.Id) == sorted(SUBMISSION_IDS)


def test_predict_runs_all_models_with_tuned_settings(run, folder, tuned):
    report, submission = tuned
    weights = report.weight.reindex(sorted(STANDARD_MODELS), fill_value=0)
    weights.to_csv(folder / "thirty.csv")
    settings_args = f"--settings {folder}/settings --set fm.passes=5"
    settings_args += " --set als.nonnegative=true --set als_rescaled.nonnegative=true"
    result = run(
        f"predict --template {folder}/template.csv --weights {folder}/thirty.csv {settings_args}"
    )
    member_predictions = np.stack(result.members)
    assert (
        member_predictions.shape == (len(SUBMISSION_IDS), 30)
        and np.isfinite(member_predictions).all()
    )
    assert dict(zip(result.id, result.prediction)) == pytest.approx(
        dict(submission.to_numpy())
    )


def test_blend_includes_external_model_from_fold_files(run, folder, tuned):
    (folder / "outside" / "half").mkdir(parents=True)
    for fold in (0, 1):
        lines = [
            f"{user},{movie},{rating / 2}\n" for user, movie, rating in RATINGS[fold::2]
        ]
        (folder / f"outside/half/{fold}.csv").write_text(
            "".join(["User,Movie,Rating\n", *lines])
        )
    report = run(
        f"cross-validate --folds 2 --models user_mean --fold-files {folder}/outside"
    )
    weights = report.set_index("model").weight.dropna().to_dict()
    assert weights == pytest.approx({"half": 2, "user_mean": 0}, abs=1e-6)
