"""Run a batch job on rating files, a streaming job on incoming files, or a named table query."""

from __future__ import annotations

import inspect
import json
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Mapping, Sequence
from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession

from starcast import scratch
from starcast.jobs import ensemble, ingest, outside_folds, recipes, submit, tuning
from starcast.models.factor_store import FactorStore
from starcast.models.registry import STANDARD_MODELS, Model, configure_models
from starcast.operators import submissions
from starcast.operators.keyed import create_small_df
from starcast.plans.catalogue import QUERIES
from starcast.plans.inputs import load_saved_factors, load_full_training_set
from starcast.session import build_session
from starcast.sources import arrivals, csv_files, lines
from starcast.sources.filesystem import qualify_path
from starcast.sources.prediction_files import read_predictions
from starcast.sources.versioned import resolve_latest_version, write_table
from starcast.streaming import predictions as prediction_streams
from starcast.streaming import ratings as rating_streams
from starcast.streaming.sinks import Outputs, RunningJob

PREPARE_JOBS = {
    "ingest": ingest.ingest_ratings,
    "merge": ingest.merge_delivery,
    "rescale": ingest.export_rescaled_ratings,
    "tables": ingest.export_tables,
    "trial-sets": ingest.export_trial_sets,
    "zero-based": ingest.export_zero_based,
}
SUBMIT_JOBS = {
    "means": submit.submit_means,
    "sgd-with-mean": submit.submit_sgd_with_mean,
    "als-rescaled": submit.submit_rescaled_als,
    "movie-neighbours": submit.submit_movie_neighbours,
    "pareto-neighbours": submit.submit_pareto_neighbours,
    "grid-blend": ensemble.submit_grid_blend,
}
TUNING_JOBS = {
    "als": tuning.tune_als,
    "als-penalty": tuning.cross_validate_als,
    "ridge": tuning.tune_ridge,
    "sgd": tuning.tune_sgd,
}

Job = Callable[[SparkSession, Namespace], DataFrame]

_STANDARD = "standard"
_MAX_DISPLAY_ROWS = 40


def main(argv: Sequence[str] | None = None) -> None:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    with build_session(options.master, dict(options.conf)) as spark:
        try:
            options.run(spark, options).show(_MAX_DISPLAY_ROWS, truncate=40)
        finally:
            scratch.release(spark)


def build_parser() -> ArgumentParser:
    """Build the CLI parser. Each subcommand sets ``run`` to its ``(spark, options)`` handler."""
    parser = ArgumentParser(prog="starcast", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    key_value = {
        "type": _parse_assignment,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
    }
    flag_specs = {
        "--ratings": {
            "required": True,
            "help": "Id,Prediction rating file, or a folder of them",
        },
        "--template": {
            "required": True,
            "help": "Id,Prediction file of the pairs to predict",
        },
        "--line-log": {
            "action": "store_true",
            "help": "inputs are line_id,file_name,line files",
        },
        "--weights": {"required": True, "help": f"model,weight file, or '{_STANDARD}'"},
        "--stored": {**key_value, "help": "a model and its User,Movie,Rating file"},
        "--submission": {
            **key_value,
            "required": True,
            "help": "a run and its submission",
        },
        "--models": {"nargs": "+", "choices": STANDARD_MODELS, "metavar": "MODEL"},
        "--set": {
            **key_value,
            "help": "a model's parameter, such as als.size=4 or knn_item.k=80",
        },
        "--settings": {
            "help": "model,parameter,value file, such as a tuning job writes"
        },
        "--skip-unweighted": {
            "action": "store_true",
            "help": "do not run models of weight 0",
        },
        "--grid": {
            **key_value,
            "help": "the values to try for a model, such as als=2,4,8",
        },
        "--keep": {
            "type": int,
            "default": 13,
            "help": "how many models stay in the blend",
        },
        "--fold-files": {"help": "folder of outside models' files <model>/<fold>.csv"},
        "--members": {
            "nargs": "+",
            "metavar": "MODEL",
            "help": "the models to fit; else all",
        },
        "--folds": {"type": int, "default": 5},
        "--redo": {
            "action": "store_true",
            "help": "also run the models that are already stored",
        },
        "--inbox": {"required": True, "help": "folder in which new files arrive"},
        "--interval": {
            "help": "keep running at this pace, such as '1 minute'; else catch up once"
        },
        "--data": {"required": True, "help": "folder of Parquet tables"},
        "--factors": {
            "help": "store of publish-factors to use, not the factor tables of --data"
        },
        "--file": {
            "help": "also write the submission as this one file, replacing an earlier one"
        },
        "--model": {
            "default": "baseline",
            "choices": STANDARD_MODELS,
            "metavar": "MODEL",
        },
        "--out": {
            "required": True,
            "help": "folder for the outputs; nothing is overwritten",
        },
        "--master": {"help": "Spark master, if it is not set already"},
        "--conf": {**key_value, "help": "a Spark setting"},
    }

    def add_command(
        name: str, job: Job, *flags: str, choices: Sequence[str] = ()
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(
            run=_with_single_file_output(job) if "--file" in flags else job
        )
        if choices:
            subparser.add_argument(
                "name", choices=choices, metavar="NAME", help=", ".join(choices)
            )
        for flag in (*flags, "--out", "--master", "--conf"):
            subparser.add_argument(flag, **flag_specs[flag])
        return subparser

    rating_flags = ("--ratings", "--line-log")
    stream_flags = ("--inbox", "--interval")
    task_flags = (*rating_flags, "--template")
    param_flags = ("--set", "--settings")
    model_flags = ("--models", *param_flags)
    cv_flags = (*model_flags, "--folds")
    blend_flags = ("--weights", "--stored", "--file")
    add_command(
        "predict",
        _predict,
        *task_flags,
        *model_flags,
        *blend_flags,
        "--skip-unweighted",
    )
    hand_in_parser = add_command(
        "hand-in", _train_and_submit, *task_flags, "--model", *param_flags
    )
    hand_in_parser.add_argument(
        "path", metavar="FILE", help="the file to write or replace"
    )
    add_command(
        "cross-validate",
        _cross_validate,
        *rating_flags,
        *cv_flags,
        "--redo",
        "--fold-files",
    )
    add_command("prune-blend", _prune_blend, *task_flags, *cv_flags, "--keep", "--file")
    add_command("tune-blend", _tune_blend, *task_flags, *cv_flags, "--grid", "--file")
    add_command(
        "fit-fold-files", _fit_fold_files, *rating_flags, "--fold-files", "--members"
    )
    add_command(
        "save-model",
        _save_model,
        *task_flags,
        *param_flags,
        choices=list(STANDARD_MODELS),
    )
    add_command("blend", _blend, *blend_flags)
    add_command("submit", _submit, *task_flags, choices=list(SUBMIT_JOBS))
    add_command("tune", _tune, *task_flags, "--file", choices=list(TUNING_JOBS))
    add_command("prepare", _prepare, *rating_flags, choices=list(PREPARE_JOBS))
    add_command("stretch", _stretch_submissions, "--submission")
    add_command(
        "check", _validate_submissions, "--submission", "--template", "--line-log"
    )
    add_command("compare", _compare_submissions, "--submission")
    add_command("publish-factors", _publish_factors, "--data")
    add_command("stream-ratings", _stream_ratings, *stream_flags, "--line-log")
    add_command("stream-deviations", _stream_deviations, *stream_flags)
    add_command("stream-errors", _stream_errors, *stream_flags, "--data", "--factors")
    add_command(
        "stream-answers",
        _stream_predictions,
        *stream_flags,
        "--line-log",
        "--data",
        "--factors",
    )
    add_command("stream-blend", _stream_blend, *stream_flags, "--weights")
    add_command("query", _run_query, "--data", choices=sorted(QUERIES))
    return parser


def _predict(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run the models, blend them with the given weights and write the submission."""
    weights = _load_weights(spark, options)
    stored_paths = dict(options.stored)
    defaults = [
        name
        for name in STANDARD_MODELS
        if name in {*ensemble.PREDICTED_MODELS, *weights}
    ]
    models_to_train = [
        name for name in options.models or defaults if name not in stored_paths
    ]
    return ensemble.predict_and_blend(
        *_load_task_args(spark, options),
        weights=weights,
        models=_configure_models(spark, options, STANDARD_MODELS, models_to_train),
        stored=read_predictions(spark, stored_paths, options.out),
        skip_unweighted=options.skip_unweighted,
    )


def _train_and_submit(spark: SparkSession, options: Namespace) -> DataFrame:
    """Train one model and write its submission as a single sorted CSV file."""
    _validate_output_path(spark, options, options.path)
    (model,) = _configure_models(
        spark, options, STANDARD_MODELS, [options.model]
    ).values()
    return submit.hand_in(*_load_task_args(spark, options), options.path, model)


def _cross_validate(spark: SparkSession, options: Namespace) -> DataFrame:
    """Cross-validate the models, resuming any interrupted run, and fit blend weights."""
    rating_lines = _lines(spark, options, options.ratings)
    models = _select_cv_models(spark, options)
    return ensemble.cross_validate_and_fit(
        rating_lines,
        options.out,
        models,
        options.folds,
        options.redo,
        options.fold_files,
    )


def _prune_blend(spark: SparkSession, options: Namespace) -> DataFrame:
    """Rank the models by ablation and write a submission that blends the top ones."""
    task_args = _load_task_args(spark, options)
    models = _select_cv_models(spark, options)
    return recipes.prune_and_submit(
        *task_args, models, options.keep, options.folds
    ).orderBy("rank")


def _tune_blend(spark: SparkSession, options: Namespace) -> DataFrame:
    """Tune rank, regularization and neighbour count, blend all models and write the submission."""
    grids = {name: list(map(int, values.split(","))) for name, values in options.grid}
    task_args = _load_task_args(spark, options)
    models = _select_cv_models(spark, options)
    return recipes.tune_and_submit(
        *task_args, models, recipes.STANDARD_GRIDS | grids, options.folds
    )


def _fit_fold_files(spark: SparkSession, options: Namespace) -> DataFrame:
    """Load external models' out-of-fold predictions, audit every line and fit blend weights."""
    if not options.fold_files:
        raise ValueError("name the folder of the files with --fold-files")
    ratings = ingest.ingest_ratings(
        _lines(spark, options, options.ratings), options.out
    )
    return outside_folds.fit_on_fold_files(
        options.fold_files, ratings, options.out, options.members
    )


def _save_model(spark: SparkSession, options: Namespace) -> DataFrame:
    """Train one model and save its predictions for later blends."""
    (model,) = _configure_models(
        spark, options, STANDARD_MODELS, [options.name]
    ).values()
    return ensemble.save_model_predictions(
        *_load_task_args(spark, options), options.name, model
    )


def _blend(spark: SparkSession, options: Namespace) -> DataFrame:
    """Blend saved model outputs into a submission without training."""
    predictions = read_predictions(spark, dict(options.stored), options.out)
    return ensemble.submit_blend(
        predictions, _load_weights(spark, options), options.out
    )


def _submit(spark: SparkSession, options: Namespace) -> DataFrame:
    """Write a submission using the selected method."""
    return SUBMIT_JOBS[options.name](*_load_task_args(spark, options))


def _tune(spark: SparkSession, options: Namespace) -> DataFrame:
    """Tune the hyperparameters of a factor model and write the submission."""
    return TUNING_JOBS[options.name](*_load_task_args(spark, options)).orderBy(
        "is_best", ascending=False
    )


def _prepare(spark: SparkSession, options: Namespace) -> DataFrame:
    """Convert rating files into tables and auxiliary files."""
    return PREPARE_JOBS[options.name](
        _lines(spark, options, options.ratings), options.out
    )


def _stretch_submissions(spark: SparkSession, options: Namespace) -> DataFrame:
    """Scale the predictions of existing submissions away from their mean."""
    submission_rows = csv_files.read_runs(spark, dict(options.submission))
    return submit.submit_stretched(submission_rows, options.out)


def _validate_submissions(spark: SparkSession, options: Namespace) -> DataFrame:
    """Validate submissions against the template before they are submitted."""
    submission_rows = csv_files.read_runs(spark, dict(options.submission))
    template = lines.judge_template_lines(_lines(spark, options, options.template))
    report = submissions.check(submission_rows, lines.wanted_pairs(template))
    return write_table(report, f"{options.out}/submission_check")


def _compare_submissions(spark: SparkSession, options: Namespace) -> DataFrame:
    """Report how much the predictions differ between submissions."""
    entries = submissions.parse_submission_entries(
        csv_files.read_runs(spark, dict(options.submission))
    )
    return write_table(submissions.compare(entries), f"{options.out}/comparison")


def _publish_factors(spark: SparkSession, options: Namespace) -> DataFrame:
    """Publish the factor model bucketed by id, for point lookups from streaming jobs."""
    store = FactorStore.publish(load_saved_factors(spark, options.data), options.out)
    table_stats = [
        (table.key, table.all_rows().count(), table.n_buckets) for table in store.tables
    ]
    return create_small_df(
        spark, table_stats, "key string, n_vectors bigint, n_buckets int"
    )


def _stream_ratings(spark: SparkSession, options: Namespace) -> DataFrame:
    """Update the ratings table as rating files arrive."""
    stream_df = _read_line_stream(spark, options)
    return _run_stream(options, rating_streams.keep_rating_table, stream_df)


def _stream_deviations(spark: SparkSession, options: Namespace) -> DataFrame:
    """Update per-user means and deviations as Parquet files of ratings arrive."""
    stream_df = arrivals.stream_table(spark, options.inbox, "ratings")
    return _run_stream(options, rating_streams.keep_user_deviations, stream_df)


def _stream_errors(spark: SparkSession, options: Namespace) -> DataFrame:
    """Monitor the saved factor model's daily error as Parquet files of ratings arrive."""
    stream_df = arrivals.stream_table(spark, options.inbox, "ratings")
    factor_store = _publish_factor_store(spark, options)
    return _run_stream(
        options, rating_streams.watch_daily_error, stream_df, factor_store
    )


def _stream_predictions(spark: SparkSession, options: Namespace) -> DataFrame:
    """Score incoming files of user-movie pairs with the saved factor model."""
    stream_df = _read_line_stream(spark, options)
    model_args = _publish_factor_store(spark, options), load_full_training_set(
        spark, options.data
    )
    return _run_stream(
        options, prediction_streams.answer_requests, stream_df, *model_args
    )


def _stream_blend(spark: SparkSession, options: Namespace) -> DataFrame:
    """Blend Parquet files of model predictions as they arrive."""
    stream_df = arrivals.stream_table(spark, options.inbox, "stored_predictions")
    return _run_stream(
        options, prediction_streams.keep_blend, stream_df, _load_weights(spark, options)
    )


def _run_query(spark: SparkSession, options: Namespace) -> DataFrame:
    """Run a named query and store its result as Parquet."""
    query = QUERIES[options.name]
    accepts_out_dir = "out_dir" in inspect.signature(query).parameters
    query_kwargs = {"out_dir": f"{options.out}/files"} if accepts_out_dir else {}
    result = query(spark, resolve_latest_version(spark, options.data), **query_kwargs)
    return write_table(result, f"{options.out}/result")


def _with_single_file_output(job: Job) -> Job:
    def wrapper(spark: SparkSession, options: Namespace) -> DataFrame:
        if not options.file:
            return job(spark, options)
        _validate_output_path(spark, options, options.file)
        result = job(spark, options)
        submission = csv_files.read_submission(spark, f"{options.out}/submission")
        csv_files.write_submission_file(submission, options.file)
        return result

    return wrapper


def _validate_output_path(spark: SparkSession, options: Namespace, path: str) -> None:
    """Reject an output path that is an input file or lies inside an input directory.

    Submissions share the input format, so a misplaced one would later be read as input.
    """
    output_path = PurePosixPath(qualify_path(spark, path))
    for input_path in filter(None, map(vars(options).get, ("ratings", "template"))):
        if output_path.is_relative_to(qualify_path(spark, input_path)):
            raise ValueError(f"{path} would overwrite or join the input {input_path}")


def _publish_factor_store(spark: SparkSession, options: Namespace) -> FactorStore:
    if options.factors:
        return FactorStore(spark, options.factors)
    store_dir = scratch.new_folder(spark, "factor-store")
    return FactorStore.publish(load_saved_factors(spark, options.data), store_dir)


def _run_stream(
    options: Namespace, start_job: Callable[..., RunningJob], *inputs: object
) -> DataFrame:
    job = start_job(*inputs, Outputs(options.out, options.interval))
    job.wait()
    return job.result()


def _select_cv_models(spark: SparkSession, options: Namespace) -> dict[str, Model]:
    registry = ensemble.VALIDATED_MODELS
    return _configure_models(spark, options, registry, options.models or list(registry))


def _configure_models(
    spark: SparkSession,
    options: Namespace,
    registry: Mapping[str, Model],
    names: Sequence[str],
) -> dict[str, Model]:
    """Configure the named models from the settings file, with ``--set`` taking precedence."""
    settings = (
        csv_files.read_settings(spark, options.settings) if options.settings else {}
    )
    for key, raw_value in options.set:
        model, _, parameter = key.partition(".")
        try:
            value = json.loads(raw_value)
        except json.JSONDecodeError:
            value = raw_value
        settings.setdefault(model, {})[parameter] = value
    if unknown := sorted(settings.keys() - registry.keys()):
        raise ValueError(f"parameters are set for unknown models: {', '.join(unknown)}")
    return configure_models({name: registry[name] for name in names}, settings)


def _read_line_stream(spark: SparkSession, options: Namespace) -> DataFrame:
    read_stream = (
        arrivals.stream_line_log if options.line_log else arrivals.stream_plain_files
    )
    return read_stream(spark, options.inbox)


def _load_weights(spark: SparkSession, options: Namespace) -> dict[str, float]:
    if options.weights == _STANDARD:
        return ensemble.STANDARD_WEIGHTS
    return csv_files.read_weights(spark, options.weights)


def _load_task_args(
    spark: SparkSession, options: Namespace
) -> tuple[DataFrame, DataFrame, str]:
    paths = (options.ratings, options.template)
    return *(_lines(spark, options, path) for path in paths), options.out


def _lines(spark: SparkSession, options: Namespace, path: str) -> DataFrame:
    return (lines.read_line_log if options.line_log else lines.read_plain_files)(
        spark, path
    )


def _parse_assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not (name and separator):
        raise ArgumentTypeError(f"{text!r} is not of the form NAME=VALUE")
    return name, value
