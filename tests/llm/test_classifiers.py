"""Test the quality and language classifiers using hand-computed values and held-out accuracy."""

from __future__ import annotations

import math
import zlib

import numpy as np
import pyarrow as pa
import pytest

from starcast.llm import language, quality, queries
from starcast.llm.learning import fit_on_sample
from starcast.llm.tables import load
from starcast.operators.keyed import create_small_df
from tests.llm.corpus import documents, make_text, read_rows, with_conflicting_columns

LABELS_SCHEMA = "doc_id bigint, quality int"
EDGE_CASE_ROWS = [
    (None, None),
    (1, ""),
    (1, ""),
    (2, " 12 ?! ́"),
    (3, "the and of " * 100_000),
]


def test_ftrl_updates_match_closed_form():
    config = quality.FtrlConfig(alpha=1, beta=1, l1=0.1, l2=0, passes=1)
    example = np.array([0]), np.array([1.0])
    first_weight = (0.5 - 0.1) / (1 + 0.5)
    assert config.fit([example], [1], 2) == pytest.approx(
        [first_weight, 0, first_weight]
    )

    gradient = 1 / (1 + math.exp(-2 * first_weight)) - 1
    gradient_norm = math.hypot(0.5, gradient)
    second_weight = (0.5 - gradient + (gradient_norm - 0.5) * first_weight - 0.1) / (
        1 + gradient_norm
    )
    assert config.fit([example] * 2, [1, 1], 2) == pytest.approx(
        [second_weight, 0, second_weight]
    )


@pytest.mark.parametrize(
    "features", [quality.ngram_features, language.subword_features]
)
def test_features_are_independent_of_batching(features):
    texts = ["one two two", None, "two", "", "Straße!! x"]
    for text, batched in zip(texts, features(pa.array(texts), 16)):
        (unbatched,) = features(pa.array([text], pa.string()), 16)
        np.testing.assert_array_equal(batched, unbatched)


def test_subwords_do_not_cross_word_boundaries():
    # a, b, <a, ab, b>, <ab, ab>, <ab>
    ((indices, frequencies),) = language.subword_features(pa.array(["Ab, ab ab"]), 20)
    assert len(indices) == 8 and frequencies == pytest.approx(1 / 8)


def test_sample_respects_example_and_char_limits_regardless_of_partitioning(spark):
    docs_df = documents(spark, [(n, "x" * 10) for n in range(50)] * 2)
    labels_df = spark.range(50).selectExpr(
        "id AS doc_id", "id AS label", "-id AS priority"
    )

    def sample_labels(df, max_examples, max_chars):
        return fit_on_sample(
            df, labels_df, lambda _, labels: labels, max_examples, max_chars
        )

    assert sample_labels(docs_df.repartition(7), 4, 1000) == [49, 48, 47, 46]
    assert sample_labels(docs_df, 40, 25) == [49, 48, 47]


def test_quality_model_is_accurate_on_held_out_labels(spark, medium_dir):
    scores = {
        row.doc_id: row for row in queries.quality_scores(spark, medium_dir).collect()
    }
    assert len(scores) == len(read_rows(medium_dir, "documents"))
    for doc_id, row in scores.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    labels = read_rows(medium_dir, "labels")
    for label in (0, 1):
        class_rows = [
            scores[row["doc_id"]] for row in labels if row["quality"] == label
        ]
        assert (
            np.mean([row.predicted == label for row in class_rows if row.held_out])
            > 0.9
        )


def test_held_out_labels_do_not_leak_into_training(spark, small_dir, tmp_path):
    flip_expr = "if(crc32(string(doc_id)) % 4 = 2, 1 - quality, quality) AS quality"
    labels_df = load(spark, small_dir, "labels").selectExpr("doc_id", flip_expr)
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    load(spark, small_dir, "documents").write.parquet(f"{tmp_path}/documents.parquet")
    base_model, flipped_model = (
        queries.train_quality_model(spark, str(folder))
        for folder in (small_dir, tmp_path)
    )
    np.testing.assert_array_equal(base_model.weights, flipped_model.weights)


def test_quality_model_handles_edge_case_rows_and_labels(spark):
    rows = [*EDGE_CASE_ROWS, (4, make_text(40, 0)), (5, "BUY!! " * 40)]
    df = with_conflicting_columns(documents(spark, rows))
    labels = [
        (4, 1),
        (4, 1),
        (5, 0),
        (1, 0),
        (1, 1),
        (2, None),
        (None, 1),
        (3, 7),
        (99, 0),
    ]
    model = quality.train(
        df, with_conflicting_columns(create_small_df(spark, labels, LABELS_SCHEMA))
    )
    scored = quality.score(df, model).collect()
    scores = {row.doc_id: row.score for row in scored}
    assert len(scored) == len(rows) and scores[5] < 0.5 < scores[4]
    assert (
        scores[None]
        == scores[1]
        == pytest.approx(1 / (1 + math.exp(-model.weights[-1])))
    )


def test_empty_training_set_gives_neutral_predictions(spark):
    empty_df = documents(spark, [])
    single_doc_df = documents(spark, [(1, "some words")])
    quality_model = quality.train(empty_df, create_small_df(spark, [], LABELS_SCHEMA))
    assert quality.score(single_doc_df, quality_model).first().score == 0.5
    assert quality.score(empty_df, quality_model).count() == 0
    language_model = language.train(empty_df)
    assert language.detect_language(single_doc_df, language_model).first()[-3:] == (
        "und",
        0.0,
        False,
    )
    assert language.detect_language(empty_df, language_model).count() == 0


def test_language_model_is_accurate_on_held_out_documents(spark, medium_dir):
    true_langs = {
        row["doc_id"]: row["lang"] for row in read_rows(medium_dir, "documents")
    }
    predictions = queries.language_predictions(spark, medium_dir).collect()
    assert len(predictions) == len(true_langs)
    assert (
        np.mean(
            [r.lang_pred == true_langs[r.doc_id] for r in predictions if r.held_out]
        )
        > 0.98
    )


@pytest.mark.parametrize("size", [1, 50])
def test_stratified_sample_selects_lowest_hashes_for_common_and_rare_labels(
    spark, size
):
    label_expr = (
        "CASE WHEN id < 3 THEN 'rare' WHEN id < 90 THEN 'some' ELSE 'most' END AS label"
    )
    labels_df = spark.range(0, 5000, 1, 7).selectExpr("id AS doc_id", label_expr)
    sorted_rows = (
        labels_df.selectExpr("*", "xxhash64(doc_id) AS hash").orderBy("hash").collect()
    )
    expected = [
        (row.doc_id, label, rank)
        for label in ("rare", "some", "most")
        for rank, row in enumerate(
            [row for row in sorted_rows if row.label == label][:size], 1
        )
    ]
    assert sorted(language.sample_per_label(labels_df, size).collect()) == sorted(
        expected
    )


def test_rejects_texts_without_words_or_in_unseen_languages(spark, small_dir):
    train_df = load(spark, small_dir, "documents").union(
        documents(spark, [(-1, None, "en")] * 2)
    )
    test_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_ROWS, (4, "Совсем другой язык")])
    )
    result = language.detect_language(
        test_df, language.train(with_conflicting_columns(train_df))
    ).collect()
    actual = {
        row.doc_id: (row.language, row.confidence, row.accepted) for row in result
    }
    assert len(result) == 6 and actual[None] == actual[1] == actual[2] == (
        "und",
        0.0,
        False,
    )
    assert actual[3][::2] == ("en", True)
    assert actual[4][1] < 0.4 and not actual[4][2]


def test_confidence_is_calibrated_on_short_texts(medium_dir):
    rows = read_rows(medium_dir, "documents")
    train_rows, test_rows = rows[:600], rows[600:]
    model = language.TrainingConfig(precision=0.999).fit(
        pa.array([row["text"] for row in train_rows]),
        [row["lang"] for row in train_rows],
    )
    short_examples = [
        (" ".join(r["text"].split()[-n:]), r["lang"])
        for r in test_rows
        for n in (1, 2, 3)
    ]
    predictions = model.predict(pa.array(text for text, _ in short_examples))
    predicted_langs, confidence, accepted = map(np.array, predictions.flatten())
    is_correct = predicted_langs == np.array(
        [true_lang for _, true_lang in short_examples]
    )
    assert confidence.mean() == pytest.approx(is_correct.mean(), abs=0.03)
    assert is_correct[accepted].mean() > 0.98 > is_correct[~accepted].mean()


@pytest.mark.parametrize("huge_label", ["aa", "en"])
def test_oversized_text_does_not_exhaust_sample_budget(spark, huge_label):
    labels = [huge_label, *["de", "en"] * 200]
    docs_df = documents(
        spark, [(0, "x" * 5_000), *((n, "ten chars.") for n in range(1, len(labels)))]
    )
    label_rows = [(n, label, n) for n, label in enumerate(labels)]
    labels_df = create_small_df(
        spark, label_rows, "doc_id bigint, label string, priority int"
    )
    assert (
        fit_on_sample(docs_df, labels_df, lambda _, sampled: sampled, 1_000, 2_000)
        == ["de", "en"] * 100
    )
