"""End-to-end tests for the corpus pipeline stages."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from starcast.llm.tables import load, stored
from tests.llm.corpus import documents, make_text, read_rows, with_conflicting_columns


def test_each_stage_processes_previous_stage_output(spark, small_dir):
    high_quality_ids = {
        row["doc_id"] for row in read_rows(small_dir, "labels") if row["quality"]
    }
    texts = [
        row["text"]
        for row in read_rows(small_dir, "documents")
        if row["doc_id"] in high_quality_ids
    ]
    words = [
        word
        for word in " ".join(texts).split()
        if not any(char.isdigit() for char in word)
    ]
    text_a, text_b, long_text = (
        " ".join(part) for part in (words[:900:3], words[1:900:3], words[::2] * 8)
    )
    # Synthetic duplicates, spam and a fake email address.
    injected_rows = [
        *[
            (-9, text_a, None, "rare"),
            (-9, text_a, None, "rare"),
            (-8, text_a),
            (-7, f"{text_a} the end"),
        ],
        *[(-6, f"{text_b} jo@example.org", None, "rare"), (-5, "BUY!! NOW!! " * 90)],
        *[(None, long_text), (-4, None), (-3, "")],
    ]
    docs_df = load(spark, small_dir, "documents").union(documents(spark, injected_rows))
    docs_df = with_conflicting_columns(docs_df)
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        result_df = stored(stage(spark, docs_df, small_dir), name)
        assert name == "bpe" or result_df.dtypes == docs_df.dtypes
        docs_df, outputs[name] = result_df, result_df.collect()
    ids = {name: Counter(row.doc_id for row in rows) for name, rows in outputs.items()}

    assert (
        high_quality_ids | {-9, -8, -7, -6} <= set(ids["quality"])
        and -5 not in ids["quality"]
    )
    assert [ids["near_dedup"][doc_id] for doc_id in (-9, -8, -7, -6)] == [1, 0, 0, 1]
    assert ids["pii"] == ids["near_dedup"] <= ids["quality"]
    masked_row = next(row for row in outputs["pii"] if row.doc_id == -6)
    assert "jo@example.org" not in masked_row.text and masked_row.n_chars == len(
        masked_row.text
    )
    assert set(ids["mixing"]) < set(ids["pii"]) and ids["mixing"][-6] == 3
    assert max(ids["mixing"].values()) == 3 and ids["bpe"] == ids["mixing"]
    assert all(row.n_tokens == len(row.token_ids) for row in outputs["bpe"])


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[1:])
def test_downstream_stages_keep_edge_case_rows(spark, small_dir, name, stage):
    rows = [
        (1, None),
        (2, ""),
        (3, make_text(40_000, 3)),
        (None, make_text(9, 0)),
        *[(4, make_text(9, 4))] * 2,
    ]
    result_df = stage(
        spark, with_conflicting_columns(documents(spark, rows)), small_dir
    )
    expected_copies = 1 if name == "near_dedup" else 2
    id_counts = Counter(row.doc_id for row in result_df.collect())
    assert id_counts == {1: 1, 2: 1, 3: 1, None: 1, 4: expected_copies}


def test_pipeline_handles_empty_corpus(spark, small_dir, tmp_path):
    for name in ("documents", "labels"):
        load(spark, small_dir, name).filter(lit(False)).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
