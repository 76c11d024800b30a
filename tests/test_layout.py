"""Test the worker memory and disk usage of iterative training."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pyarrow as pa

from starcast import scratch
from starcast.models import layout
from starcast.models.stratified import descend
from starcast.models.synchronous import DescentSettings, Field, fit_full_batch
from starcast.models.training import Training, shared_while_used
from tests.disk import labels, track_stored_tables
from tests.tables import make_df, make_low_rank_ratings
from tests.test_factor_models import assert_same_vectors, make_schedule, vectors_of


def test_large_parameters_are_checkpointed_earlier_with_same_result(spark, monkeypatch):
    training = Training(make_df(spark, make_low_rank_ratings(40, 20, density=0.3)))
    schedule = make_schedule(passes=3, step=0.05)
    stored_tables = track_stored_tables(monkeypatch)
    (baseline_fit,) = descend(training, [schedule])
    assert labels(stored_tables).count("mail") == 1

    stored_tables.clear()
    monkeypatch.setattr(scratch, "SHUFFLE_BYTES_PER_CORE", 1)
    (checkpointed_fit,) = descend(training, [schedule])
    assert labels(stored_tables).count("mail") == 2 and "mail" not in labels(
        stored_tables, only_left=True
    )
    for actual, expected in zip(checkpointed_fit, baseline_fit):
        assert_same_vectors(vectors_of(actual), vectors_of(expected), atol=0)


def test_large_gradient_sums_are_checkpointed_every_epoch(spark, monkeypatch):
    rows = make_low_rank_ratings(20, 10, density=0.3)
    stored_tables = track_stored_tables(monkeypatch)
    monkeypatch.setattr(scratch, "SHUFFLE_BYTES_PER_CORE", 1)
    settings = DescentSettings(
        1, [0.1], lambda _, ids: np.ones((len(ids), 2)), intercept=3.0
    )
    fit_full_batch(
        make_df(spark, rows), len(rows), [Field("user_id"), Field("movie_id")], settings
    )
    assert labels(stored_tables).count("mail") == 2


def test_message_serialization_does_not_leak_memory():
    vectors = np.ones(1 << 17)
    layout._packed([(0, 0, vectors)])
    tracemalloc.start()
    try:
        for _ in range(20):
            layout._packed([(0, 0, vectors)])
        retained_bytes, _ = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert retained_bytes < vectors.nbytes


def test_chunked_messages_are_reassembled_in_any_row_order(monkeypatch):
    monkeypatch.setattr(layout, "_ROW_BYTES", 7)
    payloads = {3: list(range(40)), 5: "", 9: {"topic": 1.5}}
    rows = layout._packed((0, sender, payload) for sender, payload in payloads.items())
    assert dict(layout._deserialize_rows(rows[::-1])) == payloads


def test_pages_are_built_from_flat_columns_and_stored_in_chunks(spark, monkeypatch):
    plans = []
    original_materialize = layout.materialize_bucketed

    def capture_plan(df, *args):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return original_materialize(df, *args)

    def build_page(_block, _page, *tables):
        return [sorted(table["id"].to_pylist(), key=str) for table in tables], np.ones(
            1 << 17
        )

    monkeypatch.setattr(layout, "materialize_bucketed", capture_plan)
    long_ids_df = spark.range(2).selectExpr(
        f"id + {2**62} AS id", "0 AS block", "0 AS page"
    )
    string_ids_df = spark.range(2).selectExpr(
        "if(id = 0, 'a', NULL) AS id", "0 AS block", "0 AS page"
    )
    block_layout = layout.BlockLayout(2, 1, build_page, long_ids_df, string_ids_df)
    messages_df = block_layout.post(0, lambda _: [])
    pages_df = block_layout.unpack(
        messages_df, 0, lambda page, _: pa.table({"ids": [str(page[0])]}), "ids string"
    )
    expected = {str([[2**62, 2**62 + 1], [None, "a"]]), "[[], []]"}
    assert {row.ids for row in pages_df.collect()} == expected
    assert "struct(" not in plans[0]
    assert block_layout.table.selectExpr("max(length(bytes))").first()[0] <= 1 << 16


def test_rows_are_routed_to_pages_without_partition_columns(spark):
    def build_page(block, page, *tables):
        return [block, page, *(table.to_pydict() for table in tables)]

    ids_df = spark.range(4).selectExpr("id", "id % 2 AS block", "id div 2 AS page")
    names_df = spark.range(1).selectExpr("'a' AS name", "1 AS block", "1 AS page")
    batches = (
        layout.BlockLayout(2, 2, build_page, ids_df, names_df)
        .table.toArrow()
        .to_batches(1)
    )
    assert sorted(layout._load_page(pa.table(batch)) for batch in batches) == [
        [0, 0, {"id": [0]}, {"name": []}],
        [0, 1, {"id": [2]}, {"name": []}],
        [1, 0, {"id": [1]}, {"name": []}],
        [1, 1, {"id": [3]}, {"name": ["a"]}],
    ]


def test_sgd_cleans_up_materialized_ratings(spark, monkeypatch):
    training = Training(make_df(spark, make_low_rank_ratings(20, 10, density=0.3)))
    stored_tables = track_stored_tables(monkeypatch)
    (fitted,) = descend(training, [make_schedule(passes=1, step=0.05)])
    assert "layout" in labels(stored_tables) and "layout" not in labels(
        stored_tables, only_left=True
    )
    assert fitted.users.count() == training.users.count()


def test_shared_resource_is_freed_when_last_reference_is_released(spark):
    training, freed = Training(spark.range(0)), []

    def create_resource(_training):
        return object()

    with shared_while_used(training, create_resource, free=freed.append) as first:
        with shared_while_used(training, create_resource, free=freed.append) as second:
            assert second is first
        assert not freed
    with shared_while_used(training, create_resource, free=freed.append) as third:
        assert freed == [first] and third is not first
