"""Test that small lookup tables are broadcast so joins avoid shuffling document text."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import expr

from starcast.llm import tables


@pytest.mark.parametrize(
    "value",
    [
        "repeat('x', {})",
        "array(struct(array_repeat(1, {})), NULL)",
        "map(1, repeat('x', {}))",
    ],
)
@pytest.mark.parametrize(("length", "is_broadcast"), [(10, True), (10_000, False)])
def test_broadcast_depends_on_byte_size_not_row_count(
    spark, monkeypatch, capsys, value, length, is_broadcast
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", 10_000)
    lookup_df = spark.range(2).selectExpr(
        "nullif(id, 0) AS key", f"{value.format(length)} AS value"
    )
    joined_df = tables.attach(
        spark.range(3), tables.stored(lookup_df, "side"), key=expr("nullif(id, 0)")
    )
    joined_df.explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_broadcast
    actual = sorted((row.id, row.value is not None) for row in joined_df.collect())
    assert actual == [(0, True), (1, True), (2, False)]
