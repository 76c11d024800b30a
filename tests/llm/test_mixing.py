"""Test histogram-based source mixing against a reference that sorts each source by position."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from starcast.llm import mixing, queries
from starcast.operators.keyed import create_small_df
from tests.llm.corpus import documents, read_rows, with_conflicting_columns

WEIGHTS_SCHEMA = "source string, weight double"


def reference_targets(sizes: dict, weights: dict, budget: float) -> dict:
    targets = {}
    while remaining := [source for source in sizes if source not in targets]:
        scale = (budget - sum(targets.values())) / sum(
            weights[source] for source in remaining
        )
        uncapped = {source: scale * weights[source] for source in remaining}
        capped = {
            source: 3 * sizes[source]
            for source in remaining
            if uncapped[source] > 3 * sizes[source]
        }
        targets |= capped or uncapped
    return targets


def reference_copy_counts(rows: list) -> dict:
    epochs, remainder = divmod(rows[0].target, rows[0].source_size)
    copies = {}
    for row in sorted(rows, key=lambda row: row.position):
        copies[row.doc_id] = epochs + (2 * remainder >= row.size)
        remainder -= row.size
    return copies


def test_nested_budgets_match_sort_based_reference(spark):
    rng = random.Random(0)
    sources = ["hot"] * 6000 + ["b"] * 900 + [None] * 700 + ["Z"] * 20
    rows = [
        (n, "w " * rng.randint(1, 30), None, source) for n, source in enumerate(sources)
    ]
    measured_df = mixing.measure(documents(spark, rows))
    plan = mixing.plan_mix(
        measured_df, mixing.cyclic_weights(measured_df, (1, 2, 3)), (0.1, 0.4, 1.0)
    )
    groups, sizes = defaultdict(list), Counter()
    for row in mixing.count_copies(measured_df, plan).collect():
        groups[row.share, row.source].append(row)
    for _, text, _, source in rows:
        sizes[source] += len(text.split())

    copies = defaultdict(list)
    for (share, source), group in sorted(groups.items(), key=lambda item: item[0][0]):
        targets = reference_targets(
            sizes, {"Z": 1, "b": 2, "hot": 3, None: 1}, share * sizes.total()
        )
        assert group[0].target == pytest.approx(targets[source])
        assert {row.doc_id: row.copies for row in group} == reference_copy_counts(group)
        assert sum(row.size * row.copies for row in group) == pytest.approx(
            targets[source], abs=15
        )
        for row in group:
            copies[row.doc_id].append(row.copies)
    assert len(copies) == len(rows) and all(
        counts == sorted(counts) for counts in copies.values()
    )


def test_handles_edge_case_rows_and_weights(spark):
    rows = [
        *[(1, "a b", None, "x")] * 2,
        *[
            (2, None, None, "x"),
            (None, "a\x0bb\xa0c", None, None),
            (3, "", None, "wordless"),
        ],
        (4, "w " * 500_000, None, "unweighted"),
    ]
    df = with_conflicting_columns(documents(spark, rows))
    weights = [
        ("x", 1.0),
        ("x", 1.0),
        (None, 1.0),
        ("wordless", 1.0),
        ("gone", 5.0),
        ("x", None),
    ]
    measured_df = mixing.measure(df)
    assert sorted(row.size for row in measured_df.collect()) == [0, 0, 2, 2, 2, 500_000]
    mixed_df = mixing.apply_mix(
        df,
        mixing.plan_mix(measured_df, create_small_df(spark, weights, WEIGHTS_SCHEMA)),
    )
    assert mixed_df.columns == df.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == {1: 6, 2: 3, None: 3}


def test_empty_input_returns_empty_mix(spark):
    empty_df = documents(spark, [])
    assert (
        mixing.apply_mix(
            empty_df, queries.plan_standard_mix(mixing.measure(empty_df))
        ).count()
        == 0
    )


def test_each_source_in_sample_data_is_close_to_its_target(spark, medium_dir):
    sizes = Counter()
    max_doc_sizes = Counter()
    sampled_sizes = Counter()
    for row in read_rows(medium_dir, "documents"):
        sizes[row["source"]] += len(row["text"].encode().split())
    weights = {source: 1 + index % 3 for index, source in enumerate(sorted(sizes))}
    targets = reference_targets(sizes, weights, sizes.total())
    for row in queries.source_mix(spark, medium_dir).collect():
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken in [row.size * copies for copies in range(4)]
        sampled_sizes[row.source] += row.taken
        max_doc_sizes[row.source] = max(max_doc_sizes[row.source], row.size)
    assert all(
        abs(sampled_sizes[source] - targets[source]) <= max_doc_sizes[source] / 2
        for source in sizes
    )
