"""Test which rows are shuffled for dominance checks in the Pareto search for heavy users."""

from __future__ import annotations

from starcast.operators.neighbours import pareto


def test_dominated_profiles_are_keyed_by_representative_id(spark):
    profiles = {1: {7: 5, 8: 3}, 2: {7: 4, 8: 3}, 3: {7: 1, 8: 4}, 4: {8: 4}}
    rows = [
        (0, other, link, closeness, len(profile), sum(profile.values()))
        for other, profile in profiles.items()
        for link, closeness in profile.items()
    ]
    cells_df = spark.createDataFrame(
        rows, ["entity", "other", "link", "close", "n_shared", "total"]
    )
    assert sorted(pareto._dominated_profiles(cells_df, 2).collect()) == [(0, 2), (0, 4)]


def test_candidate_missing_a_movie_is_pruned_before_comparison(spark):
    bitmasks = [0b011, 0b101, 0b111, 0b001 - 2**63, 0b111 - 2**63]
    rows = [(0, 0, other, 1, other, bitmask) for other, bitmask in enumerate(bitmasks)]
    cells_df = spark.createDataFrame(
        rows, ["entity", "link", "other", "close", "total", "summary"]
    )
    comparisons_df = pareto.salted_comparisons(cells_df, cells_df, 2).select(
        "other", "rival"
    )
    assert sorted(comparisons_df.collect()) == [
        (0, 2),
        (0, 4),
        (1, 2),
        (1, 4),
        (2, 4),
        (3, 4),
    ]
