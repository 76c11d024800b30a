"""Test near-duplicate clustering against a brute-force comparison of full shingle sets."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from starcast.llm import dedup, queries, queries_sql
from starcast.llm.components import connected_components
from starcast.llm.minhash import MinHash
from starcast.llm.prefix_filter import group_by_rare_shingles
from starcast.operators.keyed import create_small_df
from tests.comparison import assert_same_table
from tests.llm.corpus import documents, make_text, run_sql, with_conflicting_columns


def shingle_set(text: str | None, width: int) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def brute_force(rows: list[tuple], width: int) -> Counter:
    sets = [shingle_set(text, width) for _, text in rows]
    clusters = [{index} for index in range(len(rows))]
    for left, right in combinations(
        [n for n, row in enumerate(rows) if row[0] is not None], 2
    ):
        if (
            100 * len(sets[left] & sets[right])
            >= 80 * len(sets[left] | sets[right])
            > 0
        ):
            for member in (merged := clusters[left] | clusters[right]):
                clusters[member] = merged
    min_ids = [min(rows[member][0] for member in members) for members in clusters]
    return Counter(
        (row[0], len(shingles), min_id)
        for row, shingles, min_id in zip(rows, sets, min_ids)
    )


def collect_components(table, minhash, **options) -> Counter:
    clusters_df = dedup.find_duplicate_clusters(table, minhash, **options)
    return Counter(
        map(tuple, clusters_df.select("doc_id", "n_shingles", "component_id").collect())
    )


def edited(text: str, n_edits: int, seed: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    chain_words = make_text(400, 1).split()
    long_text = make_text(120_000, 2)
    threshold_words = make_text(104, 3).split()
    return [
        *[(100 - n, " ".join(chain_words[n * 10 : n * 10 + 104])) for n in range(20)],
        *[
            (1, " ".join(threshold_words)),
            (2, " ".join(threshold_words[:84])),
            (3, " ".join(threshold_words[21:])),
        ],
        *[
            (4, None),
            (5, ""),
            (6, ""),
            (7, " \n"),
            (None, "short text"),
            (8, "Short\tTEXT"),
        ],
        *[(9, "short text"), (9, "short text"), (9, "other"), (10, "É"), (11, "é")],
        *[
            (12, "a\x1cb"),
            (13, "a b"),
            (13, "a b"),
            (14, long_text),
            (15, edited(long_text, 500, 0)),
        ],
        *[(16, "la " * 50), (17, "la " * 9)],
    ]


def test_clusters_edge_cases_chains_and_threshold_boundary(spark):
    df = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    expected = brute_force(make_edge_case_rows(), 5)
    assert (
        (2, 80, 1) in expected and (3, 79, 3) in expected and (100, 100, 81) in expected
    )
    assert collect_components(df, MinHash()) == expected


def test_splitting_large_bucket_into_tiles_preserves_links(spark):
    base = make_text(100, 4)
    variants = [edited(base, 1 + seed % 5, seed) for seed in range(90)]
    near_duplicates = [
        edited(variant, 1, 1000 + seed) for seed, variant in enumerate(variants[:40])
    ]
    rows = list(enumerate([*variants, *near_duplicates, *[base] * 60]))
    expected = brute_force(rows, 4)
    assert 20 < len({component for _, _, component in expected}) < 90
    assert (
        collect_components(documents(spark, rows), MinHash(4), block_shingles=2000)
        == expected
    )


def collect_tiles(members_df, block_shingles: int) -> tuple[list[set], set[tuple]]:
    """Return the nodes in each tile and all node pairs that share a tile."""
    tiles: dict[tuple, set] = {}
    for row in dedup._build_block_tiles(members_df, block_shingles).collect():
        tiles.setdefault(row[:3], set()).add(row.node)
    candidate_pairs = {
        pair for tile in tiles.values() for pair in combinations(sorted(tile), 2)
    }
    return list(tiles.values()), candidate_pairs


@pytest.mark.parametrize("step", [1, 7])
def test_tiles_cover_all_cross_component_pairs_with_an_anchor(spark, step):
    members_df = spark.range(300).selectExpr(
        "0L leader",
        "id node",
        "1 load",
        "least(id, 40) root",
        f"id % {step} = 0 anchors",
    )
    tiles, candidate_pairs = collect_tiles(members_df, 20)
    cross_component_pairs = {
        (left, right) for left in range(40) for right in range(left + 1, 300)
    }
    assert candidate_pairs >= {
        pair for pair in cross_component_pairs if any(node % step == 0 for node in pair)
    }
    assert max(map(len, tiles)) < 70


def make_template_page(page_id: int, n_unique_words: int) -> str:
    return " ".join(
        [
            make_text(200, 5),
            *(f"own{page_id}-{index}" for index in range(n_unique_words)),
        ]
    )


def test_tile_rows_scale_linearly_with_template_pages(spark, monkeypatch):
    tile_rows = Counter()
    original_links = dedup._links

    def count_tile_rows(tiles, *args):
        tile_rows[n_pages] += tiles.count()
        return original_links(tiles, *args)

    monkeypatch.setattr(dedup, "_links", count_tile_rows)
    for n_pages in (200, 400):
        # The first two pages are near-duplicates, and short enough that all others are candidates.
        rows = [
            (n, make_template_page(n, 20 if n < 2 else 35 + n % 30))
            for n in range(n_pages)
        ]
        actual = collect_components(
            documents(spark, rows), MinHash(4), block_shingles=5000
        )
        assert actual == brute_force(rows, 4)
        assert len({component for _, _, component in actual}) == n_pages - 1
    assert tile_rows[400] < 2.4 * tile_rows[200]


def test_prefix_filter_finds_every_similar_pair(spark):
    words = make_text(60, 6).split()
    rng = random.Random(0)
    trimmed = [
        " ".join(words[rng.randrange(12) : 60 - rng.randrange(12)]) for _ in range(150)
    ]
    texts = [edited(text, seed % 3, seed % 11) for seed, text in enumerate(trimmed)]
    rows = [(node, node // 2, text) for node, text in enumerate(texts)]
    df = create_small_df(spark, rows, "node long, root long, text string")
    buckets: dict[int, list] = {}
    for row in group_by_rare_shingles(df, MinHash(4)).orderBy("node").collect():
        buckets.setdefault(row.leader, []).append(row)
    pairs = (pair for bucket in buckets.values() for pair in combinations(bucket, 2))
    candidate_pairs = {
        (left.node, right.node)
        for left, right in pairs
        if left.anchors or right.anchors
    }
    sets = [shingle_set(text, 4) for text in texts]
    similar_pairs = {
        (left, right)
        for left, right in combinations(range(len(texts)), 2)
        if left // 2 != right // 2
        and 5 * len(sets[left] & sets[right]) >= 4 * len(sets[left] | sets[right])
    }
    assert len(similar_pairs) > 500 and candidate_pairs >= similar_pairs


def test_keeps_one_document_per_cluster_and_preserves_columns(spark):
    df = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    deduplicated_df = dedup.drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    expected = [None, 1, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13, 14, 16, 81]
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert dedup.drop_near_duplicates(documents(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, medium_dir):
    expected = run_sql(queries_sql.NEAR_DUPLICATE_CLASSES, medium_dir)
    assert_same_table(queries.near_duplicate_classes(spark, medium_dir), expected)


@pytest.mark.parametrize("bits", [1, 2, 8])
@pytest.mark.parametrize("n_common", [0, 60, 100])
def test_jaccard_estimate_corrects_for_random_collisions(bits, n_common):
    minhash = MinHash(shingle_words=1, bits=bits)
    texts = []
    for pair in range(60):
        words = [f"{pair}-{n}" for n in range(200)]
        texts += [
            " ".join(words[:100]),
            " ".join(words[100 - n_common : 200 - n_common]),
        ]
    signatures = np.array(
        minhash.sketch(pa.array(texts)).field("signature").to_pylist()
    )
    assert signatures.shape[1] == 192 * bits // 64
    estimates = minhash.estimate(signatures[::2], signatures[1::2])
    assert estimates.mean() == pytest.approx(n_common / (200 - n_common), abs=0.03)


def test_connected_components_of_shuffled_chain_and_star(spark):
    chain = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((99, n) for n in range(50, 70)),
        (80, 80),
        (81, None),
    ]
    roots = dict(
        connected_components(
            create_small_df(spark, edges * 2, "a long, b long")
        ).collect()
    )
    assert roots == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(51, 70), 99], 50
    )
