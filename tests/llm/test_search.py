"""Test graph-based nearest neighbour search and the exact top-k join against brute force."""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pytest

from starcast.llm import queries, queries_sql
from starcast.llm.search import graph_search, voronoi
from starcast.llm.search.exact_join import exact_top_k, replicate_to_groups
from starcast.llm.search.graph_search import search_graph
from starcast.llm.search.nn_descent import build_graph
from starcast.llm.search.vectors import recall
from starcast.llm.search.voronoi import InnerProduct
from starcast.operators.keyed import create_small_df
from tests.comparison import assert_same_table
from tests.llm.corpus import read_rows, run_sql, with_conflicting_columns

VALID_ROWS = [
    (0, [1.0, 0.0]),
    (-7, [1.0, 0.0]),
    (2**62, [0.0, 2.0]),
    (3, [0.0, -2.0]),
    (4, [3.0]),
]
EDGE_CASE_ROWS = [
    *VALID_ROWS,
    *[(0, [1.0, 0.0]), (3, [5.0, 5.0]), (None, [1.0, 0.0]), (5, None)],
    *[(6, [1.0, None]), (7, [math.nan, 0.0]), (8, [-math.inf, 0.0])],
]


def make_embeddings_df(spark, rows, element_type="double"):
    return create_small_df(
        spark, rows, f"vec_id bigint, embedding array<{element_type}>"
    )


def brute_force(rows, query_ids, k, by_product=False) -> list[tuple]:
    n_dims = max(len(vector) for _, vector in rows)
    ids = np.array([vec_id for vec_id, _ in rows])
    points = np.array([[*vector, *[0] * (n_dims - len(vector))] for _, vector in rows])
    top_k = []
    for query_id in sorted(query_ids):
        query = points[ids == query_id][0]
        scores = (
            points @ query
            if by_product
            else np.sqrt(((points - query) ** 2).sum(axis=1))
        )
        order = np.lexsort((ids, -scores if by_product else scores))
        order = order[ids[order] != query_id]
        top_k += [
            (query_id, rank, ids[n], scores[n])
            for rank, n in enumerate(order[:k], start=1)
        ]
    return top_k


def collect_sorted(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def make_clustered_vectors(n_rows: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    centroids = rng.integers(-500, 500, (12, 4))
    return centroids[np.arange(n_rows) % 12] + rng.integers(-3, 4, (n_rows, 4))


def make_near_duplicates(n_groups: int, group_size: int) -> list[tuple]:
    rng = np.random.default_rng(2)
    centroids = np.repeat(rng.normal(size=(n_groups, 32)), group_size, axis=0)
    return list(enumerate((centroids + rng.normal(0, 0.001, centroids.shape)).tolist()))


def test_graph_search_matches_brute_force_on_sample_data(spark, medium_dir):
    rows = [
        (row["vec_id"], row["embedding"]) for row in read_rows(medium_dir, "embeddings")
    ]
    expected = brute_force(rows, [n for n, _ in rows if n % 100 == 0], 10)
    assert (
        collect_sorted(queries.graph_nearest_neighbours(spark, medium_dir)) == expected
    )


def test_narrow_beam_on_nn_descent_graph_has_high_recall_despite_duplicates(spark):
    points = np.random.default_rng(1).normal(size=(4500, 8))
    points[::3] = points[0]
    rows = list(enumerate(points.tolist()))
    df = make_embeddings_df(spark, rows)
    graph = build_graph(df, degree=12)
    assert graph.n_nodes == 3001 and graph.n_shards > 1

    distinct_rows = [row for row in rows if row[0] % 3 or not row[0]]
    adjacency = dict(graph.links.collect())
    true_edges = brute_force(distinct_rows, range(1, 300, 3), 10)
    assert (
        np.mean([neighbour in adjacency[node] for node, _, neighbour, _ in true_edges])
        > 0.9
    )

    result_df = search_graph(graph, df.filter("vec_id % 50 = 0"), beam_width=32)
    expected = brute_force(rows, range(0, 4500, 50), 10)
    exact_df = create_small_df(
        spark, expected, "query_id long, rank int, vec_id long, score double"
    )
    assert recall(result_df, exact_df) > 0.97
    assert collect_sorted(result_df)[:10] == [(0, n, 3 * n, 0.0) for n in range(1, 11)]


def test_graph_search_has_high_recall_on_many_near_duplicate_clusters(spark):
    df = make_embeddings_df(spark, make_near_duplicates(1000, 50))
    indexed_df = df.filter("vec_id % 500 <> 1")
    graph = build_graph(indexed_df)
    query_df = df.filter("vec_id % 500 IN (1, 250)")
    result_df = search_graph(graph, query_df)
    exact_df = exact_top_k(indexed_df, query_df)
    held_out_recall, indexed_recall = (
        recall(result_df, exact_df.filter(f"query_id % 500 = {n}")) for n in (1, 250)
    )
    assert min(held_out_recall, indexed_recall) >= 0.9


@pytest.fixture(scope="module")
def islands(spark):
    """Return 40 clusters of 10 near-duplicates and a graph with no edges between clusters."""
    rows = make_near_duplicates(40, 10)
    cluster_members_expr = "sequence(node - node % 10, node - node % 10 + 9) AS members"
    graph = build_graph(make_embeddings_df(spark, rows))
    return rows, replace(
        graph, links=graph.links.selectExpr("node", cluster_members_expr)
    )


def test_search_starts_in_component_containing_the_query(spark, islands):
    rows, graph = islands
    result_df = search_graph(
        graph, make_embeddings_df(spark, rows[::10]), 3, beam_width=4, min_recall=0
    )
    assert collect_sorted(result_df) == brute_force(rows, range(0, 400, 10), 3)


@pytest.mark.parametrize(
    ("first", "widest"), [(50, 400), (4, 4)], ids=["widened", "exact"]
)
def test_low_recall_widens_beam_or_falls_back_to_exact_search(
    spark, islands, monkeypatch, caplog, first, widest
):
    caplog.set_level("INFO", graph_search.__name__)
    monkeypatch.setattr(graph_search, "WIDEST_BEAM", widest)
    rows, graph = islands
    query_rows = [(1000 + n, [x + 0.001 for x in vector]) for n, vector in rows[::10]]
    result_df = search_graph(
        graph, make_embeddings_df(spark, query_rows), 3, beam_width=first, min_recall=1
    )
    assert collect_sorted(result_df) == [
        row for query in query_rows for row in brute_force([*rows, query], query[:1], 3)
    ]
    assert caplog.messages[-1].endswith("recall of 1.0") == (widest > first)


def test_graph_search_handles_edge_case_rows(spark):
    df = with_conflicting_columns(make_embeddings_df(spark, EDGE_CASE_ROWS))
    assert collect_sorted(search_graph(build_graph(df), df)) == brute_force(
        VALID_ROWS, dict(VALID_ROWS), 10
    )


def test_exact_join_handles_edge_case_rows(spark):
    df = with_conflicting_columns(make_embeddings_df(spark, EDGE_CASE_ROWS))
    assert collect_sorted(exact_top_k(df, df)) == brute_force(
        VALID_ROWS, dict(VALID_ROWS), 10
    )


def test_empty_input_returns_no_neighbours(spark):
    empty_df = make_embeddings_df(spark, [])
    valid_df = make_embeddings_df(spark, VALID_ROWS)
    assert search_graph(build_graph(empty_df), valid_df).count() == 0
    assert (
        exact_top_k(empty_df, valid_df).count()
        == exact_top_k(valid_df, empty_df).count()
        == 0
    )


def test_inner_products_are_exact_with_ties_zeros_and_skew(spark):
    points = make_clustered_vectors(1200)
    points[1::3], points[:5] = points[7], 0
    rows = list(enumerate(points.tolist()))
    df = make_embeddings_df(spark, rows, "bigint")
    result_df = exact_top_k(
        df, df.filter("vec_id % 4 = 0"), 7, InnerProduct, group_size=25
    )
    assert collect_sorted(result_df) == brute_force(
        rows, range(0, 1200, 4), 7, by_product=True
    )


def test_inner_products_are_exact_beyond_double_precision(spark):
    rows = [(0, [2**31, 1]), *((n, [2**31, n]) for n in range(1, 9))]
    df = make_embeddings_df(spark, rows, "bigint")
    result_df = exact_top_k(df, df.filter("vec_id = 0"), 2, InnerProduct)
    assert collect_sorted(result_df) == [(0, 1, 8, 2**62 + 8), (0, 2, 7, 2**62 + 7)]


def test_clustered_rows_are_replicated_only_to_their_own_group(spark):
    points = make_clustered_vectors(600).astype(float)
    pivots = voronoi.choose_pivots(points, 12)
    assigned_rows = zip(
        range(600), points.tolist(), *voronoi.assign_to_pivots(points, pivots)
    )
    schema = "vec_id bigint, vector array<double>, cell int, distance double"
    df = create_small_df(spark, assigned_rows, schema)
    grouped_df, replicated_df = replicate_to_groups(
        df, df, pivots, k=5, group_size=50, slack=1e-6
    )
    assert grouped_df.select("group").distinct().count() == 12
    assert replicated_df.count() == 600


def test_exact_query_matches_reference_sql(spark, medium_dir):
    expected = run_sql(queries_sql.EXACT_TOP_INNER_PRODUCTS, medium_dir)
    assert_same_table(queries.exact_top_inner_products(spark, medium_dir), expected)


def test_both_queries_handle_large_zero_and_invalid_vectors(spark, tmp_path):
    valid_rows = [
        (0, [1.0, -0.3]),
        (1, [4e6, 0.0]),
        (2, [-0.0005, 2.0]),
        (3, [0.0, 0.0]),
    ]
    invalid_rows = [
        (100, [math.nan, 1.0]),
        (200, None),
        (4, [math.inf, 1.0]),
        (5, [1.0, None]),
    ]
    make_embeddings_df(spark, valid_rows + invalid_rows).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    quantized_rows = [
        (n, [math.floor(1024 * x) for x in vector]) for n, vector in valid_rows
    ]
    products_df = queries.exact_top_inner_products(spark, str(tmp_path))
    assert collect_sorted(products_df) == brute_force(
        quantized_rows, [0], 10, by_product=True
    )
    neighbours_df = queries.graph_nearest_neighbours(spark, str(tmp_path))
    assert collect_sorted(neighbours_df) == brute_force(valid_rows[:3], [0], 10)


def test_inner_product_overflow_raises_only_within_top_k(spark):
    df = make_embeddings_df(spark, [(0, [2**40]), (1, [-(2**40)]), (2, [3])], "bigint")
    query_df = df.filter("vec_id = 0")
    assert collect_sorted(exact_top_k(df, query_df, 1, InnerProduct)) == [
        (0, 1, 2, 3 * 2**40)
    ]
    with pytest.raises(Exception, match="OverflowError"):
        exact_top_k(df, query_df, 2, InnerProduct).collect()


def test_search_uses_graph_traversal_even_for_small_input(spark):
    rows = list(enumerate(np.random.default_rng(3).normal(size=(300, 8)).tolist()))
    df = make_embeddings_df(spark, rows)
    graph = build_graph(df, degree=8)
    edgeless_graph = replace(graph, links=graph.links.limit(0))
    result_df = search_graph(edgeless_graph, df.filter("vec_id % 20 = 0"), min_recall=0)
    expected = {
        (query, neighbour)
        for query, _, neighbour, _ in brute_force(rows, range(0, 300, 20), 10)
    }
    assert (
        len({(row.query_id, row.vec_id) for row in result_df.collect()} & expected) < 30
    )
