"""Greedy beam search over a neighbour graph, batched across all queries.

Each query keeps a *beam* of the closest nodes visited so far, seeded with a random group of nodes
and the node matching the query vector, if any. Each step joins the newly added beam nodes with the
graph, routes the resulting candidate ids to the shards that hold their vectors, and keeps the
candidates that beat the beam's farthest entry. The search stops when no beam changes. Queries are
shuffled to the vectors as one request per query and shard, and nothing is broadcast.

The required beam width depends on the data, so exact results are computed for a *probe* sample of
the queries, and the search is retried with wider beams until it reaches the target recall on them.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    inline,
    lit,
    pmod,
    xxhash64,
)

from starcast.functions.arrays import values
from starcast.llm.batches import struct_array, use_small_batches
from starcast.llm.search.exact_join import exact_top_k
from starcast.llm.search.nn_descent import NeighbourGraph, shard_of
from starcast.llm.search.vectors import pad_lists, recall, clean_vectors
from starcast.llm.tables import stored
from starcast.operators.ranking import top_k
from starcast.scratch import discard, lasting_tables, temporary_tables
from starcast.tasks import apply_per_task, map_batches

log = logging.getLogger(__name__)

PROBE_QUERIES = 256
# A beam and its candidates for a step share one row. Above this width, fall back to the exact join.
WIDEST_BEAM = 4096

# Even on a small graph, start from a small fraction of the nodes and reach the rest by traversal.
_NODES_PER_ENTRY = 16
_BEAM = "array<struct<distance: double, node: bigint>>"
_REQUESTS = "query_id bigint, query array<double>, radius double, shard int, nodes array<bigint>"


def search_graph(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int = 10,
    beam_width: int = 320,
    skip_own_id: bool = True,
    min_recall: float = 0.9,
) -> DataFrame:
    """Return each query's approximate k nearest neighbours as ``(query_id, rank, vec_id, score)``.

    ``queries`` has the columns ``(vec_id, embedding)`` and is cleaned with ``clean_vectors``. The
    score is the exact Euclidean distance in double precision, and ties are broken by the smaller
    id. The beam starts at ``beam_width`` and doubles until recall on a hash sample of up to
    ``PROBE_QUERIES`` queries reaches ``min_recall``. If no beam up to ``WIDEST_BEAM`` achieves
    that, all queries fall back to exact search. Recall is logged. An empty graph returns no rows.
    """
    spark = queries.sparkSession
    use_small_batches(spark)
    beam_width = max(beam_width, k + 1)
    query_df = clean_vectors(queries).selectExpr(
        "vec_id AS query_id", "CAST(vector AS array<double>) AS query"
    )
    query_df = stored(query_df, "queries")
    probe = query_df.orderBy(xxhash64("query_id"), "query_id").limit(PROBE_QUERIES)
    with temporary_tables(spark):
        ground_truth = _exact_search(graph, probe, k, skip_own_id)
        with lasting_tables():
            ground_truth = stored(ground_truth, "probe")
    n_entries = min(beam_width, 1 + graph.n_nodes // _NODES_PER_ENTRY)
    try:
        while True:
            beams = _run_beam_search(graph, query_df, beam_width, n_entries)
            results = stored(_beams_to_top_k(graph, beams, k, skip_own_id), "nearest")
            discard(beams)
            probe_recall = recall(results, ground_truth)
            log.info("a beam of %d has a recall of %s", beam_width, probe_recall)
            if probe_recall is None or probe_recall >= min_recall:
                return results
            discard(results)
            n_entries = beam_width = 2 * beam_width
            if beam_width > WIDEST_BEAM:
                return _exact_search(graph, query_df, k, skip_own_id)
    finally:
        discard(query_df, ground_truth)


def _exact_search(
    graph: NeighbourGraph, query_df: DataFrame, k: int, skip_own_id: bool
) -> DataFrame:
    embeddings, queries = (
        df.toDF("vec_id", "embedding") for df in (graph.rows, query_df)
    )
    return exact_top_k(embeddings, queries, k, skip_own_id=skip_own_id)


def _run_beam_search(
    graph: NeighbourGraph, query_df: DataFrame, beam_width: int, n_entries: int
) -> DataFrame:
    """Search for ``query_df (query_id, query)`` until convergence and return the materialized beams."""
    dim = max(graph.width, query_df.agg(F.max(F.size("query"))).first()[0] or 0)
    beams = query_df.withColumn("beam", array().cast(_BEAM))
    candidates = _entry_points(graph, beams, n_entries)
    while True:
        previous = beams
        beams = stored(
            _expand_beams(graph, beams, candidates, beam_width, dim), "beams"
        )
        discard(previous)
        frontier = beams.select("query_id", explode("newcomers").alias("node"))
        if frontier.isEmpty():
            return beams
        candidates = frontier.join(graph.links, "node")


def _entry_points(graph: NeighbourGraph, beams: DataFrame, size: int) -> DataFrame:
    """Return ``(query_id, members)``: each query's own node plus one of many groups, to avoid skew."""
    n_groups = lit(max(1, graph.n_nodes // size))
    groups = graph.nodes.groupBy(pmod(xxhash64("node"), n_groups).alias("group"))
    query_groups = beams.select(
        "query_id", pmod(xxhash64("query_id"), n_groups).alias("group")
    )
    random_entries = query_groups.join(
        groups.agg(collect_list("node").alias("members")), "group"
    )
    # Joining on the vector hash is safe because a collision only adds an extra entry point.
    node_hashes = graph.nodes.select(
        xxhash64(col("vector").cast("array<double>")).alias("digest"),
        array("node").alias("members"),
    )
    exact_matches = beams.select("query_id", xxhash64("query").alias("digest")).join(
        node_hashes, "digest"
    )
    return random_entries.drop("group").unionByName(exact_matches.drop("digest"))


def _expand_beams(
    graph: NeighbourGraph,
    beams: DataFrame,
    candidates: DataFrame,
    beam_width: int,
    dim: int,
) -> DataFrame:
    """Merge ``candidates (query_id, members)`` into the beams, listing added nodes in ``newcomers``."""
    n_shards = graph.n_shards

    def route_to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                _build_shard_requests(batch.slice(i, 1), n_shards)
                for i in range(len(batch))
            )

    def score_candidates(requests: pa.Table, nodes: pa.Table) -> pa.Table:
        return _process_shard_requests(requests, nodes, beam_width, dim)

    candidate_lists = candidates.groupBy("query_id").agg(
        flatten(collect_list("members")).alias("reached")
    )
    active_queries = beams.join(candidate_lists, "query_id").selectExpr(
        "query_id",
        "query",
        f"coalesce(get(beam, {beam_width - 1}).distance, double('inf')) AS radius",
        "beam.node AS known",
        "reached",
    )
    nodes = graph.nodes.withColumn("shard", shard_of(col("node"), n_shards).cast("int"))
    inputs = [map_batches(active_queries, route_to_shards, _REQUESTS), nodes]
    responses = apply_per_task(
        inputs, "shard", n_shards, score_candidates, f"query_id bigint, found {_BEAM}"
    )
    scored = responses.groupBy("query_id").agg(
        flatten(collect_list("found")).alias("found")
    )
    new_beam = expr(
        f"slice(sort_array(concat(beam, coalesce(found, array()))), 1, {beam_width})"
    )
    return (
        beams.join(scored, "query_id", "left")
        .select(
            "query_id", "query", col("beam.node").alias("known"), new_beam.alias("beam")
        )
        .selectExpr(
            "query_id", "query", "beam", "array_except(beam.node, known) AS newcomers"
        )
    )


def _build_shard_requests(query_row: pa.RecordBatch, n_shards: int) -> pa.RecordBatch:
    """Split a query's candidate nodes into one request per shard, skipping those in its beam."""
    nodes = np.setdiff1d(query_row["reached"].flatten(), query_row["known"].flatten())
    shards = shard_of(nodes, n_shards)
    order = np.argsort(shards)
    shard_ids, starts = np.unique(shards[order], return_index=True)
    node_lists = pa.ListArray.from_arrays(
        np.append(starts, len(nodes)).astype(np.int32), nodes[order]
    )
    requests = query_row.select(["query_id", "query", "radius"]).take(
        np.zeros(len(shard_ids), int)
    )
    return requests.append_column(
        "shard", pa.array(shard_ids, pa.int32())
    ).append_column("nodes", node_lists)


def _process_shard_requests(
    requests: pa.Table, nodes: pa.Table, beam_width: int, dim: int
) -> pa.Table:
    """For each request to a shard, return the candidates close enough to enter the beam."""
    nodes = nodes.sort_by("node")
    ids = values(nodes, "node")
    points = pad_lists(nodes["vector"], dim).astype(np.float64)
    queries = pad_lists(requests["query"], dim)
    top_distances = [np.zeros(0)]
    top_nodes = [np.zeros(0, np.int64)]
    for query, radius, candidate_ids in zip(
        queries, values(requests, "radius"), values(requests, "nodes")
    ):
        differences = points[np.searchsorted(ids, candidate_ids)] - query
        distances = np.sqrt(np.square(differences).sum(axis=1))
        in_radius = np.flatnonzero(distances <= radius)
        top_idx = in_radius[
            np.lexsort((candidate_ids[in_radius], distances[in_radius]))[:beam_width]
        ]
        top_distances.append(distances[top_idx])
        top_nodes.append(candidate_ids[top_idx])
    matches = struct_array(
        distance=np.concatenate(top_distances), node=np.concatenate(top_nodes)
    )
    offsets = np.cumsum(list(map(len, top_nodes)), dtype=np.int32)
    match_lists = pa.ListArray.from_arrays(offsets, matches)
    return pa.table({"query_id": requests["query_id"], "found": match_lists})


def _beams_to_top_k(
    graph: NeighbourGraph, beams: DataFrame, k: int, skip_own_id: bool
) -> DataFrame:
    """Map beam nodes back to rows. Only the k + 1 smallest ids of a duplicated vector are needed."""
    node = F.min("vec_id").over(Window.partitionBy("vector"))
    node_rows = top_k(graph.rows, ["vector"], ["vec_id"], k + 1).select(
        "vec_id", node.alias("node")
    )
    matches = beams.select("query_id", inline(F.slice("beam", 1, k + 1))).join(
        node_rows, "node"
    )
    if skip_own_id:
        matches = matches.filter("vec_id <> query_id")
    ranked = top_k(matches, ["query_id"], ["distance", "vec_id"], k)
    return ranked.selectExpr("query_id", "rank", "vec_id", "distance AS score")
