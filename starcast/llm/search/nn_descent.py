"""Build a kNN graph with NN-descent, which refines edges by checking neighbours of neighbours.

Dong, Charikar and Li, "Efficient K-Nearest Neighbor Graph Construction" (2011). Each iteration

1. joins the graph with its reverse edges to form one bounded *neighbourhood* per node,
2. joins the neighbourhoods with their members' vectors, sending each at most once per shard,
3. compares each pair of members in a neighbourhood where at least one is new (the local join), and
4. sends candidate edges shorter than a node's longest current edge to that node's shard.

Every iteration materializes its result. Identical vectors are deduplicated into one node, and each
hub's reverse edges are pruned to the closest before the shuffle, so neither causes task skew.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    array_repeat,
    arrays_zip,
    col,
    collect_list,
    explode,
    flatten,
    get,
    inline,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from starcast.functions.arrays import (
    flatten_list_column,
    run_starts,
    iter_slices,
    stable_argsort,
    values,
)
from starcast.llm.search.vectors import pad_lists, clean_vectors
from starcast.llm.tables import stored
from starcast.operators.ranking import top_k
from starcast.scratch import discard
from starcast.tasks import apply_per_task, task_count

Ids = TypeVar("Ids", Column, np.ndarray)

# Maximum number of vector components that one shard's neighbourhoods can request.
_ELEMENTS_PER_SHARD = 1 << 25
_MIN_SHARD_SIZE = 1024
_PAIR_BATCH_SIZE = 1 << 17
_MAX_PENDING_CANDIDATES = 1 << 21
# Modulus and multiplier of the MINSTD (minimal standard) random number generator.
_MODULUS, _MULTIPLIER = 2**31 - 1, 48271
_EDGE_SCHEMA = "node bigint, neighbours array<bigint>, distances array<float>, is_new array<boolean>"


@dataclass(frozen=True)
class NeighbourGraph:
    """Materialized ``rows (vec_id, vector)``, deduplicated ``nodes (node, vector)`` and ``links``.

    A node's id is the smallest ``vec_id`` with that vector. ``links (node, members)`` lists each
    node's forward and reverse neighbours, plus a few random nodes that keep the graph connected.
    """

    rows: DataFrame
    nodes: DataFrame
    links: DataFrame
    n_nodes: int
    width: int
    n_shards: int


def build_graph(
    embeddings: DataFrame, degree: int = 24, convergence_threshold: float = 0.9
) -> NeighbourGraph:
    """Link each valid vector to its approximate ``degree`` nearest neighbours by Euclidean distance.

    Stops once an iteration leaves at least the fraction ``convergence_threshold`` of the edges
    unchanged. Shorter vectors are zero-padded. See ``clean_vectors`` for invalid and duplicate rows.
    """
    rows = stored(clean_vectors(embeddings), "vectors")
    nodes = stored(rows.groupBy("vector").agg(F.min("vec_id").alias("node")), "nodes")
    n_nodes, dim = nodes.selectExpr(
        "count(*)", "greatest(max(size(vector)), 1)"
    ).first()
    max_shard_size = _ELEMENTS_PER_SHARD / (2 * degree * dim)
    n_shards = task_count(rows.sparkSession, n_nodes, _MIN_SHARD_SIZE, max_shard_size)

    def with_shard(df: DataFrame) -> DataFrame:
        return df.withColumn("shard", shard_of(col("node"), n_shards).cast("int"))

    def local_join(neighbourhoods: pa.Table, members: pa.Table) -> pa.Table:
        return _generate_candidates(neighbourhoods, members, degree, dim)

    def merge(edge_lists: pa.Table) -> pa.Table:
        return _merge_candidates(edge_lists, degree)

    edges, members = None, nodes.withColumn("radius", lit(math.inf))
    neighbourhoods = stored(
        _random_neighbourhoods(nodes, n_nodes, 2 * degree), "neighbourhoods"
    )
    while True:
        required_nodes = (
            with_shard(neighbourhoods)
            .select("shard", explode("members").alias("node"))
            .distinct()
        )
        inputs = [with_shard(neighbourhoods), required_nodes.join(members, "node")]
        candidates = apply_per_task(inputs, "shard", n_shards, local_join, _EDGE_SCHEMA)
        edge_lists = candidates.withColumn("is_offer", lit(True))
        if edges is not None:
            edge_lists = edge_lists.union(edges.withColumn("is_offer", lit(False)))
        merged = apply_per_task(
            [with_shard(edge_lists)], "shard", n_shards, merge, _EDGE_SCHEMA
        )
        stale_dfs, edges = (edges, neighbourhoods), stored(merged, "edges")
        neighbourhoods = stored(_build_neighbourhoods(edges, degree), "neighbourhoods")
        discard(*(df for df in stale_dfs if df is not None))

        n_new = edges.agg(F.sum(F.size(array_remove("is_new", False)))).first()[0] or 0
        if n_new <= (1 - convergence_threshold) * n_nodes * degree:
            links = stored(
                _links(
                    neighbourhoods, _random_neighbourhoods(nodes, n_nodes, 2 * degree)
                ),
                "links",
            )
            discard(edges, neighbourhoods)
            return NeighbourGraph(rows, nodes, links, n_nodes, dim, n_shards)
        radii = edges.select(
            "node", get("distances", degree - 1).cast("double").alias("radius")
        )
        members = nodes.join(radii, "node", "left").fillna(math.inf, "radius")


def shard_of(node_ids: Ids, n_shards: int) -> Ids:
    """Hash ids evenly across shards, with identical results for Spark columns and NumPy arrays."""
    hashed = (node_ids % _MODULUS + _MODULUS) * _MULTIPLIER % _MODULUS
    return hashed * _MULTIPLIER % _MODULUS % n_shards


def _random_neighbourhoods(nodes: DataFrame, n_nodes: int, size: int) -> DataFrame:
    """Hash the nodes into random groups with two seeds, so overlapping groups connect the graph."""
    n_groups = lit(max(1, n_nodes // size))
    groups = [pmod(xxhash64("node", lit(seed)), n_groups) * 2 + seed for seed in (0, 1)]
    return (
        nodes.select(col("node").alias("member"), explode(array(*groups)).alias("node"))
        .groupBy("node")
        .agg(sort_array(collect_list("member")).alias("members"))
        .withColumn("is_new", array_repeat(lit(True), F.size("members")))
    )


def _build_neighbourhoods(edges: DataFrame, degree: int) -> DataFrame:
    """Return ``(node, members, is_new)``: each node's neighbours and closest reverse neighbours."""
    reverse_edges = edges.select(
        "node", inline(arrays_zip("neighbours", "distances", "is_new"))
    )
    reverse_edges = reverse_edges.toDF("member", "node", "distance", "is_new")
    reverse_neighbours = (
        top_k(reverse_edges, ["node"], ["distance", "member"], degree)
        .groupBy("node")
        .agg(collect_list(struct("member", "is_new")).alias("admirers"))
    )
    return edges.join(reverse_neighbours, "node", "left").selectExpr(
        "node",
        "concat(neighbours, coalesce(admirers.member, array())) AS members",
        "concat(is_new, coalesce(admirers.is_new, array())) AS is_new",
    )


def _links(neighbourhoods: DataFrame, random_groups: DataFrame) -> DataFrame:
    """Return ``(node, members)``: a neighbourhood plus the next and opposite node in each random group.

    Near-duplicates that outnumber the degree link only to each other. The random edges connect such
    isolated clusters in both directions, and because they form rings, they do not create hubs.
    """
    ring_links_expr = "transform(array(1, size(members) div 2), n -> members[pmod(place + n, size(members))])"
    rings = random_groups.select(
        "members", posexplode("members").alias("place", "node")
    )
    return (
        neighbourhoods.select("node", "members")
        .union(rings.selectExpr("node", ring_links_expr))
        .groupBy("node")
        .agg(array_distinct(flatten(collect_list("members"))).alias("members"))
    )


def _generate_candidates(
    neighbourhoods: pa.Table, members: pa.Table, degree: int, dim: int
) -> pa.Table:
    """Run the local join on a shard's neighbourhoods and return each member's best candidate edges."""
    order = np.argsort(values(members, "node"))
    ids = values(members, "node")[order]
    points = pad_lists(members["vector"], dim)
    sq_radii = values(members, "radius")[order] ** 2
    sizes = pc.list_value_length(neighbourhoods["members"]).to_numpy()
    max_size = int(sizes.max(initial=1))
    is_valid = np.arange(max_size) < sizes[:, None]
    member_idx = (
        np.searchsorted(ids, pad_lists(neighbourhoods["members"], max_size)) * is_valid
    )
    is_new = pad_lists(neighbourhoods["is_new"], max_size)

    pending = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0, np.float32))]
    n_unpruned = 0
    for batch in iter_slices(len(member_idx), _PAIR_BATCH_SIZE // max_size**2):
        batch_idx = member_idx[batch]
        vectors = points[order[batch_idx]].astype(np.float64)
        sq_norms = np.where(
            is_valid[batch], np.einsum("hmd,hmd->hm", vectors, vectors), np.inf
        )
        sq_dists = vectors @ (-2 * vectors).transpose(0, 2, 1)
        sq_dists += sq_norms[:, :, None]
        sq_dists += sq_norms[:, None, :]
        is_new_pair = is_new[batch, :, None] | is_new[batch, None, :]
        pair_idx = np.flatnonzero(
            (sq_dists < sq_radii[batch_idx][:, :, None]) & is_new_pair
        )
        src, dst = (
            batch_idx.flat[pair_idx // max_size],
            batch_idx[pair_idx // max_size**2, pair_idx % max_size],
        )
        distances = np.sqrt(np.maximum(sq_dists.flat[pair_idx], 0)).astype(np.float32)
        pending.append(tuple(column[src != dst] for column in (src, dst, distances)))
        n_unpruned += len(pair_idx)
        if n_unpruned > _MAX_PENDING_CANDIDATES:
            pending = [_prune_candidates(pending, degree)]
            n_unpruned = 0
    src, dst, distances = _prune_candidates(pending, degree)
    return _to_adjacency_lists(ids[src], ids[dst], distances, np.ones(len(src), bool))


def _merge_candidates(edge_lists: pa.Table, degree: int) -> pa.Table:
    """Keep each node's shortest existing or candidate edges, marking only added edges as new."""
    edge_lists = edge_lists.sort_by("is_offer")
    row_idx = pc.list_parent_indices(
        edge_lists["neighbours"].combine_chunks()
    ).to_numpy()
    src_ids, src = np.unique(values(edge_lists, "node"), return_inverse=True)
    dst_ids, dst = np.unique(
        flatten_list_column(edge_lists, "neighbours"), return_inverse=True
    )
    distances = flatten_list_column(edge_lists, "distances")
    top_idx = _top_k_edge_indices(src[row_idx], dst, distances, degree)
    row_idx, is_new = row_idx[top_idx], values(edge_lists, "is_offer")[row_idx[top_idx]]
    return _to_adjacency_lists(
        src_ids[src[row_idx]], dst_ids[dst[top_idx]], distances[top_idx], is_new
    )


def _prune_candidates(
    pending: list[tuple[np.ndarray, ...]], degree: int
) -> tuple[np.ndarray, ...]:
    columns = [np.concatenate(chunks) for chunks in zip(*pending)]
    top_idx = _top_k_edge_indices(*columns, degree)
    return tuple(column[top_idx] for column in columns)


def _top_k_edge_indices(
    src: np.ndarray, dst: np.ndarray, distances: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of each node's k shortest edges, keeping the first of any duplicates."""
    edge_keys = src * (dst.max(initial=0) + 1) + dst
    order = stable_argsort(edge_keys)
    order = order[np.diff(edge_keys[order], prepend=-1) > 0]
    # The bit patterns of non-negative floats sort in the same order as their values.
    order = order[
        np.argsort(src[order] << 32 | distances[order].view(np.uint32), kind="stable")
    ]
    return order[np.arange(len(order)) - run_starts(src[order]) < k]


def _to_adjacency_lists(nodes: np.ndarray, *columns: np.ndarray) -> pa.Table:
    starts = np.flatnonzero(run_starts(nodes) == np.arange(len(nodes)))
    offsets = np.append(starts, len(nodes)).astype(np.int32)
    list_columns = [pa.ListArray.from_arrays(offsets, column) for column in columns]
    return pa.table(
        [nodes[starts], *list_columns], ["node", "neighbours", "distances", "is_new"]
    )
