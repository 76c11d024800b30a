"""Build a trie in which conversations with a common prefix of turns share a path.

Texts are read once and never shuffled. A node's key is its depth plus a 128-bit hash of its prefix.
That hash is the XOR of one hash per (position, turn) pair, so a very long conversation can be
hashed in parallel, in bands of consecutive depths.

To compute subtree totals, the trie is split into shards wherever a path enters a new band or its
conversation count drops below a power of ``shard_paths``. This limits each shard to
``shard_paths * shard_levels`` nodes, even if the data is skewed towards one prefix or conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_xor,
    col,
    collect_list,
    first,
    floor,
    lit,
    log,
    nvl,
    regexp_count,
    shiftright,
    sort_array,
    when,
)

from starcast.llm.batches import use_small_batches
from starcast.llm.tables import attach, stored
from starcast.llm.trie.time_forward import QUEUE_CAPACITY, subtree_totals
from starcast.llm.words import WORD_PATTERN
from starcast.operators.keyed import lookup
from starcast.operators.ranking import with_group_position
from starcast.scratch import discard, lasting_tables, temporary_tables
from starcast.tasks import map_batches

_HALVES = ("high", "low")
# Ids that differ only in this many low bits are collected into one list before hashing.
_LISTED_BITS = 12
_DIGESTS_PER_BATCH = 10_000


@dataclass(frozen=True)
class PrefixTrie:
    """``nodes`` has a row per distinct prefix; ``ends`` maps each ``conv_id`` to its last ``node``.

    Each node has ``node`` and ``parent`` keys, a ``depth`` in turns, and the ``digest`` and word
    count (``words``) of its last turn. ``n_convs`` counts the conversations with that prefix,
    ``conv_id`` is the smallest of their ids, and ``parent_conv_id`` is the parent's ``conv_id``.
    ``n_children`` counts direct children, ``n_leaves`` counts the leaves in the subtree, and
    ``saved_tokens`` is the number of words saved in the subtree by storing each node once.
    """

    nodes: DataFrame
    ends: DataFrame

    def with_turns(self, turns: DataFrame) -> DataFrame:
        """Return the nodes with their last turn's ``role`` and ``text`` (null for the root)."""
        texts = (
            _clean_turns(turns).select("conv_id", "digest", "role", "text").distinct()
        )
        return lookup(self.nodes, texts, ["conv_id", "digest"])

    def with_end_digests(self) -> DataFrame:
        """Return the nodes with ``ends_sha256``, a hash of the ``conv_id``s ending at each node.

        The ids are sorted ascending and comma-joined. They are collected into buckets by range and
        hashed incrementally in order, so a node's full id list never has to fit in memory.
        """
        use_small_batches(self.ends.sparkSession)
        ids_csv = array_join(
            sort_array(collect_list("conv_id")).cast("array<string>"), ","
        )
        bucket = shiftright("conv_id", _LISTED_BITS).alias("stretch")
        id_lists = self.ends.groupBy("node", bucket).agg(ids_csv.alias("ids"))
        ordered = id_lists.repartition("node").sortWithinPartitions("node", "stretch")
        digests = map_batches(ordered, _digest_lists, "node binary, ends_sha256 string")
        nodes = self.nodes.join(digests, "node", "left")
        return nodes.fillna(hashlib.sha256().hexdigest(), "ends_sha256")


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    shard_paths: int = 64,
    shard_levels: int = 1024,
    queue_capacity: int = QUEUE_CAPACITY,
) -> PrefixTrie:
    """Build a prefix trie from ``(conv_id, turn, role, text)`` rows.

    ``conversations`` may list additional ``conv_id``s; those without turns end at the root.
    ``shard_paths``, ``shard_levels`` and ``queue_capacity`` do not affect the result.

    Turns are ordered by ``turn``, nulls first, with ties broken by role and text digest. Duplicate
    rows count as separate turns. A null role or text is treated as empty, texts are never
    truncated, and rows with a null ``conv_id`` are dropped. Other columns are ignored. Empty input
    produces no nodes.
    """
    if shard_paths < 2 or shard_levels < 1:
        raise ValueError("a shard needs room for two paths and one level")
    with temporary_tables(turns.sparkSession):
        paths = _build_paths(_clean_turns(turns), conversations, shard_levels)
        nodes = _build_nodes(_assign_shards(paths, shard_paths))
        with lasting_tables():
            ends = stored(paths.filter("is_end").select("node", "conv_id"), "ends")
            totals = subtree_totals(nodes, ["n_leaves", "saved_tokens"], queue_capacity)
    return PrefixTrie(totals.drop("shard", "parent_shard", "region", "tier"), ends)


def _clean_turns(turns: DataFrame) -> DataFrame:
    rows = turns.filter("conv_id IS NOT NULL").selectExpr(
        "bigint(conv_id) AS conv_id",
        "turn",
        "nvl(role, '') AS role",
        "nvl(text, '') AS text",
    )
    digest = F.expr("unhex(sha2(concat(length(role), ':', role, text), 256))")
    return rows.withColumn("digest", digest)


def _build_paths(
    turns: DataFrame, conversations: DataFrame | None, band_levels: int
) -> DataFrame:
    """Materialize one row per node on each conversation's path, including the root."""
    word_count = regexp_count("text", lit(WORD_PATTERN)).cast("bigint").alias("words")
    turns = stored(
        turns.select("conv_id", "turn", "role", "digest", word_count), "turns"
    )
    roots = turns.select("conv_id")
    if conversations is not None:
        roots = roots.union(conversations.selectExpr("bigint(conv_id)").dropna())
    rows = turns.unionByName(roots.distinct(), allowMissingColumns=True)
    # Only root rows have a null role, so they sort first even among rows with a null turn.
    steps = with_group_position(rows, "conv_id", ["turn", "role", "digest"]).selectExpr(
        "conv_id",
        "position AS depth",
        f"position div {band_levels} AS band",
        "digest",
        "nvl(words, 0) AS words",
        "position = group_size - 1 AS is_end",
        f"group_size > {band_levels} AS has_bands",
        *(f"xxhash64('{half}', position, digest) AS {half}" for half in _HALVES),
    )

    conv_window = Window.partitionBy("conv_id").orderBy("band")
    preceding = conv_window.rowsBetween(Window.unboundedPreceding, -1)
    carry_in = (
        steps.filter("has_bands")
        .groupBy("conv_id", "band")
        .agg(*(bit_xor(half).alias(half) for half in _HALVES))
        .select(
            "conv_id",
            "band",
            *(bit_xor(h).over(preceding).alias(f"{h}_in") for h in _HALVES),
        )
    )
    band_window = Window.partitionBy("conv_id", "band").orderBy("depth")
    path_hashes = {
        f"{half}_path": bit_xor(half)
        .over(band_window)
        .bitwiseXOR(nvl(f"{half}_in", lit(0)))
        for half in _HALVES
    }
    hashed = steps.join(carry_in, ["conv_id", "band"], "left").withColumns(path_hashes)
    node = _node_key("depth", *path_hashes)
    parent = _node_key("depth - 1", *(f"{half}_path ^ {half}" for half in _HALVES))
    keys = node.alias("node"), when(col("depth") > 0, parent).alias("parent")
    paths = hashed.select(
        "conv_id", "depth", "band", "digest", "words", "is_end", *keys
    )
    return stored(paths, "paths")


def _node_key(depth: str, *path_hash: str) -> Column:
    """Build a binary key prefixed with the inverted depth, so keys sort in reverse level order."""
    hex_parts = ", ".join(
        f"lpad(hex({expr}), 16, '0')" for expr in (f"~({depth})", *path_hash)
    )
    return F.expr(f"unhex(concat({hex_parts}))")


def _assign_shards(paths: DataFrame, shard_paths: int) -> DataFrame:
    """Add each node's ``tier`` and ``shard``, which are the same on every path through the node."""
    tier = floor(log(float(shard_paths), "count")).alias("tier")
    hot_nodes = (
        paths.groupBy("node")
        .count()
        .filter(f"count >= {shard_paths}")
        .select("node", tier)
    )
    tiered = attach(paths, stored(hot_nodes, "crowded"), node=col("node")).fillna(
        0, "tier"
    )
    shard_window = Window.partitionBy("conv_id", "band", "tier").orderBy("depth")
    return stored(
        tiered.withColumn("shard", first("node").over(shard_window)), "sharded-paths"
    )


def _build_nodes(paths: DataFrame) -> DataFrame:
    """Materialize the nodes, with ``n_leaves`` and ``saved_tokens`` not yet summed by subtree."""
    merged = paths.groupBy(
        "node", "parent", "depth", "digest", "words", "tier", "shard"
    ).agg(
        F.expr("min(conv_id) AS conv_id"),
        F.expr("count(*) AS n_convs"),
        F.expr("bigint(bool_and(is_end)) AS n_leaves"),
        F.expr("(count(*) - 1) * words AS saved_tokens"),
    )
    merged = stored(merged, "merged-paths")
    regions = (
        paths.filter("node = shard")
        .groupBy("conv_id", "tier")
        .agg(F.max("node").alias("region"))
    )
    children = merged.groupBy(col("parent").alias("node")).agg(
        F.expr("count(*) AS n_children")
    )
    parents = merged.filter("n_leaves = 0").selectExpr(
        "node AS parent", "conv_id AS parent_conv_id", "shard AS parent_shard"
    )
    nodes = (
        lookup(merged, parents, "parent")
        .join(children, "node", "left")
        .fillna(0, "n_children")
    )
    nodes = stored(lookup(nodes, regions, ["conv_id", "tier"]), "nodes")
    discard(paths, merged)
    return nodes


def _digest_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hash_ids(rows: Iterator[dict]) -> str:
        hasher = hashlib.sha256(next(rows)["ids"].encode())
        for row in rows:
            hasher.update(b"," + row["ids"].encode())
        return hasher.hexdigest()

    by_node = groupby(
        (row for batch in batches for row in batch.to_pylist()), itemgetter("node")
    )
    digests = ({"node": node, "ends_sha256": hash_ids(rows)} for node, rows in by_node)
    while chunk := list(islice(digests, _DIGESTS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk)
