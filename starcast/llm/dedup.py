"""Cluster near-duplicate documents with b-bit MinHash, verifying matches on full shingle sets.

1. Sketch every text in one pass. Exact duplicates collapse into one *node* before any comparison.
2. Bucket the nodes that match on an entire LSH band. A bucket's smallest node is its *leader*, and
   the members of all buckets with the same leader form a candidate group (the ``crowd`` column).
3. Compare each group in a *tile*: first by packed signature, then by text where the estimated
   similarity makes a match plausible. A tile returns at most one edge per node, not every pair.
4. Hash-partition groups that are too large for one tile across several. This resolves a group of
   close duplicates in linear time. Its *outliers*, the members outside its largest cluster, are
   then compared with all members block by block, so no bucket is ever truncated.
5. If a group has more than one block of outliers, such as pages generated from one template, split
   it first by prefix filtering on its rarest shingles. This does not lose any edges either.
6. Compute the connected components of the edges.

Texts are only materialized or shuffled to tiles for nodes that share a bucket.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    expr,
    isnull,
    monotonically_increasing_id,
    posexplode,
    struct,
)

from starcast.functions.arrays import to_matrix, values
from starcast.llm.batches import make_arrow_udf
from starcast.llm.components import connected_components
from starcast.llm.minhash import SKETCH_TYPE, MinHash
from starcast.llm.prefix_filter import group_by_rare_shingles
from starcast.llm.tables import attach, unique_column_name, stored, text_digest
from starcast.operators.keyed import lookup
from starcast.scratch import discard

# Average number of shingles per block. A tile consists of one or two blocks.
BLOCK_SHINGLES = 1 << 19
# Short texts count as this many shingles, which also bounds the number of pairs in a tile.
_LEAST_LOAD = 256
_TILE = ["crowd", "low_block", "high_block"]


def find_duplicate_clusters(
    documents: DataFrame,
    minhash: MinHash = MinHash(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``(doc_id, text_sha256, n_shingles, component_id)`` for each ``(doc_id, text)`` row.

    ``component_id`` is the smallest id in the row's cluster, including its own. Words are split on
    ASCII whitespace and A-Z is lowercased. A text shorter than the shingle size forms a single
    shingle. Null texts and texts without words have no shingles and never match, and rows with a
    null id never match either. Rows with duplicate ids are each clustered by their own text. Long
    texts are not truncated, other columns are ignored regardless of name, and empty input produces
    empty output.
    """
    sketch_udf = make_arrow_udf(documents.sparkSession, minhash.sketch, SKETCH_TYPE)
    sketches = documents.select(
        "doc_id", text_digest().alias("text_sha256"), sketch_udf("text").alias("sketch")
    )
    sketches = stored(sketches.select("doc_id", "text_sha256", "sketch.*"), "sketches")
    nodes = stored(_build_text_nodes(sketches), "nodes")
    members = stored(_bucket_members(nodes), "members")
    candidates = stored(_select_candidates(documents, nodes, members), "candidates")
    roots = _cluster_candidates(members, candidates, minhash, block_shingles)

    clustered = nodes.join(roots, "node", "left").selectExpr(
        "text_sha256", "doc_id", "n_rows", "coalesce(root, node) AS root"
    )
    min_ids = clustered.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    duplicates = lookup(clustered, min_ids, "root").filter(
        "n_rows > 1 OR doc_id <> component_id"
    )
    duplicates = stored(duplicates.select("text_sha256", "component_id"), "classes")
    discard(nodes, members, candidates, roots)

    result = sketches.select("doc_id", "text_sha256", "n_shingles")
    component_id = expr("if(component_id < doc_id, component_id, doc_id)")
    result = attach(result, duplicates, text_sha256=col("text_sha256"))
    return result.withColumn("component_id", component_id)


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, preserving all columns.

    Rows with the same id and text are deduplicated to one. Rows with no match are all kept.
    """
    is_first = unique_column_name(documents, "is_first")
    duplicates = (
        find_duplicate_clusters(documents, minhash)
        .groupBy("doc_id", "text_sha256")
        .agg(
            expr("every(doc_id <=> component_id)").alias(is_first),
            count("*").alias("n"),
        )
        .filter(f"NOT {is_first} OR n > 1")
    )
    duplicates = stored(duplicates.drop("n"), "contested")
    flagged = attach(
        documents, duplicates, doc_id=col("doc_id"), text_sha256=text_digest()
    )
    deduped = flagged.filter(isnull(is_first))
    if not duplicates.filter(is_first).isEmpty():
        deduped = deduped.union(
            flagged.filter(is_first).dropDuplicates(["doc_id", "text"])
        )
    return deduped.drop(is_first)


def _build_text_nodes(sketches: DataFrame) -> DataFrame:
    """Assign a node id to each distinct text with shingles. The ids do not affect the result."""
    return (
        sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("text_sha256", "n_shingles", "signature", "buckets")
        .agg(F.min("doc_id").alias("doc_id"), count("*").alias("n_rows"))
        .withColumn("node", monotonically_increasing_id())
    )


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Return ``(leader, node)`` for buckets with multiple nodes, deduplicated across bands."""
    banded = nodes.select(explode("buckets").alias("bucket"), "node")
    leaders = (
        banded.groupBy("bucket")
        .agg(F.min("node").alias("leader"), count("*").alias("n"))
        .filter("n > 1")
    )
    leaders = stored(leaders.drop("n"), "leaders")
    return (
        lookup(banded, leaders, "bucket", "inner", leaders.count())
        .drop("bucket")
        .distinct()
    )


def _select_candidates(
    documents: DataFrame, nodes: DataFrame, members: DataFrame
) -> DataFrame:
    """Return ``(node, load, signature, text)`` for the nodes that share a bucket."""
    matched = nodes.join(members.select("node").distinct(), "node", "semi").selectExpr(
        "node",
        "doc_id",
        "text_sha256",
        "signature",
        f"greatest(n_shingles, {_LEAST_LOAD}) AS load",
    )
    texts = documents.select("doc_id", "text")
    return (
        attach(
            texts,
            stored(matched, "wanted"),
            doc_id=col("doc_id"),
            text_sha256=text_digest(),
        )
        .filter("node IS NOT NULL")
        .drop("doc_id")
        .distinct()
    )


def _cluster_candidates(
    members: DataFrame, candidates: DataFrame, minhash: MinHash, block_shingles: int
) -> DataFrame:
    """Return ``(node, root)`` for the nodes that are connected to a smaller node."""
    n_blocks = ceil(F.sum("load") / block_shingles).alias("n_blocks")
    member_loads = members.join(candidates.select("node", "load"), "node")
    groups = lookup(
        member_loads, member_loads.groupBy("leader").agg(n_blocks), "leader"
    )
    groups = stored(groups, "crowds")
    roots = connected_components(
        _links(_build_leader_tiles(groups), candidates, minhash)
    )

    multi_block_groups = groups.filter("n_blocks > 1")
    if not multi_block_groups.isEmpty():
        pending = multi_block_groups.join(roots, "node", "left").selectExpr(
            "leader", "node", "load", "coalesce(root, node) AS root", "true AS anchors"
        )
        pending = _split_skewed_groups(
            stored(pending, "unsettled"), candidates, minhash, block_shingles
        )
        tiles = _build_block_tiles(pending, block_shingles)
        roots = connected_components(roots.union(_links(tiles, candidates, minhash)))
    discard(groups)
    return roots


def _build_leader_tiles(groups: DataFrame) -> DataFrame:
    """Hash-partition each group into blocks, replicating the leader to every block."""
    blocks = "if(node = leader, sequence(0, n_blocks - 1), array(pmod(xxhash64(node), n_blocks)))"
    return groups.selectExpr(
        "leader AS crowd",
        f"explode({blocks}) AS low_block",
        "0L AS high_block",
        "node",
        "node AS root",
    )


def _find_mixed_groups(members: DataFrame) -> DataFrame:
    """Return ``(leader, main_root, stray_load)`` for groups that contain multiple clusters."""
    return (
        members.groupBy("leader", "root")
        .agg(F.sum("load").alias("load"))
        .groupBy("leader")
        .agg(
            F.max(struct("load", "root")).alias("largest"), F.sum("load").alias("total")
        )
        .selectExpr(
            "leader", "largest.root AS main_root", "total - largest.load AS stray_load"
        )
        .filter("stray_load > 0")
    )


def _split_skewed_groups(
    members: DataFrame, candidates: DataFrame, minhash: MinHash, block_shingles: int
) -> DataFrame:
    """Split groups with more than one block of outliers into subgroups sharing a rare shingle."""
    skewed = _find_mixed_groups(members).filter(f"stray_load > {block_shingles}")
    if skewed.isEmpty():
        return members
    flagged = lookup(members, stored(skewed, "tangled"), "leader")
    nodes = flagged.filter("stray_load IS NOT NULL").select("node", "root").distinct()
    split = group_by_rare_shingles(
        candidates.select("node", "text").join(nodes, "node"), minhash
    )
    # Node ids are non-negative, so negative subgroup ids cannot collide with the unsplit groups.
    split = split.withColumn("leader", -1 - col("leader"))
    unsplit = flagged.filter("stray_load IS NULL").select(*members.columns)
    return stored(
        unsplit.unionByName(split.join(candidates["node", "load"], "node")), "finer"
    )


def _build_block_tiles(members: DataFrame, block_shingles: int) -> DataFrame:
    """Build tiles that pair group members if either is an outlier and either has ``anchors`` set.

    The two flags define four categories (the ``sort`` bitmask), each hash-partitioned into its own
    blocks. Two blocks form a tile if the bitwise OR of their categories has both flags set.
    """
    flagged = lookup(
        members, _find_mixed_groups(members), "leader", "inner"
    ).withColumn("sort", expr("if(root = main_root, 0, 2) + int(anchors)"))
    counts = (
        f"ceil(sum(if(sort = {mask}, load, 0)) / {block_shingles})" for mask in range(4)
    )
    groups = flagged.groupBy("leader").agg(array(*map(expr, counts)).alias("n_blocks"))
    return (
        lookup(flagged, groups, "leader", "inner")
        .withColumn("block", expr("4 * pmod(xxhash64(node), n_blocks[sort]) + sort"))
        .select("*", posexplode("n_blocks").alias("other_sort", "n_others"))
        .filter("(sort | other_sort) = 3 AND n_others > 0")
        .withColumn(
            "partner", expr("explode(sequence(other_sort, 4 * n_others - 1, 4))")
        )
        .filter("partner <> block")
        .selectExpr(
            "leader AS crowd",
            "least(block, partner) AS low_block",
            "greatest(block, partner) AS high_block",
            "node",
            "root",
        )
    )


def _links(tiles: DataFrame, candidates: DataFrame, minhash: MinHash) -> DataFrame:
    """Find the edges between clusters in each tile, joining texts only for plausible matches."""

    def prefilter(tile: pa.Table) -> pa.Table:
        plausible = minhash.plausible(
            to_matrix(tile, "signature", -1), values(tile, "root")
        )
        return tile.filter(plausible.any(axis=1))

    def verify_matches(tile: pa.Table) -> pa.Table:
        roots = values(tile, "root")
        plausible = minhash.plausible(to_matrix(tile, "signature", -1), roots)
        new_roots = minhash.linked(tile["text"].combine_chunks(), plausible, roots)
        return pa.table(
            {"node": roots[new_roots != roots], "root": new_roots[new_roots != roots]}
        )

    with_signatures = tiles.join(candidates.select("node", "signature"), "node")
    filtered = with_signatures.groupBy(*_TILE).applyInArrow(
        prefilter, with_signatures.schema
    )
    with_texts = filtered.join(candidates.select("node", "text"), "node")
    return with_texts.groupBy(*_TILE).applyInArrow(
        verify_matches, "node bigint, root bigint"
    )
