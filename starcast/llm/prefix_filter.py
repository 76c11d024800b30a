"""Split large groups of templated texts by their rarest shingles, without losing any matches.

Implements the prefix filter of Xiao et al., "Efficient Similarity Joins for Near Duplicate
Detection" (2008). Each text's shingles are ranked from most to least frequent. If two texts share
``n`` shingles, the rarest of those has rank ``n`` or higher in both. A match at threshold ``t``
requires ``n`` to be at least ``t`` times the size of either text, and ``2t / (1 + t)`` times the
size of the smaller one. Matching texts therefore share a shingle that meets the first bound in
both and the second in at least one, which is flagged by the ``anchors`` column. Template shingles
are frequent and rank first, so they produce no candidate pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bool_or, count, desc, expr, row_number

from starcast.llm.batches import make_arrow_udf
from starcast.llm.minhash import MinHash
from starcast.llm.tables import stored
from starcast.operators.keyed import lookup
from starcast.scratch import discard

_SPANS_MULTIPLE_CLUSTERS = "min(root) < max(root)"


def group_by_rare_shingles(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Return candidate groups ``(leader, node, root, anchors)`` for distinct ``(node, root, text)``.

    Any two matching texts with different roots share a leader, and at least one of them has
    ``anchors`` set in that group. Texts that cannot have such a match are omitted.
    """
    rare_shingles = _select_rare_shingles(texts, minhash)
    leaders = (
        rare_shingles.groupBy("shingle")
        .agg(
            expr("min(if(anchors, node, NULL)) AS leader"),
            expr(f"{_SPANS_MULTIPLE_CLUSTERS} AS is_shared"),
        )
        .filter("is_shared AND leader IS NOT NULL")
    )
    leaders = stored(leaders.drop("is_shared"), "leaders")
    members = lookup(rare_shingles, leaders, "shingle", "inner", leaders.count())
    groups = members.groupBy("leader", "node", "root").agg(
        bool_or("anchors").alias("anchors")
    )
    groups = stored(groups, "rare_crowds")
    discard(rare_shingles, leaders)
    return groups


def _select_rare_shingles(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Return ``(node, root, shingle, anchors)`` for the shingles that pass the prefix filter.

    Shingles that occur in only one cluster are treated as the rarest, so they need no ranking.
    """
    hash_udf = make_arrow_udf(
        texts.sparkSession, minhash.shingle_hashes, "array<bigint>"
    )
    # Marked nondeterministic only to stop Spark from evaluating the UDF again for a filter.
    hashed = texts.select(
        "node", "root", hash_udf.asNondeterministic()("text").alias("hashes")
    )
    shingles = hashed.selectExpr(
        "node", "root", "size(hashes) AS size", "explode(hashes) AS shingle"
    )
    shingle_counts = shingles.groupBy("shingle").agg(
        count("*").alias("n_texts"), expr(f"{_SPANS_MULTIPLE_CLUSTERS} AS is_shared")
    )
    shared_shingles = stored(
        shingle_counts.filter("is_shared").drop("is_shared"), "shared_shingles"
    )

    frequency_window = Window.partitionBy("node").orderBy(desc("n_texts"), "shingle")
    numerator, denominator = minhash.exact_threshold.as_integer_ratio()
    is_anchor = f"rank * {numerator + denominator}L >= size * {2 * numerator}L"
    rare_shingles = (
        lookup(shingles, shared_shingles, "shingle", "inner", shared_shingles.count())
        .withColumn("rank", row_number().over(frequency_window))
        .filter(f"rank * {denominator}L >= size * {numerator}L")
        .selectExpr("node", "root", "shingle", f"{is_anchor} AS anchors")
    )
    rare_shingles = stored(rare_shingles, "rare_shingles")
    discard(shared_shingles)
    return rare_shingles
