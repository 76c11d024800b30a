"""Connected components of an edge list, using alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each step is an
aggregation with a map-side combine followed by a join that splits hot keys, so no task has to hold
an entire component. The number of steps is logarithmic in component size, even for chains.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, greatest, least

from starcast.llm.tables import stored
from starcast.operators.keyed import lookup
from starcast.scratch import discard


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for a two-column edge list. ``root`` is the component's minimum node.

    Roots and isolated nodes are omitted. Duplicate edges, self-loops and edges to null are ignored.
    """
    columns = edge_list.columns
    edges = edge_list.select(
        greatest(*columns).alias("node"), least(*columns).alias("root")
    )
    edges = stored(edges.filter("node <> root").distinct(), "links")
    while not _has_converged(edges):
        previous = edges
        edges = stored(_small_star(_large_star(edges)), "links")
        discard(previous)
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_roots = edges.groupBy("node").agg(F.min("root")).toDF("root", "least")
    return lookup(edges, min_roots, "root").selectExpr(
        "node", "coalesce(least, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_roots = edges.groupBy("node").agg(F.min("root").alias("least"))
    return (
        lookup(edges, min_roots, "node", "inner")
        .selectExpr("if(root = least, node, root) AS node", "least AS root")
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has no other edge."""
    nodes = edges.selectExpr("stack(2, node, 1, root, 0) AS (node, points)")
    degrees = nodes.groupBy("node").agg(
        F.max("points").alias("points"), count("*").alias("links")
    )
    return degrees.filter("points = 1 AND links > 1").count() == 0
