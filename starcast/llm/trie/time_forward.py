"""Compute subtree totals by time-forward processing (Chiang et al., 1995).

Spark sorts the nodes so that children precede their parents. Each task then makes a single pass:
a node sums its pending messages from a priority queue and enqueues its total for its parent.

The input tree is partitioned into connected *shards* of bounded size, which are grouped into
connected *regions*. A region's parent has a higher *tier*. The first pass aggregates within shards.
Subsequent passes aggregate across shard roots, one tier at a time, and a final pass propagates the
root totals into the few shards that have child shards. Messages between tasks are pre-aggregated
before the shuffle, so a parent may have any number of children.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, struct

from starcast.llm.tables import stored
from starcast.llm.trie.spilling_queue import SpillingQueue
from starcast.operators.keyed import collect_distinct_values, union_all
from starcast.scratch import discard, new_folder
from starcast.sources.filesystem import qualify_path
from starcast.tasks import map_batches

# About 50 MB of messages.
QUEUE_CAPACITY = 250_000


def subtree_totals(
    nodes: DataFrame, sum_columns: Sequence[str], queue_capacity: int = QUEUE_CAPACITY
) -> DataFrame:
    """Sum the bigint ``sum_columns`` over each node's subtree and materialize the result.

    ``node`` is a binary key that sorts before the key of its ``parent``. ``shard``,
    ``parent_shard`` and ``region`` hold the root node key of the respective partition, and ``tier``
    is the region's tier. Other columns are passed through.
    """
    sweeper = _Sweeper(tuple(sum_columns), queue_capacity)
    shard_totals = stored(sweeper.sweep(nodes, "shard", "parent"), "within-shards")

    tier_totals: list[DataFrame] = []
    for tier in collect_distinct_values(nodes, "tier"):
        roots = shard_totals.filter(f"node = shard AND tier = {tier}")
        if tier_totals:
            roots = sweeper.deliver(
                union_all(tier_totals).filter("node = region"), "parent_shard", roots
            )
        tier_totals.append(
            stored(sweeper.sweep(roots, "region", "parent_shard"), "across-shards")
        )
    if not tier_totals:
        return shard_totals

    roots = union_all(tier_totals)
    inner_shards = stored(
        roots.selectExpr("parent_shard AS shard").distinct(), "inner-shards"
    )
    receivers = sweeper.deliver(
        roots, "parent", nodes.join(inner_shards, "shard", "semi")
    )
    inner_totals = sweeper.sweep(receivers, "shard", "parent")
    totals = stored(
        shard_totals.join(inner_shards, "shard", "anti").unionByName(inner_totals),
        "subtree-totals",
    )
    discard(shard_totals, inner_shards, *tier_totals)
    return totals


@dataclass(frozen=True)
class _Sweeper:
    amounts: tuple[str, ...]
    queue_capacity: int

    def sweep(self, nodes: DataFrame, partition_col: str, parent_col: str) -> DataFrame:
        """Compute subtree totals per ``partition_col``, propagating them along ``parent_col``."""
        spark = nodes.sparkSession
        spill_dir = qualify_path(spark, new_folder(spark, "queues"))

        def sweep_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            with closing(SpillingQueue(spill_dir, self.queue_capacity)) as queue:
                for batch in filter(len, batches):
                    yield self._sweep_batch(batch, queue, partition_col, parent_col)

        sorted_nodes = nodes.repartition(partition_col).sortWithinPartitions("node")
        return map_batches(
            sorted_nodes, sweep_partition, nodes.schema.toNullable().toDDL()
        )

    def deliver(
        self, senders: DataFrame, parent_col: str, receivers: DataFrame
    ) -> DataFrame:
        """Sum the senders' amounts by ``parent_col`` and add them to the matching receivers."""
        sums = struct(*(F.sum(name).alias(name) for name in self.amounts)).alias(
            "_mail"
        )
        messages = senders.groupBy(col(parent_col).alias("node")).agg(sums)
        updates = {
            name: expr(f"{name} + coalesce(_mail.{name}, 0)") for name in self.amounts
        }
        return (
            receivers.join(messages, "node", "left").withColumns(updates).drop("_mail")
        )

    def _sweep_batch(
        self,
        batch: pa.RecordBatch,
        queue: SpillingQueue,
        partition_col: str,
        parent_col: str,
    ) -> pa.RecordBatch:
        columns = (
            batch[name].to_pylist()
            for name in ("node", partition_col, parent_col, *self.amounts)
        )
        totals = []
        for node, root, parent, *total in zip(*columns):
            for _, *child_total in queue.pop_due(node):
                total = [acc + value for acc, value in zip(total, child_total)]
            if node != root:
                queue.push((parent, *total))
            totals.append(total)
        for name, column in zip(self.amounts, zip(*totals)):
            field_index = batch.schema.get_field_index(name)
            batch = batch.set_column(field_index, name, pa.array(column, pa.int64()))
        return batch
