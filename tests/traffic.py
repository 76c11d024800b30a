"""Helpers for measuring the shuffle volume of a query plan."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


@contextmanager
def as_if_large(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcast joins and partition coalescing so small tables are planned like large ones."""
    overrides = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    original_conf = {key: spark.conf.get(key) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def collect_shuffle_stats(df: DataFrame) -> list[tuple[list[str], int]]:
    """Execute ``df`` and return the column names and records written for each shuffle in its plan."""

    def walk(node) -> Iterator[tuple[list[str], int]]:
        name, children = node.nodeName(), node.children()
        if name == "AdaptiveSparkPlan":
            yield from walk(node.executedPlan())
        elif name.endswith("QueryStage"):
            yield from walk(node.plan())
        elif name == "Exchange":
            records_written = node.metrics().apply("shuffleRecordsWritten").value()
            yield list(node.schema().fieldNames()), records_written
        for i in range(children.size()):
            yield from walk(children.apply(i))

    df.collect()
    return list(walk(df._jdf.queryExecution().executedPlan()))
