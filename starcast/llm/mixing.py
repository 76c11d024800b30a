"""Resample sources to target weights using hash thresholds instead of a global sort.

Each document has a deterministic hash, its ``position``. A source upsampled to 2.3 times its size
emits every document twice, plus a third copy of those whose position is below a threshold. To find
the threshold, sizes are summed by source and hash prefix. Only the bucket in which the budget is
reached is then refined, until it holds a single position. The corpus is never sorted or shuffled.
Only the histograms are, and they are aggregated map-side, so large sources do not cause skew.

Multiple budgets are planned together. Their mixes are nested: each is a subset of every larger one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    explode,
    expr,
    least,
    lit,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from starcast.llm.tables import attach, unique_column_name, stored
from starcast.llm.words import WORD_PATTERN
from starcast.operators.keyed import union_all
from starcast.operators.ranking import with_position

POSITION_BITS = 60
BUCKET_BITS = 10
_PLAN_COLUMNS = ["source", "share", "source_size", "target", "epochs"]


def measure(documents: DataFrame) -> DataFrame:
    """Materialize ``(doc_id, source, size, position)`` per row, where size is the word count.

    Null text has size 0, long texts are not truncated, and duplicate rows are each counted. Other
    columns are ignored regardless of name. Empty input produces empty output.
    """
    size = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("bigint")
    doc_sizes = documents.select(
        "doc_id", "source", size.alias("size"), _position().alias("position")
    )
    return stored(doc_sizes, "sizes")


def cyclic_weights(doc_sizes: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Return ``(source, weight)``, assigned round-robin in code point order with nulls last."""
    sources = doc_sizes.select("source").distinct()
    indexed_sources = with_position(sources, [col("source").asc_nulls_last()], "number")
    weights = array(*(lit(float(weight)) for weight in weight_cycle))
    return indexed_sources.select(
        "source", weights[col("number") % len(weight_cycle)].alias("weight")
    )


def plan_mix(
    doc_sizes: DataFrame,
    weights: DataFrame,
    shares: Sequence[float] = (1.0,),
    max_epochs: int = 3,
) -> DataFrame:
    """Return ``(source, share, source_size, target, epochs, threshold)`` for each of ``shares``.

    Each share defines a budget as a fraction of the total corpus size, which is allocated according
    to ``weights (source, weight)``. A source is capped at ``max_epochs`` times its size, and the
    excess is redistributed to the others by weight. Null is treated as a regular source. Sources
    without a positive weight are not sampled, and multiple weights for a source are summed.

    Each source ends up within half a document of its target. Rows with the same ID and text count
    as one document for this bound, since they are sampled together.
    """
    positive_weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").alias("weight"))
    )
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = attach(
        source_sizes, stored(positive_weights, "weights"), source=col("source")
    ).selectExpr(
        "source",
        "source_size",
        "double(coalesce(weight, 0)) AS weight",
        f"double(source_size * {max_epochs}) AS cap",
    )
    sources = stored(sources, "sources")
    targets = union_all(
        _compute_targets(sources, share) for share in sorted(set(shares))
    )
    epochs_sql = "coalesce(floor(try_divide(target, source_size)), 0)"
    return stored(
        _compute_thresholds(doc_sizes, targets.withColumn("epochs", expr(epochs_sql))),
        "mix",
    )


def count_copies(doc_sizes: DataFrame, plan: DataFrame) -> DataFrame:
    """Join each row to its source's plan for every budget and add the number of ``copies``."""
    joined = attach(doc_sizes, plan, source=col("source"))
    return joined.withColumn("copies", expr("epochs + int(position < threshold)"))


def apply_mix(documents: DataFrame, plan: DataFrame, share: float = 1.0) -> DataFrame:
    """Repeat or drop the rows of ``documents`` according to the plan for one budget.

    Duplicate rows get the same number of copies. All columns pass through unchanged regardless of
    name. Empty input produces empty output.
    """
    rule_col = unique_column_name(documents, "rule")
    rules = plan.filter(col("share") == share).select(
        "source", struct("epochs", "threshold").alias(rule_col)
    )
    copies = col(rule_col).epochs + (_position() < col(rule_col).threshold).cast("int")
    exploded = explode(array_repeat(lit(0), copies.cast("int")))
    return (
        attach(documents, rules, source=col("source"))
        .withColumn(rule_col, exploded)
        .drop(rule_col)
    )


def _position() -> Column:
    return shiftrightunsigned(xxhash64("doc_id", "text"), 64 - POSITION_BITS)


def _compute_targets(sources: DataFrame, share: float) -> DataFrame:
    """Allocate by water-filling: raise words per unit weight until the budget or all caps are hit."""
    words_per_weight = 0.0
    while True:
        is_capped = col("weight") * words_per_weight >= col("cap")
        budget, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size") * share,
            F.sum(when(is_capped, col("cap")).otherwise(0.0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (budget - capped_size) / uncapped_weight <= words_per_weight
        ):
            break
        words_per_weight = (budget - capped_size) / uncapped_weight
    target = least("cap", col("weight") * words_per_weight)
    return sources.withColumns({"share": lit(float(share)), "target": target})


def _compute_thresholds(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Refine each plan's boundary bucket (``prefix``) until its ``threshold`` is resolved."""
    plans = targets.selectExpr(
        *_PLAN_COLUMNS,
        "target - epochs * source_size AS wanted",
        "0L AS prefix",
        "if(target > epochs * source_size, NULL, 0L) AS threshold",
    )
    resolved_plans = []
    for shift in range(POSITION_BITS, -1, -BUCKET_BITS):
        plans = stored(plans, "boundaries")
        resolved_plans.append(
            plans.filter("threshold IS NOT NULL").select(*_PLAN_COLUMNS, "threshold")
        )
        plans = plans.filter("threshold IS NULL").drop("threshold")
        if plans.isEmpty():
            break
        plans = _refine_boundary_buckets(doc_sizes, plans, shift)
    return union_all(resolved_plans)


def _refine_boundary_buckets(
    doc_sizes: DataFrame, plans: DataFrame, shift: int
) -> DataFrame:
    """Split each boundary bucket and keep the sub-bucket where cumulative size hits ``wanted``."""
    non_empty_docs = doc_sizes.filter("size > 0").select("source", "size", "position")
    joined = attach(
        non_empty_docs,
        plans,
        source=col("source"),
        prefix=shiftright("position", shift),
    )
    histogram = (
        joined.filter("wanted IS NOT NULL")
        .groupBy(
            *_PLAN_COLUMNS,
            "wanted",
            shiftright("position", shift - BUCKET_BITS).alias("prefix"),
        )
        .agg(
            F.sum("size").alias("size"),
            F.min("position").alias("lowest"),
            F.max("position").alias("highest"),
        )
    )
    # Each window partition holds the buckets of one plan, so at most 2 ** BUCKET_BITS rows.
    cumulative_size = F.sum("size").over(
        Window.partitionBy("source", "share").orderBy("prefix")
    )
    return (
        histogram.withColumn("wanted", col("wanted") - (cumulative_size - col("size")))
        .filter("wanted > 0 AND wanted <= size")
        .selectExpr(
            *_PLAN_COLUMNS,
            "wanted",
            "prefix",
            "if(lowest = highest, lowest + int(2 * wanted >= size), NULL) AS threshold",
        )
    )
