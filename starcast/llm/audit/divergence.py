"""Measure vocabulary divergence between the sources of a language and find distinctive terms.

Each source assigns a smoothed relative frequency (its *share*) to every term in the language's
vocabulary. Shares are integers in parts per billion, so sums are exact. The distance between two
sources is the L1 distance between their shares, which is twice their total variation distance.
Shares are stored sparsely: only terms that occur in a source have a row. All other terms take the
source's *floor* share, so only their number is needed.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    greatest,
    least,
)

from starcast.functions.arrays import values
from starcast.llm.audit.term_counts import (
    SLICE_BYTES,
    count_terms,
    select_labelled_texts,
)
from starcast.llm.tables import attach, stored
from starcast.operators.ranking import top_k
from starcast.tasks import ship_package

WHOLE_SHARE = 10**9

_TILE = ["lang", "stripe", "low_block", "high_block"]
_DISTANCES = "lang string, source string, other string, distance bigint"


@dataclass(frozen=True)
class SourceProfiles:
    """Smoothed term distributions for each source.

    ``sources`` has one row per language and source, with the language's ``n_terms`` and
    ``n_sources`` and the source's ``floor_share``. ``shares`` has one row per term that occurs in a
    source, with its ``count`` and ``share`` in that source and its language-wide ``lang_share``.
    """

    sources: DataFrame
    shares: DataFrame

    def distances(self, tile_sources: int = 128, tile_terms: int = 2048) -> DataFrame:
        """Return ``(lang, source, other, distance)`` for each ordered source pair in a language.

        Each task processes one tile at a time: about ``tile_terms`` terms for two blocks of
        ``tile_sources`` sources. Partial distances are then summed across tiles, so the tile sizes
        do not affect the result.
        """
        ship_package(self.sources.sparkSession)
        n_stripes = f"greatest(1, ceil(n_terms / {tile_terms}))"
        n_blocks = f"ceil(n_sources / {tile_sources})"
        common_cols = (
            "lang",
            "source",
            f"pmod(xxhash64(source), {n_blocks}) AS block",
            "n_sources",
        )
        explode_stripes = f"explode(sequence(0, {n_stripes} - 1)) AS stripe"
        source_rows = self.sources.selectExpr(
            *common_cols, explode_stripes, "floor_share AS share", "n_terms"
        )
        term_rows = self.shares.selectExpr(
            *common_cols,
            f"pmod(xxhash64(term), {n_stripes}) AS stripe",
            "share",
            "term",
        )
        tiles = (
            source_rows.unionByName(term_rows, allowMissingColumns=True)
            .withColumn("partner", expr(f"explode(sequence(0, {n_blocks} - 1))"))
            .withColumn("low_block", least("block", "partner"))
            .withColumn("high_block", greatest("block", "partner"))
            .drop("partner", "n_sources")
        )
        partial_distances = tiles.groupBy(_TILE).applyInArrow(
            _compute_tile_distances, _DISTANCES
        )
        return partial_distances.groupBy("lang", "source", "other").agg(
            F.sum("distance").alias("distance")
        )

    def distinctive_terms(self, k: int) -> DataFrame:
        """Return each source's top k overrepresented terms: ``(lang, source, term, excess, rank)``.

        ``excess`` is the source's share minus the language's. Ties are broken by term byte order.
        """
        overrepresented = self.shares.filter("share > lang_share").selectExpr(
            "lang", "source", "term", "share - lang_share AS excess"
        )
        return top_k(overrepresented, ["lang", "source"], [desc("excess"), "term"], k)


def profile_sources(
    documents: DataFrame,
    min_documents: int = 30,
    smoothing: int = 5,
    slice_bytes: int = SLICE_BYTES,
) -> SourceProfiles:
    """Compute smoothed term shares for each source from ``(lang, source, text)`` rows.

    A language's vocabulary is the terms that occur in at least ``min_documents`` of its documents.
    ``smoothing`` is added to each count, and a share is the resulting frequency in parts per
    billion, rounded down, plus one. Every source is profiled, even if it has no vocabulary terms.
    If a language's vocabulary is empty, all of its distances are 0. See ``count_terms`` for how
    nulls, duplicates and other edge cases are handled.
    """
    if smoothing < 1:
        raise ValueError(
            "without smoothing, a source that uses no kept term has no shares"
        )

    def smoothed_share(count_expr: str, total_expr: str) -> Column:
        # Use decimal because a count times one billion overflows 64 bits in a large corpus.
        scaled = f"CAST({count_expr} + {smoothing} AS decimal(20)) * {WHOLE_SHARE}"
        return expr(
            f"1 + {scaled} div greatest(1, {total_expr} + {smoothing} * n_terms)"
        )

    counts = count_terms(documents, min_documents, slice_bytes)
    zero_counts = select_labelled_texts(documents).selectExpr(
        "lang", "source", "0L AS count"
    )
    totals = (
        zero_counts.union(counts.select(*zero_counts.columns))
        .groupBy("lang", "source")
        .agg(F.sum("count").alias("total"))
    )
    totals = stored(totals, "source-totals")
    vocab_sizes = counts.groupBy("lang").agg(count_distinct("term").alias("n_terms"))
    lang_stats = (
        totals.groupBy("lang")
        .agg(count("*").alias("n_sources"), F.sum("total").alias("lang_total"))
        .join(vocab_sizes, "lang", "left")
        .fillna(0, "n_terms")
    )
    sources = attach(totals, stored(lang_stats, "languages"), lang=col("lang"))
    sources = stored(
        sources.withColumn("floor_share", smoothed_share("0", "total")), "sources"
    )
    shares = attach(
        counts, sources, lang=col("lang"), source=col("source")
    ).withColumns(
        {
            "share": smoothed_share("count", "total"),
            "lang_share": smoothed_share("lang_count", "lang_total"),
        }
    )
    return SourceProfiles(sources, shares)


def _compute_tile_distances(key: tuple[pa.Scalar, ...], tile: pa.Table) -> pa.Table:
    """Compute a tile's contribution to each pairwise distance, relative to a baseline.

    The baseline is the distance if every term had the floor share. Only the first stripe adds it.
    """
    lang, stripe, low_block, high_block = (scalar.as_py() for scalar in key)
    source_rows = tile.filter(tile["term"].is_null())
    term_rows = tile.filter(tile["term"].is_valid())
    source_names = source_rows["source"].combine_chunks()
    floor_shares = values(source_rows, "share")
    terms = term_rows["term"].combine_chunks().dictionary_encode()
    shares = np.repeat(floor_shares[:, None], len(terms.dictionary), axis=1)
    observed_idx = (
        pc.index_in(term_rows["source"], source_names).to_numpy(),
        terms.indices.to_numpy(),
    )
    shares[observed_idx] = values(term_rows, "share")

    left, right = (
        np.flatnonzero(values(source_rows, "block") == b)
        for b in (low_block, high_block)
    )
    floor_weight = (source_rows["n_terms"][0].as_py() if stripe == 0 else 0) - len(
        terms.dictionary
    )
    distances = floor_weight * np.abs(floor_shares[left, None] - floor_shares[right])
    right_shares = shares[right]
    for row, source in zip(distances, left):
        row += np.abs(right_shares - shares[source]).sum(axis=1)

    rows, columns = np.nonzero((left[:, None] < right) | (low_block != high_block))
    source_idx = np.append(left[rows], right[columns])
    other_idx = np.append(right[columns], left[rows])
    return pa.table(
        {
            "lang": pa.repeat(pa.scalar(lang, pa.string()), len(source_idx)),
            "source": source_names.take(source_idx),
            "other": source_names.take(other_idx),
            "distance": np.tile(distances[rows, columns], 2),
        }
    )
