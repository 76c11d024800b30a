"""Count term frequencies by language and source.

Each task sorts term pointers for a few megabytes of text at a time. Texts are first sorted by
language and source, so each run of equal terms is grouped by language, then source, then document.
Tasks emit only the sizes and counts of those groups. This map-side aggregation prevents frequent
terms from causing skew.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from starcast.llm.audit.pointer_sort import TermPointers, sort_pointers
from starcast.llm.batches import rebatch_by_size, use_small_batches
from starcast.llm.tables import attach, stored
from starcast.scratch import discard
from starcast.tasks import map_batches

# Sorting uses about 20 times as much memory as the input text.
SLICE_BYTES = 8 << 20

_TERM_COUNT_SCHEMA = (
    "lang string, term string, n_documents bigint, lang_count bigint, "
    "sources array<string>, counts array<bigint>"
)
_TERMS_PER_BATCH = 20_000


def select_labelled_texts(documents: DataFrame) -> DataFrame:
    """Select ``(lang, source, text)``, replacing nulls with empty strings."""
    return documents.select("lang", "source", "text").fillna("")


def count_terms(
    documents: DataFrame, min_documents: int, slice_bytes: int = SLICE_BYTES
) -> DataFrame:
    """Return a materialized ``(lang, source, term, count, lang_count, n_documents)`` table.

    Terms that occur in at least ``min_documents`` documents of a language get one row per source
    that contains them. ``lang_count`` and ``n_documents`` are language-wide totals. A term is a run
    of ASCII letters, which are lowercased, and non-ASCII characters.

    A null language, source or text is treated as an empty string. Duplicate rows count as separate
    documents, and a text larger than ``slice_bytes`` is not split. Other columns are ignored, and
    empty input produces an empty table.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in rebatch_by_size(batches, "text", slice_bytes):
            yield from count_runs(texts).to_batches(_TERMS_PER_BATCH)

    use_small_batches(documents.sparkSession)
    partial_counts = stored(
        map_batches(
            select_labelled_texts(documents), count_partition, _TERM_COUNT_SCHEMA
        ),
        "term-runs",
    )
    sum_exprs = (F.sum(name).alias(name) for name in ("lang_count", "n_documents"))
    vocabulary = (
        partial_counts.groupBy("lang", "term")
        .agg(*sum_exprs)
        .filter(col("n_documents") >= min_documents)
    )
    vocabulary = stored(vocabulary, "kept-terms")

    source_counts = partial_counts.select("lang", "term", "sources", "counts")
    counts = (
        attach(source_counts, vocabulary, lang=col("lang"), term=col("term"))
        .filter("lang_count IS NOT NULL")
        .selectExpr(
            *vocabulary.columns, "inline(arrays_zip(sources, counts)) AS (source, n)"
        )
        .groupBy("lang", "source", "term", "lang_count", "n_documents")
        .agg(F.sum("n").alias("count"))
    )
    counts = stored(counts, "term-counts")
    discard(partial_counts, vocabulary)
    return counts


def count_runs(texts: pa.Table) -> pa.Table:
    """Aggregate ``(lang, source, text)`` to one row per language and term, with per-source counts."""
    texts = texts.sort_by([("lang", "ascending"), ("source", "ascending")])
    langs, sources = (texts[name].combine_chunks() for name in ("lang", "source"))
    terms = TermPointers(texts["text"])
    order, is_run_start = sort_pointers(terms)
    doc_indices = terms.owners[order]

    def detect_changes(labels: pa.Array) -> np.ndarray:
        return (
            np.diff(
                labels.dictionary_encode().indices.to_numpy()[doc_indices], prepend=-1
            )
            != 0
        )

    is_lang_start = is_run_start | detect_changes(langs)
    lang_starts = np.flatnonzero(is_lang_start)
    source_starts = np.flatnonzero(is_lang_start | detect_changes(sources))
    doc_starts = np.flatnonzero(is_run_start | (np.diff(doc_indices, prepend=-1) != 0))
    bounds = np.append(lang_starts, len(order))
    offsets = pa.array(source_starts.searchsorted(bounds), pa.int32())
    return pa.table(
        {
            "lang": langs.take(doc_indices[lang_starts]),
            "term": terms.strings(order[lang_starts]).cast(pa.string()),
            "n_documents": np.diff(doc_starts.searchsorted(bounds)),
            "lang_count": np.diff(bounds),
            "sources": pa.ListArray.from_arrays(
                offsets, sources.take(doc_indices[source_starts])
            ),
            "counts": pa.ListArray.from_arrays(
                offsets, np.diff(source_starts, append=len(order))
            ),
        }
    )
