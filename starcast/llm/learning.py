"""Shared text classifier utilities: sparse hashed features and training on a bounded sample."""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate, pairwise
from operator import itemgetter
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, coalesce, lit

from starcast.llm.batches import bounded_slices, use_small_batches
from starcast.operators.keyed import create_small_df
from starcast.tasks import map_batches

Model = TypeVar("Model")
Example = tuple[np.ndarray, np.ndarray]

# Texts that exceed this fraction of the sample's character budget are considered long.
_LONG_TEXT_FRACTION = 0.01


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix with one row per text: row ``i`` spans ``offsets[i]`` to ``offsets[i + 1]``."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def of_shares(cls, keys: np.ndarray, n_rows: int, bits: int) -> SparseRows:
        """Build per-row relative frequencies from ``keys`` encoded as ``row << bits | column``."""
        keys = np.sort(keys)
        is_first = np.ones(len(keys), bool)
        is_first[1:] = keys[1:] != keys[:-1]
        run_starts = np.flatnonzero(is_first)
        counts = np.diff(run_starts, append=len(keys))
        unique_keys = keys[run_starts].astype(np.int64)
        rows = unique_keys >> bits
        frequencies = counts / np.bincount(rows, counts, n_rows)[rows]
        return cls(
            np.searchsorted(rows, np.arange(n_rows + 1)),
            (unique_keys & ((1 << bits) - 1)).astype(np.int32),
            frequencies.astype(np.float32),
        )

    def __iter__(self) -> Iterator[Example]:
        for start, end in pairwise(self.offsets.tolist()):
            yield self.columns[start:end], self.values[start:end]

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Multiply each row by a weight vector, or by a weight matrix with one row per feature."""
        products = [values @ weights.take(columns, axis=0) for columns, values in self]
        return np.array(products, np.float64).reshape(len(products), *weights.shape[1:])


def vectorize_texts(
    texts: pa.Array, featurize: Callable[[pa.Array], SparseRows]
) -> list[Example]:
    """Return the sparse feature vector of each text."""
    return [row for chunk in bounded_slices(texts) for row in featurize(texts[chunk])]


def fit_on_sample(
    documents: DataFrame,
    labels: DataFrame,
    fit: Callable[[pa.Array, list], Model],
    max_examples: int,
    max_chars: int,
) -> Model:
    """Run ``fit(texts, labels)`` on a bounded sample in a single task and return the model.

    ``labels`` has columns ``doc_id``, ``label`` and ``priority``. The ``max_examples`` texts with
    the lowest priority values are candidates, from which ``_sample_within_budget`` selects about
    ``max_chars`` characters of untruncated text. Selection uses text lengths, so only the selected
    texts are shuffled. They are passed to ``fit`` in priority order. The sample is independent of
    partitioning and core count.
    """
    spark = documents.sparkSession
    sort_columns = ["priority", "doc_id", "label", "digest"]
    use_small_batches(spark)
    texts = documents.select("doc_id", coalesce("text", lit("")).alias("text"))
    top_labels = labels.orderBy("priority", "doc_id", "label").limit(max_examples)
    candidates = (
        texts.join(broadcast(top_labels), "doc_id")
        .selectExpr(
            *labels.columns, "xxhash64(text) AS digest", "length(text) AS n_chars"
        )
        .distinct()
    )
    selected = _sample_within_budget(
        candidates.orderBy(sort_columns).limit(max_examples).collect(), max_chars
    )
    sample = (
        texts.join(
            broadcast(create_small_df(spark, selected, candidates.schema.toDDL())),
            "doc_id",
        )
        .filter("xxhash64(text) = digest")
        .distinct()
        .repartition(1)
        .sortWithinPartitions(sort_columns)
    )

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batch_list := list(batches):
            table = pa.Table.from_batches(batch_list)
            model = fit(table["text"].combine_chunks(), table["label"].to_pylist())
            yield pa.record_batch({"model": [pickle.dumps(model)]})

    (model_row,) = map_batches(sample, train, "model binary").collect() or [None]
    return (
        pickle.loads(model_row.model)
        if model_row
        else fit(pa.array([], pa.string()), [])
    )


def _sample_within_budget(candidates: list[Row], max_chars: int) -> list[Row]:
    """Select texts until ``max_chars`` is reached, so that no single label or text dominates.

    Within each label, texts keep their input order, except that long texts go last. Across labels,
    the next text selected is the one with the lowest cumulative character count for its label.
    """
    chars_by_label: Counter = Counter()
    keyed_rows = []
    for row in sorted(
        candidates, key=lambda row: row.n_chars > max_chars * _LONG_TEXT_FRACTION
    ):
        chars_by_label[row.label] += row.n_chars
        keyed_rows.append((chars_by_label[row.label], row))
    sorted_rows = [row for _, row in sorted(keyed_rows, key=itemgetter(0))]
    cumulative_chars = accumulate((row.n_chars for row in sorted_rows), initial=0)
    return [
        row
        for row, n_chars in zip(sorted_rows, cumulative_chars)
        if n_chars < max_chars
    ]
