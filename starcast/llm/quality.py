"""A quality classifier: logistic regression on hashed word n-grams, trained with FTRL-Proximal.

Each word has two representations: its lowercase form and its shape (case, length, trailing symbol
and whether it repeats the previous word). Unigrams and bigrams of both are hashed into one weight
vector. Lexical features capture the topics of good text, while shape features generalise to
low-quality text made of words unseen in training.

The update rule follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013).
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from starcast.llm.batches import make_arrow_udf
from starcast.llm.learning import Example, SparseRows, vectorize_texts, fit_on_sample
from starcast.llm.words import GOLDEN_GAMMA, TokenizedWords, hash_strings, mix64

MAX_EXAMPLES = 10_000
MAX_TRAINING_CHARS = 40_000_000
_LONG_WORD_LENGTH = 6


@dataclass(frozen=True)
class FtrlConfig:
    """Hyperparameters for follow-the-regularised-leader with per-coordinate learning rates."""

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.01
    l2: float = 0.01
    passes: int = 4

    def weights(self, z: np.ndarray, sq_grad_sum: np.ndarray) -> np.ndarray:
        """Return the weights minimising the regularised, linearised loss. L1 makes them sparse."""
        soft_thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -soft_thresholded / (
            (self.beta + np.sqrt(sq_grad_sum)) / self.alpha + self.l2
        )

    def fit(
        self, examples: list[Example], labels: list[int], n_features: int
    ) -> np.ndarray:
        """Train online, one example at a time. The last returned weight is the intercept."""
        z = np.zeros(n_features + 1)
        sq_grad_sum = np.zeros(n_features + 1)
        for _ in range(self.passes):
            for (indices, values), label in zip(examples, labels):
                indices = np.append(indices, n_features)
                values = np.append(values, 1.0)
                prev_z = z[indices]
                prev_sq_sum = sq_grad_sum[indices]
                weights = self.weights(prev_z, prev_sq_sum)
                gradient = (_sigmoid(weights @ values) - label) * values
                new_sq_sum = prev_sq_sum + gradient**2
                sigma = (np.sqrt(new_sq_sum) - np.sqrt(prev_sq_sum)) / self.alpha
                z[indices], sq_grad_sum[indices] = (
                    prev_z + gradient - sigma * weights,
                    new_sq_sum,
                )
        return self.weights(z, sq_grad_sum)


@dataclass(frozen=True)
class QualityModel:
    """A model with ``2 ** bits`` weights and an intercept, regardless of corpus size."""

    bits: int
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        return _sigmoid(
            ngram_features(texts, self.bits).dot(self.weights) + self.weights[-1]
        )


def train(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    max_chars: int = MAX_TRAINING_CHARS,
    bits: int = 18,
    settings: FtrlConfig = FtrlConfig(),
) -> QualityModel:
    """Train on ``documents (doc_id, text)`` and ``labels (doc_id, quality)``, where 1 is good.

    Training uses a hash-based sample of at most ``max_examples`` labelled texts and stops adding
    texts at ``max_chars``. Labels are ignored if they are not 0 or 1, have a null id or match no
    document. Duplicate rows count once, and conflicting labels are both kept. With no labels,
    every text scores 0.5.
    """
    valid_labels = (
        labels.select("doc_id", col("quality").cast("int").alias("label"))
        .filter("label IN (0, 1)")
        .distinct()
        .join(documents.select("doc_id").distinct(), "doc_id", "semi")
        .withColumn("priority", xxhash64("doc_id"))
    )

    def fit(texts: pa.Array, targets: list[int]) -> QualityModel:
        examples = vectorize_texts(texts, lambda batch: ngram_features(batch, bits))
        return QualityModel(bits, settings.fit(examples, targets, 1 << bits))

    return fit_on_sample(documents, valid_labels, fit, max_examples, max_chars)


def score(
    documents: DataFrame, model: QualityModel, output_col: str = "score"
) -> DataFrame:
    """Add or overwrite ``output_col`` with the probability that the full ``text`` is high quality.

    Every row is scored without a shuffle. Null or wordless texts are scored by the intercept alone.
    """
    spark = documents.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    score_udf = make_arrow_udf(
        spark, lambda texts: pa.array(broadcast_model.value.scores(texts)), "double"
    )
    return documents.withColumn(output_col, score_udf("text"))


def ngram_features(texts: pa.Array, bits: int) -> SparseRows:
    """Return the square root of each hashed n-gram's relative frequency, giving unit L2 norm."""
    words = TokenizedWords(texts)
    text_indices = words.owners()
    is_same_text = text_indices[1:] == text_indices[:-1]
    is_repeat = np.zeros(len(text_indices), bool)
    is_repeat[1:] = is_same_text & (words.codes[1:] == words.codes[:-1])

    word_hashes = hash_strings(pc.utf8_lower(words.vocabulary))[words.codes]
    shape_hashes = mix64(_word_shapes(words.vocabulary)[words.codes] * 2 + is_repeat)
    row_offsets = text_indices.astype(np.uint64) << bits
    keys = []
    for hashes in (word_hashes, shape_hashes):
        bigram_hashes = hashes[:-1] * GOLDEN_GAMMA + hashes[1:]
        keys += [
            row_offsets | hashes >> (64 - bits),
            (row_offsets[1:] | bigram_hashes >> (64 - bits))[is_same_text],
        ]
    frequencies = SparseRows.of_shares(np.concatenate(keys), len(texts), bits)
    return replace(frequencies, values=np.sqrt(frequencies.values))


def _word_shapes(vocabulary: pa.Array) -> np.ndarray:
    last_chars = pc.utf8_slice_codeunits(vocabulary, -1)
    trailing_symbols = pc.if_else(
        pc.utf8_is_alnum(last_chars), "", last_chars
    ).dictionary_encode()
    shapes = hash_strings(trailing_symbols.dictionary)[
        trailing_symbols.indices.to_numpy()
    ]
    for flag in (
        pc.utf8_is_upper(vocabulary),
        pc.utf8_is_lower(vocabulary),
        pc.utf8_is_alpha(vocabulary),
        pc.greater_equal(pc.utf8_length(vocabulary), _LONG_WORD_LENGTH),
    ):
        shapes = shapes * 2 + flag.to_numpy(zero_copy_only=False)
    return shapes


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
