"""Language identification using averaged subword embeddings and a linear softmax classifier.

Subwords are character n-grams of length one to four within a word, including its boundaries. They
are hashed into an embedding table, and the mean embedding is passed through a linear layer, as in
Joulin et al., "Bag of Tricks for Efficient Text Classification" (2016).

One fifth of the sample is held out for calibration: temperature scaling turns the confidence into
a probability, and a threshold rejects low-confidence predictions to meet a target precision.
Subwords not seen in training have zero embeddings, so unknown scripts get low confidence.
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass, replace
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright, xxhash64

from starcast.llm.batches import make_arrow_udf, struct_array
from starcast.llm.learning import Example, SparseRows, vectorize_texts, fit_on_sample
from starcast.llm.tables import with_struct_fields
from starcast.operators.keyed import lookup
from starcast.operators.ranking import top_k

UNDETERMINED = "und"
MAX_PER_LANGUAGE = 1000
MAX_EXAMPLES = 50_000
MAX_TRAINING_CHARS = 16_000_000

_MAX_NGRAM_LENGTH = 4
_CALIBRATION_SHARE = 5
_SNIPPETS, _SNIPPET_WORDS = 4, 6
_TEMPERATURES = np.geomspace(0.25, 16, 49)
# Knuth's multiplier for hashing 32-bit integers.
_HASH_MULTIPLIER = np.uint32(2654435761)
# There are no letters above this code point, only tags and private-use characters.
_MAX_CODE_POINT = 0x3FFFF
_MARK, _LETTER = 1, 2


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with ``2 ** bits`` embeddings and one ``output`` column per language."""

    languages: list[str]
    bits: int
    embeddings: np.ndarray
    output: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.0

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's most likely language, its probability, and whether it is accepted."""
        features = subword_features(texts, self.bits)
        scorable = (np.diff(features.offsets) > 0) & bool(self.languages)
        best = np.full(len(texts), len(self.languages))
        confidence = np.zeros(len(texts))
        if scorable.any():
            logits = features.dot(self.embeddings)[scorable] @ self.output
            probabilities = _softmax(logits / self.temperature)
            best[scorable], confidence[scorable] = probabilities.argmax(
                1
            ), probabilities.max(1)
        return struct_array(
            language=pa.array([*self.languages, UNDETERMINED]).take(best),
            confidence=confidence,
            accepted=scorable & (confidence >= self.threshold),
        )


@dataclass(frozen=True)
class TrainingConfig:
    """Model size, SGD hyperparameters, and the target precision for accepted predictions."""

    bits: int = 17
    dimensions: int = 16
    passes: int = 4
    step_size: float = 0.2
    precision: float = 0.99
    seed: int = 0

    def fit(self, texts: pa.Array, labels: list[str]) -> LanguageModel:
        """Train on four fifths of each language's texts and calibrate on the rest."""
        languages, classes = np.unique(np.array(labels, object), return_inverse=True)
        rank_in_class = np.zeros(len(classes), int)
        for language in range(len(languages)):
            rank_in_class[classes == language] = np.arange(
                1, np.sum(classes == language) + 1
            )
        is_holdout = rank_in_class % _CALIBRATION_SHARE == 0

        rng = np.random.default_rng(self.seed)
        output = rng.normal(0, self.dimensions**-0.5, (self.dimensions, len(languages)))
        embeddings = np.zeros((1 << self.bits, self.dimensions), np.float32)
        model = LanguageModel(
            languages.tolist(), self.bits, embeddings, output.astype(np.float32)
        )
        self._descend(model, *self._examples(texts, classes, ~is_holdout, rng), rng)
        return self._calibrated(model, *self._examples(texts, classes, is_holdout, rng))

    def _examples(
        self,
        texts: pa.Array,
        classes: np.ndarray,
        mask: np.ndarray,
        rng: np.random.Generator,
    ) -> tuple[list[Example], np.ndarray]:
        """Vectorize the selected texts, augmented with random snippets of each.

        Long texts alone are too easy to classify for the model to generalize to short ones.
        """
        samples = []
        for text in texts.filter(mask).to_pylist():
            words = text.split() or [""]
            starts = rng.integers(len(words), size=_SNIPPETS)
            ends = starts + rng.integers(1, _SNIPPET_WORDS + 1, size=_SNIPPETS)
            samples += [
                text,
                *(" ".join(words[start:end]) for start, end in zip(starts, ends)),
            ]
        examples = vectorize_texts(
            pa.array(samples, pa.string()),
            lambda batch: subword_features(batch, self.bits),
        )
        non_empty = [i for i, (indices, _) in enumerate(examples) if len(indices)]
        return [examples[i] for i in non_empty], np.repeat(
            classes[mask], _SNIPPETS + 1
        )[non_empty]

    def _descend(
        self,
        model: LanguageModel,
        examples: list[Example],
        classes: np.ndarray,
        rng: np.random.Generator,
    ) -> None:
        """Minimize cross-entropy with SGD, decaying the step size linearly to zero."""
        embeddings = model.embeddings
        output = model.output
        order = np.concatenate(
            [rng.permutation(len(examples)) for _ in range(self.passes)]
        )
        step_sizes = np.linspace(
            self.step_size, 0, len(order), endpoint=False, dtype=np.float32
        )
        for i, step_size in zip(order, step_sizes):
            indices, weights = examples[i]
            vectors = embeddings.take(indices, axis=0)
            mean = weights @ vectors
            error = _softmax(mean @ output)
            error[classes[i]] -= 1
            # Scale the update so the mean moves by one step regardless of the number of subwords.
            updates = np.outer(
                weights * (step_size / (weights @ weights)), output @ error
            )
            embeddings[indices] = vectors - updates
            output -= step_size * np.outer(mean, error)

    def _calibrated(
        self, model: LanguageModel, examples: list[Example], classes: np.ndarray
    ) -> LanguageModel:
        if not examples:
            return model
        means = np.array(
            [weights @ model.embeddings[indices] for indices, weights in examples]
        )
        logits = (means @ model.output).astype(np.float64)

        def log_loss(temperature: float) -> float:
            true_class_probs = _softmax(logits / temperature)[
                np.arange(len(classes)), classes
            ]
            return -np.log(np.maximum(true_class_probs, np.finfo(float).tiny)).mean()

        temperature = float(min(_TEMPERATURES, key=log_loss))
        confidence = _softmax(logits / temperature).max(1)
        order = np.argsort(-confidence, kind="stable")
        precision = np.cumsum((logits.argmax(1) == classes)[order]) / np.arange(
            1, len(order) + 1
        )
        threshold = confidence[order][precision >= self.precision].min(
            initial=self.precision
        )
        return replace(model, temperature=temperature, threshold=float(threshold))


def train(
    documents: DataFrame,
    max_per_language: int = MAX_PER_LANGUAGE,
    max_examples: int = MAX_EXAMPLES,
    max_chars: int = MAX_TRAINING_CHARS,
    settings: TrainingConfig = TrainingConfig(),
) -> LanguageModel:
    """Train a model on the ``documents (doc_id, text, lang)`` with a non-null id and language.

    Uses a hash-based sample of at most ``max_per_language`` texts per language. Languages are drawn
    round-robin until ``max_examples`` or ``max_chars`` is reached, so rare ones stay represented.
    """
    labelled = (
        documents.select("doc_id", col("lang").alias("label")).dropna().distinct()
    )
    labels = sample_per_label(labelled, max_per_language)
    return fit_on_sample(documents, labels, settings.fit, max_examples, max_chars)


def sample_per_label(labelled: DataFrame, size: int) -> DataFrame:
    """Sample the ``size`` rows with the lowest id hash per label, ranked by ``priority``.

    Expects distinct ``(doc_id, label)`` rows. Hashes are counted in bands that double in width, and
    only the bands needed to reach ``size`` are ranked. This avoids skew: at most about twice that
    many rows are ranked per label, however common the label is.
    """
    id_hash = xxhash64("doc_id")
    banded = labelled.withColumn(
        "band", F.length(F.bin(shiftright(id_hash, 1) + (1 << 62)))
    )
    cumsum = F.sum("count").over(Window.partitionBy("label").orderBy("band"))
    bands = (
        banded.groupBy("label", "band")
        .count()
        .withColumn("below", cumsum - col("count"))
    )
    required_bands = bands.filter(col("below") < size).select("label", "band")
    candidates = lookup(banded, required_bands, ["label", "band"], "left_semi")
    ranked = top_k(candidates, ["label"], [id_hash, "doc_id"], size)
    return ranked.selectExpr("doc_id", "label", "rank AS priority")


def detect_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Classify each full ``text``, adding ``language``, ``confidence`` and ``accepted`` columns.

    Replaces existing columns with those names, preserves all rows and does not shuffle. Null texts
    and texts without letters get ``und`` with confidence 0 and are not accepted, as do all texts if
    the model has no languages. Ties are broken by language name.
    """
    spark = documents.sparkSession
    broadcast_model = spark.sparkContext.broadcast(model)
    predict = make_arrow_udf(
        spark,
        lambda texts: broadcast_model.value.predict(texts),
        "struct<language: string, confidence: double, accepted: boolean>",
    )
    return with_struct_fields(
        documents, predict("text"), ["language", "confidence", "accepted"]
    )


def subword_features(texts: pa.Array, bits: int) -> SparseRows:
    """Return each text's relative frequencies of hashed subwords, or none if it has no letters."""
    lowered = pc.utf8_lower(texts.fill_null(""))
    joined = "".join(f" {text} " for text in lowered.to_pylist())
    code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
    char_classes = _build_char_class_table().take(code_points, mode="clip")
    lengths = pc.utf8_length(lowered).to_numpy() + 2
    has_letter = (
        np.maximum.reduceat(char_classes, np.cumsum(lengths) - lengths) == _LETTER
    )
    in_word = (char_classes > 0) & np.repeat(has_letter, lengths)
    code_points = code_points * in_word + np.uint32(1)

    key_type = np.promote_types(np.uint32, np.min_scalar_type(len(texts) << bits))
    row_keys = np.repeat(np.arange(len(texts), dtype=key_type) << bits, lengths)
    hashes, keys = np.zeros(len(code_points) + 1, np.uint32), []
    for length in range(1, _MAX_NGRAM_LENGTH + 1):
        hashes = hashes[:-1]
        hashes = (
            hashes ^ (hashes >> 15) ^ code_points[length - 1 :]
        ) * _HASH_MULTIPLIER
        # A word boundary may only start or end an n-gram, and boundary-only n-grams are dropped.
        if length <= 2:
            is_valid = in_word[: len(hashes)] | in_word[length - 1 :]
        else:
            interior = [
                in_word[offset : offset + len(hashes)]
                for offset in range(1, length - 1)
            ]
            is_valid = np.logical_and.reduce(interior)
        keys.append((row_keys[: len(hashes)] | hashes >> (32 - bits))[is_valid])
    return SparseRows.of_shares(np.concatenate(keys), len(texts), bits)


@cache
def _build_char_class_table() -> np.ndarray:
    char_classes = {"M": _MARK, "L": _LETTER}
    categories = map(unicodedata.category, map(chr, range(_MAX_CODE_POINT + 1)))
    return np.array(
        [char_classes.get(category[0], 0) for category in categories], np.uint8
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
