"""Test the quality and language classifiers against references that do not use feature hashing."""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter, defaultdict
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pytest

from starcast.llm import language, quality
from starcast.llm.words import WORD_PATTERN

# Large enough to avoid hash collisions among the features below.
HASH_BITS = 22

# Synthetic training texts with quality and language labels.
QUALITY_EXAMPLES = [
    ("The river runs quietly, and the mill turns.", 1),
    ("BUY BUY now!! 100% free free", 0),
    ("A quiet mill stands by the river.", 1),
    ("click click CLICK now!!", 0),
    ("Straße\tüber\nden Fluss", 1),
    ("", 0),
]
LANGUAGE_EXAMPLES = [
    ("the river runs", "en"),
    ("der Fluss fließt", "de"),
    ("a mill, and the wheel", "en"),
    ("el nĩo del río", "es"),
    ("über die Mühle", "de"),
]
UNSEEN_TEXTS = [
    None,
    "",
    " 12 ?! ́",
    "river",
    "THE THE wheel turns now!!",
    "die Mühle del río 水",
]


def word_ngrams(text: str | None) -> dict[tuple, float]:
    words = re.findall(WORD_PATTERN, text or "")
    lowercased = [word.lower() for word in words]
    shapes = []
    for prev_word, word in pairwise([None, *words]):
        flags = (
            word.isupper(),
            word.islower(),
            word.isalpha(),
            len(word) >= 6,
            word == prev_word,
        )
        shapes.append((*flags, "" if word[-1].isalnum() else word[-1]))
    counts = Counter(
        [*zip(lowercased), *pairwise(lowercased), *zip(shapes), *pairwise(shapes)]
    )
    return {(): 1.0} | {
        ngram: math.sqrt(n / counts.total()) for ngram, n in counts.items()
    }


def reference_quality_scores(
    settings: quality.FtrlConfig, texts: list[str | None]
) -> list[float]:
    z = defaultdict(float)
    grad_sq_sums = defaultdict(float)

    def weight(ngram: tuple) -> float:
        denominator = (
            settings.beta + math.sqrt(grad_sq_sums[ngram])
        ) / settings.alpha + settings.l2
        return (
            -math.copysign(max(abs(z[ngram]) - settings.l1, 0), z[ngram]) / denominator
        )

    def score(text: str | None) -> float:
        return 1 / (
            1
            + math.exp(
                -sum(weight(ngram) * x for ngram, x in word_ngrams(text).items())
            )
        )

    for text, label in QUALITY_EXAMPLES * settings.passes:
        error = score(text) - label
        for ngram, x in word_ngrams(text).items():
            new_sq_sum = grad_sq_sums[ngram] + (error * x) ** 2
            sigma = (
                math.sqrt(new_sq_sum) - math.sqrt(grad_sq_sums[ngram])
            ) / settings.alpha
            z[ngram], grad_sq_sums[ngram] = (
                z[ngram] + error * x - sigma * weight(ngram),
                new_sq_sum,
            )
    return list(map(score, texts))


def subwords(text: str | None) -> dict[str, float]:
    if not any(map(str.isalpha, text or "")):
        return {}
    runs = groupby(text.lower(), lambda char: unicodedata.category(char)[0] in "LM")
    words = [f" {''.join(run)} " for is_word, run in runs if is_word]
    ngrams = (
        word[start : start + length]
        for word in words
        for length in range(1, 5)
        for start in range(len(word) - length + 1)
    )
    counts = Counter(ngram for ngram in ngrams if ngram != " ")
    return {ngram: n / counts.total() for ngram, n in counts.items()}


def reference_language_probabilities(
    settings: language.TrainingConfig,
    output_weights: np.ndarray,
    labels: list[int],
    texts: list[str],
) -> np.ndarray:
    embeddings = defaultdict(lambda: np.zeros(settings.dimensions))

    def forward(text: str) -> tuple[np.ndarray, np.ndarray]:
        hidden = sum(freq * embeddings[ngram] for ngram, freq in subwords(text).items())
        return (
            hidden,
            np.exp(hidden @ output_weights) / np.exp(hidden @ output_weights).sum(),
        )

    rng = np.random.default_rng(settings.seed)
    order = [
        n
        for _ in range(settings.passes)
        for n in rng.permutation(len(LANGUAGE_EXAMPLES))
    ]
    for step, n in enumerate(order):
        learning_rate, freqs = settings.step_size * (1 - step / len(order)), subwords(
            LANGUAGE_EXAMPLES[n][0]
        )
        hidden, error = forward(LANGUAGE_EXAMPLES[n][0])
        error[labels[n]] -= 1
        gradient = output_weights @ error / sum(freq**2 for freq in freqs.values())
        for ngram, freq in freqs.items():
            embeddings[ngram] -= learning_rate * freq * gradient
        output_weights = output_weights - learning_rate * np.outer(hidden, error)
    return np.array([forward(text)[1] for text in texts])


@pytest.mark.parametrize(
    "settings", [quality.FtrlConfig(), quality.FtrlConfig(0.5, 1, 0.1, 0.3, 7)]
)
def test_quality_scores_match_reference(settings):
    texts, labels = map(list, zip(*QUALITY_EXAMPLES))
    examples = list(quality.ngram_features(pa.array(texts), HASH_BITS))
    model = quality.QualityModel(
        HASH_BITS, settings.fit(examples, labels, 1 << HASH_BITS)
    )
    expected = reference_quality_scores(settings, texts + UNSEEN_TEXTS)
    assert model.scores(pa.array(texts + UNSEEN_TEXTS)) == pytest.approx(
        expected, abs=1e-6
    )


def test_language_predictions_match_reference():
    settings = language.TrainingConfig(HASH_BITS, dimensions=3, passes=6)
    languages = ["de", "en", "es"]
    texts = [text for text, _ in LANGUAGE_EXAMPLES]
    labels = [languages.index(code) for _, code in LANGUAGE_EXAMPLES]
    output_weights = np.random.default_rng(1).normal(
        size=(settings.dimensions, len(languages))
    )
    embeddings = np.zeros((1 << HASH_BITS, settings.dimensions), np.float32)
    model = language.LanguageModel(
        languages, HASH_BITS, embeddings, output_weights.astype(np.float32)
    )
    examples = list(language.subword_features(pa.array(texts), HASH_BITS))
    settings._descend(
        model, examples, np.array(labels), np.random.default_rng(settings.seed)
    )

    eval_texts = list(filter(subwords, texts + UNSEEN_TEXTS))
    expected = reference_language_probabilities(
        settings, output_weights, labels, eval_texts
    )
    predictions = model.predict(pa.array(eval_texts))
    assert predictions.field("language").to_pylist() == [
        languages[n] for n in expected.argmax(1)
    ]
    assert predictions.field("confidence").to_pylist() == pytest.approx(
        expected.max(1), abs=1e-5
    )
    non_alpha_texts = pa.array([text for text in UNSEEN_TEXTS if not subwords(text)])
    assert (
        model.predict(non_alpha_texts).field("language").to_pylist()
        == [language.UNDETERMINED] * 3
    )
