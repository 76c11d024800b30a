"""Test corpus-based detection of names missing from the name lists. All people are fictional."""

from __future__ import annotations

import random
import re

import pyarrow as pa
import pytest

from starcast.llm import tables
from starcast.llm.pii.guesses import PERSON, THING, UNDECIDED, find_name_candidates
from starcast.llm.pii.names import HAN_SURNAMES
from starcast.llm.pii.replacement import replace_personal_data
from starcast.llm.pii.surrogates import generate_surrogate
from tests.llm.corpus import documents

KEY = b"a key for the tests"
# These texts form a single corpus. Brackets mark the spans that must be replaced.
ANNOTATED_TEXTS = [
    "[Kevin] [Stroud] called [Angela] [Merrow] and [Barak] [Odum].",
    "[Smythe], [John] signed. [JOHN] [SMYTHE] too.",
    "[Mary] [Quill] came.",
    "[Quill] left early, and [STROUD] stayed with [020 7946 0958].",
    "Yesterday [Tobin] [Marsh] said so. A photo of [Yusra] [Odum].",
    "Marsh birds sang yesterday over the marsh. Yesterday, [John] said nothing.",
    "[Ольга] [Петрова] и [Иван] [Петров]",
    "[Петрова] ушла.",
    "Mr. [Lunden] wrote under the Apache License in Port Ansel.",
    *["Lunden is a city."] * 12,
    "Port Ansel said no, but we live in Port Ansel. The Stone Bank said yes.",
    "，".join(f"[{surname}]先生" for surname in HAN_SURNAMES),
]


def mask_annotated_texts(spark, annotated_texts: list[str]) -> list:
    rows = enumerate(re.sub(r"[\[\]]", "", text) for text in annotated_texts)
    return sorted(replace_personal_data(documents(spark, rows), KEY).collect())


def get_surrogates(row) -> list[str]:
    return [row.text[span.start : span.end] for span in row.replaced]


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Former President Tobin J. Marsh", [("tobin", "marsh", False, PERSON)]),
        ("written by Tobin O'Marsh", [("tobin", "o'marsh", False, PERSON)]),
        ("Marsh, Mary (1999)", [("mary", "marsh", True, UNDECIDED)]),
        ("In Salt Marsh, said he", [("salt", "marsh", False, THING)]),
        ("Ten Ways To Boil Eggs. Echo Echo said", []),
        ("Word " * 100_000, []),
        (None, []),
    ],
    ids=range(7),
)
def test_name_candidates_are_classified_by_context(text, expected):
    (candidates,) = find_name_candidates(pa.array([text], pa.string())).to_pylist()
    assert [tuple(candidate.values()) for candidate in candidates] == expected


def test_distinguishes_names_from_other_words_without_broadcast_joins(
    spark, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_BROADCAST_BYTES", 0)
    surrogate_map: dict[str, str] = {}
    for text, row in zip(
        ANNOTATED_TEXTS, mask_annotated_texts(spark, ANNOTATED_TEXTS), strict=True
    ):
        originals = re.findall(r"\[(.*?)\]", text)
        surrogates = get_surrogates(row)
        assert len(surrogates) == len(originals), row.text
        assert row.text == re.sub(r"\[.*?\]", "{}", text).format(*surrogates)
        for original, surrogate in zip(originals, surrogates):
            assert (
                surrogate_map.setdefault(original.lower(), surrogate.lower())
                == surrogate.lower()
            )
    assert len(set(surrogate_map.values()) - set(surrogate_map)) == len(surrogate_map)
    assert surrogate_map["петрова"] == surrogate_map["петров"] + "а"
    assert {len(surrogate_map[surname]) for surname in HAN_SURNAMES} == {1}


def test_synthetic_name_replacement_matches_sequential_reference(spark):
    rng = random.Random(0)
    words = iter(
        {"".join(rng.choices("bcdfglmnor", k=9)).title(): None for _ in range(400)}
    )
    person_templates = [
        "{} said no.",
        "We met {} there.",
        "Dear {}, welcome.",
        "It was written by {}.",
    ]
    neutral_templates = ["A photo of {}.", "Nobody saw {} leave.", "{} is late."]
    annotated_texts, surnames = [], []
    for given_name, surname, *place_words in zip(words, words, words, words):
        surnames.append(surname)
        annotated_texts += [
            rng.choice(person_templates).format(f"[{given_name}] [{surname}]"),
            rng.choice(neutral_templates).format(f"[{surname}]"),
            rng.choice(neutral_templates).format(" ".join(place_words)),
        ]
    surrogate_map = {}
    for text, row in zip(
        annotated_texts, mask_annotated_texts(spark, annotated_texts), strict=True
    ):
        assert row.text == re.sub(r"\[.*?\]", "{}", text).format(*get_surrogates(row))
        surrogate_map |= zip(
            re.findall(r"\[(.*?)\]", text), get_surrogates(row), strict=True
        )

    used_surrogates = set()
    for surname in sorted(surnames):
        first_choice = generate_surrogate(KEY, "surname", surname.lower(), None, 0)
        assert (surrogate_map[surname] == first_choice.title()) == (
            first_choice not in used_surrogates
        )
        used_surrogates.add(first_choice)
