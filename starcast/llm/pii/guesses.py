"""Extract candidates for unlisted person names from short capitalised sequences and their context.

A single text is not enough to distinguish "Kevin Marsh" from "Salt Marsh". Each text only
contributes a vote, and ``lexicon`` decides from the votes and corpus-wide spelling statistics.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from starcast.llm.pii.names import (
    NAME_SEPARATOR,
    SPACE,
    GENDER_BY_NAME,
    NAME_WORD,
    any_of,
    family_name,
)

NAME_CANDIDATES_TYPE = "array<struct<given_name: string, surname: string, is_inverted: boolean, vote: int>>"
PERSON, UNDECIDED, THING = 1, 0, -1

# Context words that directly precede or follow a person's name, or precede or occur in other names.
_PERSON_CUES_BEFORE = frozenset(
    "asked author called cc ceo chancellor coach colleague contact dear director doctor friend "
    "governor hello hi interviewed judge married mayor met minister president professor regards "
    "senator sincerely thanked thanks told".split()
    + ["according to", "edited by", "posted by", "signed by", "written by"]
)
_PERSON_CUES_AFTER = frozenset(
    "added argued asked called died explained married met replied said says signed thanked told "
    "who writes wrote erklärte sagte schrieb dit écrit dijo escribió сказал сказала".split()
)
_NON_PERSON_CUES_BEFORE = frozenset(
    "a an at in near the das der die im la le les el los в".split()
)
_NON_PERSON_WORDS = frozenset(
    "agency airlines association avenue bank city college committee company corp council county "
    "court department foundation group hospital hotel house inc institute island journal lake "
    "licence license ltd ministry museum news office party press river road school service "
    "states street times union university".split()
)
_MAX_NAME_WORDS = 3

_NAME = rf"(?P<name>{NAME_WORD}(?:-{NAME_WORD})?)"
_KNOWN_GIVEN_NAME = (
    rf"(?P<listed>{any_of(map(str.title, GENDER_BY_NAME))})\b(?!{SPACE}\p{{Lu}}\p{{L}})"
)
_NAME_SEQUENCE = regex.compile(
    rf"\b{_NAME}(?:(?:{NAME_SEPARATOR}{_NAME})++|,{SPACE}{_KNOWN_GIVEN_NAME})"
)
_PRECEDING_WORDS = regex.compile(r"(?r)(?:(\p{L}+) )?(\p{L}+)[,:]?\s")
_FOLLOWING_WORD = regex.compile(r",?\s(\p{L}+)")
_LIST_SEPARATOR = regex.compile(r",? (?:and|or|&|und|et|y|и) |, ")
_CAPITAL_INSIDE_SENTENCE = rf"(?:[^.!?]|\b[A-Z]\.){SPACE}\p{{Lu}}[\p{{Ll}}'’]"


class NameCandidate(NamedTuple):
    """A word pair that may be a person's name. An inverted name is written "Surname, Given"."""

    given_name: str
    surname: str
    is_inverted: bool
    vote: int


_CANDIDATE_FIELDS = zip(
    NameCandidate._fields, [pa.string(), pa.string(), pa.bool_(), pa.int32()]
)
_CANDIDATES_ARROW_TYPE = pa.list_(pa.struct(list(_CANDIDATE_FIELDS)))


def find_name_candidates(texts: pa.Array) -> pa.ListArray:
    """Return each text's distinct name candidates. Null texts yield an empty list."""
    has_cue = pc.match_substring_regex(texts, _CAPITAL_INSIDE_SENTENCE).fill_null(False)
    candidates_by_text: list[list[NameCandidate]] = [[] for _ in range(len(texts))]
    for index, text in zip(np.flatnonzero(has_cue), texts.filter(has_cue).to_pylist()):
        candidates_by_text[index] = sorted(set(_iter_candidates(text)))
    return pa.array(candidates_by_text, _CANDIDATES_ARROW_TYPE)


def _iter_candidates(text: str) -> Iterator[NameCandidate]:
    """Yield name candidates. An undecided name listed alongside a person is also voted a person."""
    for matches in _group_name_lists(text):
        parsed_names = [
            (*_parse_name_sequence(match), bool(match["listed"])) for match in matches
        ]
        group_vote = max(vote for _, vote, _ in parsed_names)
        for words, vote, is_inverted in parsed_names:
            if 2 <= len(set(words)) == len(words) <= _MAX_NAME_WORDS:
                for given_name in "-".join(words[:-1]).split("-"):
                    for surname in map(family_name, words[-1].split("-")):
                        yield NameCandidate(
                            given_name, surname, is_inverted, vote or group_vote
                        )


def _group_name_lists(text: str) -> Iterator[list[regex.Match]]:
    """Group consecutive name sequences that are separated only by a comma or a conjunction."""
    matches: list[regex.Match] = []
    for match in _NAME_SEQUENCE.finditer(text):
        if matches and not _LIST_SEPARATOR.fullmatch(
            text, matches[-1].end(), match.start()
        ):
            yield matches
            matches = []
        matches.append(match)
    if matches:
        yield matches


def _parse_name_sequence(match: regex.Match) -> tuple[list[str], int]:
    """Return a name sequence's words (surname last, leading cue words removed) and its vote."""
    words = [word.lower() for word in match.captures("name")]
    preceding = _PRECEDING_WORDS.match(match.string, 0, match.start())
    left_context = (
        {preceding[2].lower(), f"{preceding[1]} {preceding[2]}".lower()}
        if preceding
        else set()
    )
    for index in reversed(range(len(words))):
        if (
            words[index] in _PERSON_CUES_BEFORE
            or words[index] in _NON_PERSON_CUES_BEFORE
        ):
            left_context = {words[index]}
            words = words[index + 1 :]
            break
    words = [*map(str.lower, match.captures("listed")), *words]
    if left_context & _NON_PERSON_CUES_BEFORE or _NON_PERSON_WORDS.intersection(words):
        return words, THING
    following = _FOLLOWING_WORD.match(match.string, match.end())
    has_person_cue = left_context & _PERSON_CUES_BEFORE or (
        following and following[1] in _PERSON_CUES_AFTER
    )
    starts_with_known_name = (
        not match["listed"] and words and words[0] in GENDER_BY_NAME
    )
    return words, PERSON if has_person_cue or starts_with_known_name else UNDECIDED
