"""Detect PII mentions in text and resolve each one to the entity it refers to.

Every recogniser has a ``cue``: a simple prefilter regex that is matched against a whole batch in
linear time. The full pattern and its validation run only on texts that pass the prefilter.
"""

from __future__ import annotations

import ipaddress
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from starcast.llm.pii.names import (
    NAME_SEPARATOR,
    CAPITALISED_WORD,
    SPACE,
    GENDER_BY_NAME,
    HAN_SURNAMES,
    HAN_TITLES,
    NAME_WORD,
    PARTICLES,
    STREET_TYPES_AFTER,
    STREET_TYPES_BEFORE,
    STREET_TYPES_JOINED,
    TITLES,
    any_of,
    family_name,
    plain,
)

MENTIONS_TYPE = (
    "array<struct<start: int, end: int, kind: string, value: string, gender: string>>"
)
# API key prefixes of well-known services.
API_KEY_PREFIX_PATTERN = r"A[KS]IA|gh[opsur]_|xox[abp]-|sk_live_|AIza"
_MIN_IBAN_LENGTH = 15


class Mention(NamedTuple):
    """A span of code points. All spellings of one entity have the same ``kind`` and ``value``."""

    start: int
    end: int
    kind: str
    value: str
    gender: str | None = None


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum, which is 0 for a card number with a valid check digit."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 for an IBAN with valid check digits."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _extract_digits(written: str) -> str:
    return re.sub("[^0-9]", "", written)


def _normalize_card(written: str) -> str | None:
    """Normalize a card number. Any 16 digits pass, since a mistyped number is still sensitive."""
    digits = _extract_digits(written)
    is_valid = digits[0] in "3456" and luhn_remainder(digits) == 0
    return digits if is_valid or len(digits) == 16 else None


def _normalize_iban(written: str) -> str | None:
    iban = written.replace(" ", "")
    return iban if len(iban) >= _MIN_IBAN_LENGTH and iban_remainder(iban) == 1 else None


def _normalize_ipv4(written: str) -> str | None:
    octets = list(map(int, written.split(".")))
    return ".".join(map(str, octets)) if max(octets) < 256 else None


def _normalize_ipv6(written: str) -> str | None:
    try:
        return ipaddress.IPv6Address(written).compressed
    except ValueError:
        return None


def _normalize_mac(written: str) -> str | None:
    """Normalize a MAC address. Reject hyphenated decimal pairs, which are likely a number list."""
    return (
        None
        if written.replace("-", "").isdigit()
        else re.sub("[:-]", "", written).lower()
    )


def _normalize_phone(written: str) -> str | None:
    """Normalize North American numbers to ten digits, and others to ``+`` and all digits."""
    digits = _extract_digits(written)
    if not written.startswith("+") or (digits[0] == "1" and len(digits) == 11):
        return digits[-10:]
    return f"+{digits}" if 8 <= len(digits) <= 15 else None


def _normalize_national_phone(written: str) -> str | None:
    """Return the digits of a number that starts with trunk prefix 0 instead of a country code."""
    digits = _extract_digits(written)
    return digits if 10 <= len(digits) <= 12 else None


@dataclass(frozen=True)
class PatternRecogniser:
    """Recognises entities by regex. ``canonical`` normalizes a match, or returns None to reject it.

    An ``open_ended`` format has a variable number of space-separated groups, so its pattern may
    also consume the following words. A rejected match is then retried with trailing groups removed
    one at a time.
    """

    kind: str
    cue: str
    pattern: str
    canonical: Callable[[str], str | None] = str
    open_ended: bool = False

    def find(self, text: str) -> Iterator[Mention]:
        pattern, offset = re.compile(self.pattern), 0
        group = "value" if "value" in pattern.groupindex else 0
        while match := pattern.search(text, offset):
            raw_value, offset = match[group], match.end()
            while raw_value and not (value := self.canonical(raw_value)):
                raw_value = raw_value.rpartition(" ")[0] if self.open_ended else ""
            if raw_value:
                offset = match.start(group) + len(raw_value)
                yield Mention(match.start(group), offset, self.kind, value)


class NameRecogniser:
    """Recognises a title or a known given name that is followed by capitalised words.

    A full name has any number of given names and up to two surnames, including any patronymic.
    Initials and particles such as "van" may appear between them and are not reported.

    Each given name, surname and part of a hyphenated name is a separate entity. If a text contains
    a full name, its parts are also matched on their own, so "Mary Lee", "Ms. Lee" and "MARY"
    resolve consistently.
    """

    _titles, _particles = any_of(TITLES), any_of(PARTICLES)
    _given = any_of(map(str.title, GENDER_BY_NAME))
    _person = regex.compile(
        rf"\b(?:(?P<title>{_titles})|(?P<name>(?:{_given})(?:-{NAME_WORD})?))"
        rf"(?:{NAME_SEPARATOR}(?!(?:{_titles}){SPACE})(?P<name>{NAME_WORD}(?:-{NAME_WORD})?)){{1,4}}"
        # Two uppercase words count as a name only if the adjacent words are not uppercase.
        rf"|\b(?<!\p{{Lu}}{SPACE})(?P<name>{_given.upper()}){SPACE}(?P<name>\p{{Lu}}{{2,}}+)\b"
        rf"(?!{SPACE}\p{{Lu}}{{2}})"
    )
    cue = rf"(?:{_titles}|{_given}|{_given.upper()})(?:-|{SPACE}(?:(?:{_particles}){SPACE})?)\p{{Lu}}"

    def find(self, text: str) -> Iterator[Mention]:
        entity_by_word: dict[str, tuple[str, str, str | None]] = {}
        for match in self._person.finditer(text, overlapped=True):
            for kind, word, gender in self._entities(
                match["title"], match.captures("name")
            ):
                value = family_name(word) if kind == "surname" else word
                entity_by_word.setdefault(word, (kind, value, gender))
        entity_by_normalized = {
            plain(word): entity for word, entity in reversed(entity_by_word.items())
        }
        offset = 0
        for match in CAPITALISED_WORD.finditer(text, overlapped=True):
            entity = entity_by_word.get(match[0].lower()) or entity_by_normalized.get(
                plain(match[0])
            )
            if entity and match.start() >= offset:
                offset = match.end()
                yield Mention(*match.span(), *entity)

    @staticmethod
    def _entities(
        title: str | None, names: list[str]
    ) -> Iterator[tuple[str, str, str | None]]:
        name_parts = [name.lower().split("-") for name in names]
        gender = TITLES.get(title) or GENDER_BY_NAME.get(name_parts[0][0])
        n_given = min(1, len(names) - 1)
        while n_given < len(names) - 1 and name_parts[n_given][0] in GENDER_BY_NAME:
            n_given += 1
        for value in chain(*name_parts[:n_given]):
            yield "given_name", value, GENDER_BY_NAME.get(value, gender)
        for value in chain(*name_parts[n_given : n_given + 1]):
            yield "surname", value, gender
        # A known given name in the second surname position starts another person's name.
        for value in chain(*name_parts[n_given + 1 : n_given + 2]):
            if value not in GENDER_BY_NAME:
                yield "surname", value, gender


class HanNameRecogniser:
    """Recognises a Chinese name by the honorific after it, then matches its other occurrences."""

    cue = any_of(HAN_TITLES)
    _person = regex.compile(rf"([{HAN_SURNAMES}])(\p{{Han}}{{0,2}}?)({cue})")

    def find(self, text: str) -> Iterator[Mention]:
        genders = {
            surname + (given_name or title): HAN_TITLES[title]
            for surname, given_name, title in self._person.findall(text)
        }
        for match in (
            regex.finditer(r"\L<names>", text, names=list(genders)) if genders else ()
        ):
            name, start = match[0], match.start()
            yield Mention(start, start + 1, "surname", name[0])
            if name[1:] not in HAN_TITLES:
                yield Mention(
                    start + 1, match.end(), "given_name", name[1:], genders[name]
                )


_LEFT_BOUNDARY = r"(?<![0-9A-Za-z])(?<![0-9]\.)"
_RIGHT_BOUNDARY = r"(?![0-9A-Za-z]|\.[0-9])"
_SECRET_NAME = r"(?i:password|passwd|secret|token|(?:access|api|private|secret)[_-]?key)[\"']? {0,3}[:=]"
_HEX_PAIR = "[0-9A-Fa-f]{2}"
_HOUSE = "[1-9][0-9]{0,4}[A-Za-z]?"
_PLACE = "[A-ZÀ-Þ][a-zß-ÿ]{1,30}"
_AFTER, _JOINED, _BEFORE = map(
    any_of, (STREET_TYPES_AFTER, STREET_TYPES_JOINED, STREET_TYPES_BEFORE)
)
_NAMED_STREET = rf"(?:{_BEFORE}) (?:(?:{any_of(PARTICLES)}) )?{_PLACE}(?:[ -]{_PLACE})?"

# In order of precedence: each recogniser's matches are masked before the next one runs.
RECOGNISERS = (
    PatternRecogniser(
        "secret",
        "PRIVATE KEY-----",
        r"BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*+(?P<value>[0-9A-Za-z+/=\s]{16,}+)-----END",
    ),
    PatternRecogniser(
        "secret",
        r"://[^\s/:@]*:[^\s/@]+@",
        r"://[^\s/:@]*+:(?P<value>[^\s/?#@\x00]++)@",
    ),
    # JSON Web Token. The "eyJ" prefix only encodes the start of a JSON object, so it is preserved.
    PatternRecogniser(
        "secret", r"\.eyJ", r"(?a)(?<![\w-])eyJ(?P<value>[\w-]++\.eyJ[\w-]++\.[\w-]++)"
    ),
    PatternRecogniser(
        "email",
        "@",
        r"(?<![\w.%+-])[\w.%+-]++@(?:[\w-]++\.)+(?:[A-Za-z]{2,}|[^\W\d_]{2,})",
        str.lower,
    ),
    PatternRecogniser(
        "secret",
        API_KEY_PREFIX_PATTERN,
        rf"\b(?:A[KS]IA[0-9A-Z]{{16}}\b|(?!A[KS]IA)(?:{API_KEY_PREFIX_PATTERN})[0-9A-Za-z_-]{{20,}})",
    ),
    PatternRecogniser(
        "secret",
        _SECRET_NAME,
        rf"{_SECRET_NAME} {{0,3}}(?:[\"']|(?=[A-Za-z_+/-]*+[0-9]))"
        r"(?P<value>[\w+/-](?:[^\s\"'\x00]{6,}[\w=]))",
    ),
    PatternRecogniser(
        "secret",
        "Bearer [^ ]{16}",
        r"(?a)\bBearer (?=[A-Za-z_.~+/-]*+[0-9])(?P<value>[\w.~+/-]{15,}\w=*+)",
    ),
    PatternRecogniser(
        "iban",
        "[A-Z]{2}[0-9]{2} ?[0-9A-Z]{4}",
        r"\b[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?\b",
        _normalize_iban,
        open_ended=True,
    ),
    PatternRecogniser(
        "card",
        "[0-9]{4}[ -]?[0-9]{4}",
        rf"{_LEFT_BOUNDARY}[0-9]{{4}}(?:[0-9]{{9,15}}"
        rf"|([ -])(?:[0-9]{{4}}\1[0-9]{{4}}\1[0-9]{{4}}|[0-9]{{6}}\1[0-9]{{4,5}})){_RIGHT_BOUNDARY}",
        _normalize_card,
    ),
    PatternRecogniser(
        "ssn",
        "[0-9]-[0-9]{2}-[0-9]{4}",
        rf"{_LEFT_BOUNDARY}[0-9]{{3}}-[0-9]{{2}}-[0-9]{{4}}{_RIGHT_BOUNDARY}",
        _extract_digits,
    ),
    PatternRecogniser(
        "ipv4",
        r"[0-9]\.[0-9]+\.[0-9]+\.[0-9]",
        rf"{_LEFT_BOUNDARY}[0-9]{{1,3}}(?:\.[0-9]{{1,3}}){{3}}{_RIGHT_BOUNDARY}",
        _normalize_ipv4,
    ),
    PatternRecogniser(
        "ipv6",
        "[0-9A-Fa-f]{4}:[0-9A-Fa-f]*:",
        rf"(?<![\w:])[23Ff][0-9A-Fa-f]{{3}}(?:::?[0-9A-Fa-f]{{1,4}}){{1,7}}{_RIGHT_BOUNDARY}",
        _normalize_ipv6,
    ),
    PatternRecogniser(
        "mac",
        f"(?:{_HEX_PAIR}[:-]){{5}}",
        rf"{_LEFT_BOUNDARY}(?<!\b{_HEX_PAIR}[:-]){_HEX_PAIR}([:-])(?:{_HEX_PAIR}\1){{4}}{_HEX_PAIR}"
        rf"(?!\1{_HEX_PAIR}){_RIGHT_BOUNDARY}",
        _normalize_mac,
    ),
    PatternRecogniser(
        "phone",
        r"\+[0-9]|[0-9]{3}[ .-][0-9]{4}",
        rf"{_LEFT_BOUNDARY}(?:(?:\+?1[ .-]?)?(?:\([0-9]{{3}}\) ?|[0-9]{{3}}[ .-])[0-9]{{3}}[ .-][0-9]{{4}}"
        rf"|\+[0-9]++(?:[ .-]?\([0-9]{{1,4}}\)[0-9]*+)?(?:[ .-][0-9]++){{0,5}}){_RIGHT_BOUNDARY}",
        _normalize_phone,
        open_ended=True,
    ),
    PatternRecogniser(
        "phone",
        "0[1-9][0-9]{0,3}[ ./)-]+[0-9]{2}",
        rf"{_LEFT_BOUNDARY}(?<![0-9][ -])(?:0[1-9]([ .])(?:[0-9]{{2}}\1){{3}}[0-9]{{2}}"
        r"|(?:\(0[1-9][0-9]{1,3}\) ?|0[1-9][0-9]{1,3}[ /-])[0-9]{3,8}(?:[ -][0-9]{3,4})?)"
        rf"{_RIGHT_BOUNDARY}",
        _normalize_national_phone,
        open_ended=True,
    ),
    # A valid unformatted 10-digit North American number, unless part of an ID, path or amount.
    PatternRecogniser(
        "phone",
        "[2-9][0-9]{9}",
        rf"{_LEFT_BOUNDARY}(?<![#$/=_-])[2-9][0-8][0-9][2-9][0-9]{{6}}(?![/_-]){_RIGHT_BOUNDARY}",
    ),
    PatternRecogniser(
        "street",
        rf"[0-9][A-Za-z]? (?:[^ ]+ ){{1,3}}(?:{_AFTER})\b|(?:{_JOINED}) [1-9]|(?:{_BEFORE}) ",
        rf"\b(?:{_HOUSE} (?:{_PLACE} ){{1,3}}(?:{_AFTER})|{_PLACE}(?:{_JOINED}) {_HOUSE}"
        rf"|{_HOUSE},? {_NAMED_STREET}|{_NAMED_STREET},? {_HOUSE})\b",
        str.lower,
    ),
    NameRecogniser(),
    HanNameRecogniser(),
)

_ANY_CUE = "|".join(f"(?:{recogniser.cue})" for recogniser in RECOGNISERS)
_MENTION_FIELDS = zip(
    Mention._fields, [pa.int32(), pa.int32(), pa.string(), pa.string(), pa.string()]
)
_MENTIONS_ARROW_TYPE = pa.list_(pa.struct(list(_MENTION_FIELDS)))


def find_mentions(texts: pa.Array) -> pa.ListArray:
    """Return each text's sorted, non-overlapping mentions. Null texts yield an empty list."""
    candidate_indices = np.flatnonzero(
        pc.match_substring_regex(texts, _ANY_CUE).fill_null(False)
    )
    candidates = texts.take(candidate_indices)
    cue_masks = [
        pc.match_substring_regex(candidates, recogniser.cue).to_pylist()
        for recogniser in RECOGNISERS
    ]
    mentions_by_text: list[list[Mention]] = [[] for _ in range(len(texts))]
    for index, text, *cue_flags in zip(
        candidate_indices, candidates.to_pylist(), *cue_masks
    ):
        for recogniser, has_cue in zip(RECOGNISERS, cue_flags):
            if has_cue and (mentions := list(recogniser.find(text))):
                mentions_by_text[index] += mentions
                text = _mask_mentions(text, mentions)
    return pa.array(map(sorted, mentions_by_text), _MENTIONS_ARROW_TYPE)


def _mask_mentions(text: str, mentions: list[Mention]) -> str:
    segments, offset = [], 0
    for mention in mentions:
        segments += [text[offset : mention.start], "\0" * (mention.end - mention.start)]
        offset = mention.end
    return "".join([*segments, text[offset:]])
