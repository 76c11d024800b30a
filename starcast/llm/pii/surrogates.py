"""Generate surrogates from a secret key and format them to match the original mentions.

A surrogate depends only on the key, the entity and the attempt number. Later attempts sample from
a larger value space, so that even kinds with many entities have enough unused surrogates.
"""

from __future__ import annotations

import hashlib
import hmac
import re
import string
import unicodedata
from collections.abc import Callable, Sequence
from functools import cache
from itertools import count, zip_longest
from typing import TypeVar

from starcast.llm.pii.detection import (
    API_KEY_PREFIX_PATTERN,
    iban_remainder,
    luhn_remainder,
)
from starcast.llm.pii.names import (
    FAMILY_ENDINGS,
    FEMALE,
    FEMININE_ENDINGS,
    HAN_GIVEN_NAMES,
    HAN_SPARE_SURNAMES,
    MALE,
    PARTICLES,
    SCRIPTS,
    STREET_TYPES_AFTER,
    STREET_TYPES_BEFORE,
    STREET_TYPES_JOINED,
    any_of,
    inflect_surname,
    script_of,
)

Option = TypeVar("Option")

# Every N attempts, a surrogate's length may deviate one more step from the original's.
_ATTEMPTS_PER_STEP = 3
_OCTETS_BY_LENGTH = {1: range(1, 10), 2: range(11, 100), 3: range(128, 224)}
# Number of steps after which a Chinese surname grows by one character.
_STEPS_PER_HAN_SURNAME = 8
# Patronymic and surname suffixes that are preserved in the surrogate.
_PRESERVED_SUFFIX = re.compile(f"(?:[ое]в(?:ич|на)|{any_of(FAMILY_ENDINGS.values())})$")
_STREET_WORDS = any_of([*STREET_TYPES_AFTER, *STREET_TYPES_BEFORE, *PARTICLES]).lower()
_ADDRESS_PART = re.compile(
    rf"(?P<house>[0-9]\w*)|(?:{_STREET_WORDS})\b|(?P<name>\w+?)(?:{any_of(STREET_TYPES_JOINED)})?\b"
)


class KeyedSampler:
    """A deterministic sampler seeded with an HMAC of the entity and the attempt number."""

    def __init__(
        self, key: bytes, kind: str, value: str, gender: str | None, attempt: int
    ):
        self.key = key
        self.value = value
        self.gender = gender
        self.freedom = attempt // _ATTEMPTS_PER_STEP
        self._seed = hmac.digest(key, f"{kind}\0{attempt}\0{value}".encode(), "sha256")
        self._turns = count()

    def pick(self, options: Sequence[Option]) -> Option:
        digest = hashlib.blake2s(
            next(self._turns).to_bytes(8), key=self._seed, digest_size=8
        )
        return options[int.from_bytes(digest.digest()) % len(options)]

    def alike(self, template: str) -> str:
        """Resample each digit as a digit and each letter as one of the same script and case."""
        return "".join(self.pick(_similar_characters(char)) for char in template)


def generate_surrogate(
    key: bytes, kind: str, value: str, gender: str | None, attempt: int
) -> str:
    """Generate a canonical surrogate with the same kind, format, script and gender as ``value``."""
    return _GENERATORS[kind](KeyedSampler(key, kind, value, gender, attempt))


def format_like_mention(mention: str, kind: str, surrogate: str) -> str:
    """Format a surrogate with the punctuation, grouping and case of ``mention``."""
    if kind == "secret":
        return surrogate
    if kind == "surname":
        surrogate = inflect_surname(mention, surrogate)
    if mention.isupper():
        surrogate = surrogate.upper()
    if kind in ("card", "iban", "mac", "phone", "ssn"):
        # Fill from the right to preserve a country code that the canonical value omits.
        chars = [char for char in surrogate if char.isalnum()]
        filled = [
            chars.pop() if char.isalnum() and chars else char
            for char in reversed(mention)
        ]
        return "".join(reversed(filled))
    # Addresses align character by character. For names, only the first letter's case is copied.
    case_template = mention if kind in ("email", "street") else mention[0]
    pairs = zip_longest(case_template, surrogate, fillvalue="")
    return "".join(new.upper() if old.isupper() else new for old, new in pairs)


@cache
def _similar_characters(sign: str) -> str:
    for alphabet in (string.digits, string.ascii_lowercase, string.ascii_uppercase):
        if sign in alphabet:
            return alphabet
    if not sign.isalnum():
        return sign
    block_chars = map(chr, range(ord(sign) & ~0xFF, (ord(sign) | 0xFF) + 1))
    char_class = script_of(sign), unicodedata.category(sign)
    return "".join(
        char
        for char in block_chars
        if (script_of(char), unicodedata.category(char)) == char_class
    )


def _generate_email(draw: KeyedSampler) -> str:
    """Generate an email address. Each domain maps to one surrogate domain with the same TLD."""
    local_part, _, domain = draw.value.rpartition("@")
    host, _, tld = domain.rpartition(".")
    host = KeyedSampler(draw.key, "domain", domain, None, 0).alike(host)
    return f"{draw.alike(local_part + '0' * draw.freedom)}@{host}.{tld}"


def _generate_secret(draw: KeyedSampler) -> str:
    prefix = re.match(f"(?:{API_KEY_PREFIX_PATTERN})?", draw.value)[0]
    body = draw.value[len(prefix) :] + "0" * draw.freedom
    if re.fullmatch("[0-9a-f]*+", body) and not body.isdigit():
        return prefix + "".join(draw.pick("0123456789abcdef") for _ in body)
    return prefix + draw.alike(body)


def _generate_iban(draw: KeyedSampler) -> str:
    country = draw.value[:2]
    account = draw.alike(draw.value[4:])
    return f"{country}{98 - iban_remainder(f'{country}00{account}'):02d}{account}"


def _generate_card(draw: KeyedSampler) -> str:
    """Generate a Luhn-valid card number, keeping the first digit, which identifies the network."""
    body = draw.value[0] + draw.alike(draw.value[1:-1])
    return f"{body}{-luhn_remainder(body + '0') % 10}"


def _generate_ssn(draw: KeyedSampler) -> str:
    area, group, serial = (draw.pick(range(1, end)) for end in (666, 100, 10_000))
    return f"{area:03d}{group:02d}{serial:04d}"


def _generate_ipv4(draw: KeyedSampler) -> str:
    octet_ranges = [_OCTETS_BY_LENGTH[len(octet)] for octet in draw.value.split(".")]
    return ".".join(
        str(draw.pick(range(256) if draw.freedom else octet_range))
        for octet_range in octet_ranges
    )


def _generate_ipv6(draw: KeyedSampler) -> str:
    """Generate an IPv6 address, keeping the first group. If the rest are zero, resample the last."""
    prefix, rest = draw.value[:4], draw.value[4:]
    rest = "::0" if rest == "::" else rest
    return prefix + re.sub(
        "[0-9a-f]+", lambda match: _generate_hex_group(draw, len(match[0])), rest
    )


def _generate_hex_group(draw: KeyedSampler, length: int) -> str:
    length = min(4, length + draw.freedom)
    return f"{draw.pick(range(16 ** (length - 1), 16**length)):x}"


def _generate_mac(draw: KeyedSampler) -> str:
    """Generate a MAC address, keeping the first byte, which holds the address flags."""
    return draw.value[:2] + f"{draw.pick(range(16**10)):010x}"


def _generate_phone(draw: KeyedSampler) -> str:
    if draw.value.startswith("+"):
        return draw.value[:3] + draw.alike(draw.value[3:])
    if draw.value.startswith("0"):
        return draw.value[:2] + draw.alike(draw.value[2:])
    area_code = f"{draw.pick(range(2, 10))}{draw.pick(range(90)):02d}"
    return f"{area_code}{draw.pick(range(200, 1000))}{draw.alike('0000')}"


def _generate_street(draw: KeyedSampler) -> str:
    """Generate a house number and street name of the same lengths, keeping the street type."""

    def replace_part(match: re.Match) -> str:
        if match["house"]:
            return draw.pick("123456789") + draw.alike(
                match[0][1:] + "0" * draw.freedom
            )
        length = len(match["name"] or "")
        return _generate_syllables(draw, "LATIN", length)[:length] + match[0][length:]

    return _ADDRESS_PART.sub(replace_part, draw.value)


def _generate_given_name(draw: KeyedSampler) -> str:
    gender = draw.gender or (FEMALE if draw.value.endswith(FEMININE_ENDINGS) else MALE)
    script = script_of(draw.value[0])
    if script == "CJK":
        return "".join(
            draw.pick(HAN_GIVEN_NAMES[gender])
            for _ in range(len(draw.value) + draw.freedom)
        )
    if script not in SCRIPTS:
        return draw.alike(draw.value + draw.value[0] * draw.freedom)
    if not draw.freedom:
        return draw.pick(SCRIPTS[script].given_names[gender])
    return _generate_syllables(draw, script, draw.freedom) + draw.pick(
        SCRIPTS[script].given_endings[gender]
    )


def _generate_surname(draw: KeyedSampler) -> str:
    script = script_of(draw.value[0])
    if script == "CJK":
        length = 1 + draw.freedom // _STEPS_PER_HAN_SURNAME
        return "".join(draw.pick(HAN_SPARE_SURNAMES) for _ in range(length))
    if script not in SCRIPTS:
        return draw.alike(draw.value + draw.value[0] * draw.freedom)
    if suffix_match := _PRESERVED_SUFFIX.search(draw.value):
        return (
            _generate_syllables(draw, script, 3 + draw.freedom)[:-1] + suffix_match[0]
        )
    return _generate_syllables(draw, script, 2 + draw.freedom) + draw.pick(
        SCRIPTS[script].surname_endings
    )


def _generate_syllables(draw: KeyedSampler, script: str, n_syllables: int) -> str:
    alphabet = SCRIPTS[script]
    return "".join(
        draw.pick(alphabet.consonants) + draw.pick(alphabet.vowels)
        for _ in range(n_syllables)
    )


_GENERATORS: dict[str, Callable[[KeyedSampler], str]] = {
    "email": _generate_email,
    "secret": _generate_secret,
    "iban": _generate_iban,
    "card": _generate_card,
    "ssn": _generate_ssn,
    "ipv4": _generate_ipv4,
    "ipv6": _generate_ipv6,
    "mac": _generate_mac,
    "phone": _generate_phone,
    "street": _generate_street,
    "given_name": _generate_given_name,
    "surname": _generate_surname,
}
