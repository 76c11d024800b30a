"""Normalise text and split it into words, whose boundaries BPE merges never cross."""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable
from functools import cache, cached_property, partial
from itertools import count, groupby

import regex
from tokenizers import Tokenizer

# Default split pattern for a ByteLevel step when the tokenizer file does not define one.
BYTE_LEVEL_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# Split pattern for vocabularies with end-of-word suffixes. Its matches never contain whitespace.
SPACELESS_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


@cache
def byte_alphabet() -> str:
    """Return the character for each byte: itself if visible, else the next unused from U+0100."""
    fallback_code_points = count(256)
    visible_mask = (chr(byte).isprintable() and byte != ord(" ") for byte in range(256))
    return "".join(
        chr(byte if is_visible else next(fallback_code_points))
        for byte, is_visible in enumerate(visible_mask)
    )


class Pretokenizer:
    """The normaliser and pre-tokenizer defined by a ``tokenizer.json`` file.

    Text is split into *chunks*, and chunks into words. If words cannot contain whitespace, chunks
    are the space-delimited substrings, which are much faster to find and repeat almost as often.

    Libraries' Unicode tables disagree on recently added letters and marks, so text containing them
    is normalised and split by the reference implementation, the ``tokenizers`` library.
    """

    def __init__(self, definition: dict):
        self._definition = {
            key: definition[key] for key in ("normalizer", "pre_tokenizer")
        }
        self._normalizers = list(
            map(
                _build_normalizer,
                _flatten_steps(definition["normalizer"], "normalizers"),
            )
        )
        self._words = regex.compile(
            _get_split_pattern(
                _flatten_steps(definition["pre_tokenizer"], "pretokenizers")
            )
        )
        self._drops_spaces = self._words.pattern == SPACELESS_PATTERN

    def chunks(self, text: str) -> list[str]:
        if self._normalizers and _has_post_unicode32_char(text):
            text = self._library.normalizer.normalize_str(text)
        else:
            for normalize in self._normalizers:
                text = normalize(text)
        return text.split(" ") if self._drops_spaces else self._split(text)

    def words(self, chunk: str) -> list[str]:
        is_single_word = not self._drops_spaces or (chunk.isascii() and chunk.isalpha())
        return [chunk] if is_single_word else self._split(chunk)

    def _split(self, text: str) -> list[str]:
        if not _has_post_unicode32_char(text):
            return self._words.findall(text, concurrent=False)
        pretokens = self._library.pre_tokenizer.pre_tokenize_str(text)
        return [text[start:end] for _, (start, end) in pretokens]

    @cached_property
    def _library(self) -> Tokenizer:
        empty_model = {"type": "BPE", "vocab": {}, "merges": []}
        return Tokenizer.from_str(
            json.dumps({**self._definition, "model": empty_model})
        )


def _has_post_unicode32_char(text: str) -> bool:
    return not text.isascii() and _post_unicode32_pattern().search(text) is not None


def _flatten_steps(step: dict | None, children_key: str) -> list[dict]:
    if step is None:
        return []
    return step[children_key] if step["type"] == "Sequence" else [step]


def _build_normalizer(step: dict) -> Callable[[str], str]:
    match step:
        case {"type": "NFC" | "NFD" | "NFKC" | "NFKD" as form}:
            return partial(unicodedata.normalize, form)
        case {"type": "Lowercase"}:
            # Lowercasing is per character, so a capital sigma never takes its word-final form.
            return lambda text: text.replace("Σ", "σ").lower()
        case {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}:
            return _collapse_white_space
        case {"type": "Replace", "pattern": {"Regex": pattern}, "content": content}:
            return partial(regex.compile(pattern).sub, content.replace("\\", r"\\"))
    raise ValueError(f"unsupported normalizer: {step}")


def _collapse_white_space(text: str) -> str:
    """Collapse each whitespace run to one space, avoiding a regex match for every single space."""
    for char in _non_space_whitespace():
        text = text.replace(char, " ")
    return re.sub("  +", " ", text) if "  " in text else text


def _get_split_pattern(steps: list[dict]) -> str:
    match steps:
        case [{"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}]:
            return BYTE_LEVEL_PATTERN
        case [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ]:
            return pattern
    raise ValueError(f"unsupported pre-tokenizer: {steps}")


@cache
def _non_space_whitespace() -> list[str]:
    return regex.findall(r"[^\S ]", "".join(map(chr, range(0x10000))))


@cache
def _post_unicode32_pattern() -> re.Pattern:
    """Build a pattern for characters added after Unicode 3.2, excluding symbols such as emoji."""

    def is_stable(code_point: int) -> bool:
        in_unicode32 = unicodedata.ucd_3_2_0.category(chr(code_point)) != "Cn"
        return in_unicode32 or (
            code_point > 0xFFFF and unicodedata.category(chr(code_point)) == "So"
        )

    stable_runs = (
        list(run) for stable, run in groupby(range(0x20000), is_stable) if stable
    )
    return re.compile(
        "[^" + "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in stable_runs) + "]"
    )
