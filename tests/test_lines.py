"""Test rating and template line validation against a pure-Python reference parser."""

from __future__ import annotations

import random

import pytest

from starcast.sources import lines
from tests.tables import EDGE_CASE_LINES, make_df


def reference_parse_line(line: str, is_template: bool) -> tuple:
    text = line.strip(" \r")
    if text in ("", "Id,Prediction"):
        return ("header" if text else "blank",)
    if text.count(",") != 1:
        return ("bad_shape",)
    pair_id, rating = text.split(",")
    ids = pair_id[1:].split("_c")
    ids_are_numeric = all(
        part.isascii() and part.isdigit() and len(part) <= 18 for part in ids
    )
    if not (pair_id.startswith("r") and len(ids) == 2 and ids_are_numeric):
        return ("bad_id",)
    if is_template:
        return ("good", *map(int, ids))
    if rating.removesuffix(".0") not in list("12345"):
        return ("bad_rating",)
    return ("good", *map(int, ids), int(rating[0]))


@pytest.fixture(scope="module")
def texts() -> list[str]:
    """Return edge cases plus fuzzed variants of valid lines and headers. All are synthetic."""
    rng, fuzzed_lines = random.Random(0), []
    for _ in range(4000):
        characters = list(
            rng.choice(["r12_c7,4", " r0_c007,5.0\r", "Id,Prediction", " "])
        )
        for _ in range(rng.randrange(3)):
            index = rng.randrange(len(characters) + 1)
            characters[index : index + rng.randrange(2)] = rng.choice(
                [*' \r\n\t,."r_c056٣', ""]
            )
        fuzzed_lines.append("".join(characters))
    return [*EDGE_CASE_LINES, *fuzzed_lines]


@pytest.mark.parametrize(
    "judge", [lines.judge_rating_lines, lines.judge_template_lines]
)
def test_lines_are_classified_by_first_matching_rule(spark, texts, judge):
    lines_df = make_df(
        spark,
        [(line_id, "file", text) for line_id, text in enumerate(texts)],
        lines.LINE_SCHEMA,
    )
    validated_rows = sorted(judge(lines_df).drop("file_name", "line").collect())
    actual = [
        (row.verdict, *(value for value in row[1:-1] if value is not None))
        for row in validated_rows
    ]
    assert actual == [
        reference_parse_line(text, judge is lines.judge_template_lines)
        for text in texts
    ]
