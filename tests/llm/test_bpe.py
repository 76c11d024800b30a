"""Test byte-pair encoding against the ``tokenizers`` library and a brute-force merge."""

from __future__ import annotations

import gc
import json
import os
from functools import cache
from hashlib import sha256
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starcast.llm import bpe, queries
from starcast.llm.batches import make_arrow_udf
from starcast.operators.keyed import create_small_df
from tests.llm.corpus import documents, read_rows, with_conflicting_columns

WORD_ENDS = "word_bpe_49k.json"
BYTE_LEVEL = "byte_bpe_50k.json"
EDGE_CASE_TEXTS = [
    "",
    " \t\n\r\x0b\x0c",
    "It's HERE, they'll say; don'T!!'s 12345",
    "ΟΔΟΣ İstanbul ẞ ǅ é Å",
    "a\x1cb\x85c\xa0d᠎e​f　g\x00h",
    "x<|endoftext|>y <|ENDOFTEXT|> <|startoftext|><|endoftext|>",
    "漢字かな 🙂👩‍👩‍👧 ½² ٣",
    "ạ࢘b ՘x \U00031350 Ɤ",
    "ab" * 20_000,
]


def get_tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@cache
def both(name: str) -> tuple[bpe.Codec, Tokenizer]:
    return bpe.Codec(Path(get_tokenizer_path(name)).read_bytes()), Tokenizer.from_file(
        get_tokenizer_path(name)
    )


def assert_matches_reference_tokenizer(name: str, texts: list[str]) -> None:
    codec, reference = both(name)
    for text, result in zip(texts, codec.round_trip(pa.array(texts)).to_pylist()):
        ids = reference.encode(text, add_special_tokens=False).ids
        assert result["token_ids"] == ids
        assert result["decoded"] == reference.decode(ids, skip_special_tokens=False)


@pytest.mark.parametrize("name", [WORD_ENDS, BYTE_LEVEL])
def test_edge_cases_and_unicode_blocks_match_reference_tokenizer(name):
    code_points = [cp for cp in range(0x11000) if not 0xD800 <= cp < 0xE000]
    blocks = [
        "a".join(map(chr, code_points[start : start + 64]))
        for start in range(0, len(code_points), 64)
    ]
    assert_matches_reference_tokenizer(name, EDGE_CASE_TEXTS + blocks)


@pytest.mark.parametrize("name", [WORD_ENDS, BYTE_LEVEL])
@settings(deadline=None)
@given(text=st.text())
def test_arbitrary_text_matches_reference_tokenizer(name, text):
    assert_matches_reference_tokenizer(name, [text])


@settings(deadline=None)
@given(st.lists(st.integers(0, 1), min_size=1, max_size=30))
def test_priority_queue_merge_matches_brute_force(word):
    merges = [(0, 0, 2), (0, 1, 3), (2, 2, 4), (1, 2, 5), (3, 0, 6), (2, 3, 7)]
    ranks = {(left, right): rank for rank, (left, right, _) in enumerate(merges)}
    expected = list(word)
    while candidates := [
        (ranks[pair], pos)
        for pos, pair in enumerate(pairwise(expected))
        if pair in ranks
    ]:
        rank, pos = min(candidates)
        expected[pos : pos + 2] = [merges[rank][2]]
    assert bpe.MergeTable(merges, 8).apply(word) == expected


def test_byte_level_vocabulary_round_trips_every_row(spark):
    rows = [
        (None, None),
        (1, "twice"),
        (1, "twice"),
        *enumerate(EDGE_CASE_TEXTS, start=2),
    ]
    df = with_conflicting_columns(documents(spark, rows))
    result = bpe.decode(
        bpe.encode(df, get_tokenizer_path(BYTE_LEVEL)), get_tokenizer_path(BYTE_LEVEL)
    )
    assert result.columns == df.columns
    assert sorted(row.decoded for row in result.collect()) == sorted(
        t or "" for _, t in rows
    )
    assert (
        bpe.round_trip(documents(spark, []), get_tokenizer_path(BYTE_LEVEL)).count()
        == 0
    )


def test_decoding_skips_null_and_unknown_ids(spark):
    df = create_small_df(
        spark, [([64, None, -1, 10**6, 65],), (None,)], "token_ids array<int>"
    )
    assert [
        row.decoded for row in bpe.decode(df, get_tokenizer_path(BYTE_LEVEL)).collect()
    ] == ["ab", ""]


def test_unsupported_normalizer_raises():
    definition = json.loads(Path(get_tokenizer_path(BYTE_LEVEL)).read_bytes())
    with pytest.raises(ValueError, match="unsupported normalizer"):
        bpe.Encoder({**definition, "normalizer": {"type": "StripAccents"}})


def test_token_digests_match_reference_tokenizer(spark, small_dir):
    _, reference = both(WORD_ENDS)
    expected = []
    for row in read_rows(small_dir, "documents"):
        ids = reference.encode(row["text"], add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        expected.append(
            (row["doc_id"], len(ids), *(sha256(t.encode()).hexdigest() for t in texts))
        )
    assert sorted(
        map(tuple, queries.token_digests(spark, small_dir).collect())
    ) == sorted(expected)


def test_workers_release_codec_when_running_another_udf(spark):
    def count_live_codecs(texts: pa.Array) -> pa.Array:
        n_codecs = sum(type(obj).__qualname__ == "ChunkIds" for obj in gc.get_objects())
        return pa.array([n_codecs] * len(texts))

    df = spark.range(16, numPartitions=16).selectExpr("string(id) AS text")
    bpe.encode(df, os.path.join(os.environ["TOKENIZER_DIR"], WORD_ENDS)).collect()
    counts = df.select(make_arrow_udf(spark, count_live_codecs, "bigint")("text"))
    assert {n_codecs for (n_codecs,) in counts.collect()} == {0}
