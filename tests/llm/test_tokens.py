"""Round-trip tests for packed token files, checked against ``tokenizers`` and Python integers."""

from __future__ import annotations

import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from starcast.llm import queries
from starcast.llm.tokens.bit_packing import required_bits, pack, unpack
from starcast.llm.tokens.dataset import PackedTokens, write_tokens
from starcast.llm.tokens.encoding import PieceEncoder, worker_encoder
from starcast.llm.tokens.token_file import TokenFileReader, TokenFileWriter
from starcast.operators.keyed import create_small_df
from tests.llm.corpus import documents, make_text, read_rows, with_conflicting_columns

FRAGMENTS = [
    *[
        "the",
        "The",
        "'s",
        "'ll",
        "42",
        "!?",
        "é",
        "語",
        "。",
        "😀",
        "<|endoftext|>",
        "<|",
        "\0",
    ],
    *[
        " ",
        " ",
        "  ",
        "\n",
        "\r\n",
        "\t",
        "\x1c",
        "\x85",
        "\xa0",
        "\u1680",
        "\u2003",
        "\u3000",
    ],
]
TEXTS = (
    st.none()
    | st.text()
    | st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join)
)


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.BYTE_TOKENIZER_FILE)


@pytest.fixture(scope="module")
def encode(path):
    tokenizer = Tokenizer.from_file(path)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def forgetful(path) -> PieceEncoder:
    return PieceEncoder(Path(path).read_text("utf-8"), kept=40)


def ids_of(row) -> list[int]:
    return np.frombuffer(row.token_bytes, "<u4").tolist()


@pytest.mark.parametrize("bits", range(1, 33))
def test_bit_packing_matches_little_endian_integer(bits):
    ids = np.random.default_rng(bits).integers(1 << bits, size=131).tolist() + [
        (1 << bits) - 1
    ]
    packed = pack(np.array(ids), bits)
    expected = sum(value << (i * bits) for i, value in enumerate(ids))
    assert packed == expected.to_bytes((len(ids) * bits + 7) // 8, "little")
    assert unpack(packed, bits, len(ids) - 3, first_bit=3 * bits).tolist() == ids[3:]


def test_required_bits_is_minimum_width_for_vocabulary():
    assert [required_bits(n) for n in (1, 2, 3, 32_000, 65_536, 65_537)] == [
        1,
        1,
        2,
        15,
        16,
        17,
    ]
    with pytest.raises(ValueError, match="does not fit"):
        pack(np.array([8]), 3)


def test_reader_supports_arbitrary_token_ranges():
    token_lists = [[1, 2, 3], [], list(range(100, 120)), [2047]]
    sink = pa.BufferOutputStream()
    writer = TokenFileWriter(sink, bits=11, block_ids=7)
    for doc_ids, batch in (([None, 5], token_lists[:2]), ([6, 2**62], token_lists[2:])):
        writer.append(pa.array(doc_ids), pa.array(batch, pa.large_list(pa.uint32())))
    writer.finish()
    content = sink.getvalue()
    ids = sum(token_lists, [])

    reader = TokenFileReader(pa.BufferReader(content))
    assert reader.documents[0].to_pylist() == [None, 5, 6, 2**62]
    assert reader.documents[1].tolist() == [0, 3, 3, 23, 24]
    for start in range(len(ids) + 1):
        for stop in range(start, len(ids) + 1):
            assert reader.read(start, stop).tolist() == ids[start:stop]
    with pytest.raises(IndexError):
        reader.read(0, len(ids) + 1)
    with pytest.raises(ValueError, match="not a complete file"):
        TokenFileReader(pa.BufferReader(content[:-1]))


@settings(max_examples=500, deadline=None)
@given(texts=st.lists(TEXTS, max_size=6))
def test_piece_encoder_matches_full_text_encoding(forgetful, encode, texts):
    assert forgetful.encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(encode, texts)
    )


def test_piece_encoder_is_used_only_for_byte_level_tokenizers(path):
    assert isinstance(worker_encoder(Path(path).read_text("utf-8")), PieceEncoder)
    other_path = Path(path).with_name(queries.TOKENIZER_FILE)
    assert not isinstance(worker_encoder(other_path.read_text("utf-8")), PieceEncoder)


def test_edge_case_rows_round_trip_in_order_across_files(spark, path, encode, tmp_path):
    texts = {i: make_text(i % 40, i) for i in range(-30, 170)}
    texts |= {3: None, 4: "", 5: make_text(60_000, 5), 2**62: "x" * 100_000}
    rows = [(None, "no id"), *sorted([*texts.items(), (7, texts[7])])]
    documents_df = with_conflicting_columns(documents(spark, rows[::-1]))
    tokens = write_tokens(
        documents_df, path, str(tmp_path), end_id=70_000, file_bytes=2_000
    )

    expected = [[*encode(text), 70_000] for _, text in rows]
    actual = sorted(tokens.documents().collect(), key=lambda row: row.start)
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in rows]
    assert [row.start for row in actual] == list(
        accumulate(map(len, expected[:-1]), initial=0)
    )
    assert list(map(ids_of, actual)) == expected

    files = tokens.manifest().collect()
    sequence = sum(expected, [])
    assert len(files) > 8
    stored_bits = 8 * sum((tmp_path / row.file).stat().st_size for row in files)
    assert 17 <= stored_bits / len(sequence) < 17.5

    valid_starts = {0, len(sequence) - 1, *(max(0, row.start - 2) for row in files)}
    starts = [
        (start,) for start in [*valid_starts, 0, -1, None, len(sequence), 2**63 - 1]
    ]
    windows = tokens.windows(
        create_small_df(spark, starts, "start bigint"), 3_000
    ).collect()
    assert sorted((row.start, ids_of(row)) for row in windows) == [
        (start, sequence[start : start + 3_000]) for start in sorted(valid_starts)
    ]


def test_ignores_orphaned_files_and_does_not_overwrite_completed_output(
    spark, path, tmp_path
):
    # Simulate a partial file left by a lost executor.
    (tmp_path / "tokens-lost.bin").write_bytes(b"half a block")
    write_tokens(documents(spark, []), path, str(tmp_path), end_id=2)
    assert PackedTokens(spark, str(tmp_path)).documents().collect() == []
    with pytest.raises(FileExistsError):
        write_tokens(documents(spark, [(1, "text")]), path, str(tmp_path), end_id=2)


def test_round_trip_query_matches_tokenizers_library(spark, small_dir, encode):
    expected, start = [], 0
    for row in sorted(read_rows(small_dir, "documents"), key=lambda row: row["doc_id"]):
        ids = np.array([*encode(row["text"]), queries.EOS_TOKEN_ID], "<u4")
        expected.append((row["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    actual = queries.packed_token_round_trip(spark, small_dir).collect()
    assert sorted(map(tuple, actual)) == expected
