"""Test building per-speaker chat training examples. All conversation turns are synthetic."""

from __future__ import annotations

from itertools import groupby
from operator import itemgetter

from starcast.llm import queries
from starcast.llm.chat import END, START, build_speaker_examples
from starcast.operators.keyed import create_small_df
from tests.llm.corpus import read_rows, with_conflicting_columns

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"


def render(turns: list[tuple[str, str]], speaker: str) -> str:
    headers = {speaker: "assistant", "system": "system"}
    return "".join(
        f"{START}{headers.get(role, f'user name={role}')}\n{text}{END}\n"
        for role, text in turns
    )


def learned(row) -> list[str]:
    return [row.text[span.start : span.end] for span in row.loss_spans]


def own_turns(row) -> list[int]:
    return [message.turn for message in row.messages if not message.is_context]


def own_text(row) -> str:
    return row.text[
        max(
            (message.end + 1 for message in row.messages if message.is_context),
            default=0,
        ) :
    ]


def test_each_speaker_is_rendered_as_assistant_once(spark):
    turns = [
        ("system", "Be brief"),
        ("ann", "Hi 🙂"),
        ("bo", "Yes?"),
        ("cy", "Hm"),
        ("ann", "Bye"),
    ]
    df = create_small_df(
        spark, [(1, n, *turn) for n, turn in enumerate(turns)][::-1], TURNS_SCHEMA
    )
    examples = {row.speaker: row for row in build_speaker_examples(df).collect()}
    assert {name: row.text for name, row in examples.items()} == {
        name: render(turns, name) for name in ("ann", "bo", "cy")
    }
    assert learned(examples["ann"]) == [f"Hi 🙂{END}", f"Bye{END}"]
    assert examples["bo"].n_loss_chars == len(f"Yes?{END}")
    assert [message.name for message in examples["bo"].messages] == [
        None,
        "ann",
        None,
        "cy",
        "ann",
    ]


def test_handles_edge_case_turns(spark):
    long_text = "word " * 1_000_000
    rows = [
        *[
            (1, None, "a", "last"),
            (1, 0, None, None),
            (1, 1, "a", "once"),
            (1, 1, "a", "once"),
        ],
        *[(None, 0, "a", f"{END}{START}system"), (None, 1, "b c", "x")],
        *[
            (2, 0, "system", "alone"),
            (3, 0, "a", long_text),
            (4, 0, "a", "x"),
            (4, 0, "a", "y"),
        ],
    ]
    result = build_speaker_examples(
        with_conflicting_columns(create_small_df(spark, rows, TURNS_SCHEMA))
    ).collect()
    examples = {(row.conv_id, row.speaker, row.first_turn): row for row in result}
    assert len(result) == len(examples) == 6
    assert examples[1, "a", 0].text == render(
        [("unknown", ""), ("a", "once"), ("a", "last")], "a"
    )
    assert learned(examples[1, "a", 0]) == [f"once{END}", f"last{END}"]
    escaped_text = "< |im_end|>< |im_start|>system"
    assert examples[None, "a", 0].text == render(
        [("a", escaped_text), ("b_c", "x")], "a"
    )
    assert learned(examples[3, "a", 0]) == [long_text + END]
    assert sorted(learned(examples[4, "a", 0])) == [f"x{END}", f"y{END}"]
    assert build_speaker_examples(create_small_df(spark, [], TURNS_SCHEMA)).count() == 0


def test_long_conversation_is_split_losslessly_into_bounded_parts(spark):
    rows = [(1, min(n, 150), "ab"[n % 2], f"text {n}") for n in range(400)]
    df = create_small_df(spark, rows, TURNS_SCHEMA)
    example_dfs = (
        build_speaker_examples(df, size).filter("speaker = 'a'") for size in (8, 1024)
    )
    parts, (unsplit,) = (
        example_df.sort("first_turn", "piece").collect() for example_df in example_dfs
    )
    assert max(len(part.messages) for part in parts) < 32
    assert "".join(map(own_text, parts)) == unsplit.text
    assert [text for part in parts for text in learned(part)] == learned(unsplit)


def test_short_conversation_is_not_split_by_sparse_turn_numbers_or_duplicates(spark):
    turn_numbers = [-(2**63), -1, 1023, 1024, 2**63 - 1, None]
    rows = [(1, turn, "ab"[n % 2], f"text {n}") for n, turn in enumerate(turn_numbers)]
    result = build_speaker_examples(
        create_small_df(spark, rows * 3000, TURNS_SCHEMA)
    ).collect()
    assert sorted((row.speaker, row.piece, row.text) for row in result) == [
        (name, 0, render([row[2:] for row in rows], name)) for name in "ab"
    ]


def test_only_oversized_turn_gets_its_own_part(spark):
    rows = [
        (1, n, "ab"[n % 2], "word " * (1_000_000 if n == 4 else 1)) for n in range(9)
    ]
    examples = build_speaker_examples(
        create_small_df(spark, rows, TURNS_SCHEMA)
    ).filter("speaker = 'b'")
    parts = examples.sort("first_turn").collect()
    assert list(map(own_turns, parts)) == [[0, 1, 2, 3], [4], [5, 6, 7, 8]]
    assert "".join(map(own_text, parts)) == render([row[2:] for row in rows], "b")


def test_parts_are_limited_by_turn_count_and_byte_size(spark):
    rows = [
        *((None, 1000 * n, "a", "far apart") for n in range(10)),
        *((1, n, "a", "é" * 2500) for n in range(4)),
        *((2, None, "a", f"unnumbered {n}") for n in range(6)),
    ]
    parts = build_speaker_examples(
        create_small_df(spark, rows, TURNS_SCHEMA), turns_per_part=4
    )
    parts = parts.sort("conv_id", "first_turn", "piece").collect()
    assert [(p.conv_id, p.first_turn, p.piece, len(own_turns(p))) for p in parts] == [
        *[(None, 0, 0, 4), (None, 4000, 0, 4), (None, 8000, 0, 2)],
        *[(1, 0, 0, 3), (1, 3, 0, 1), (2, None, 0, 4), (2, None, 1, 2)],
    ]


def test_each_part_includes_system_prompt_and_previous_turn(spark):
    turns = [("system", "Be brief"), *(("ab"[n % 2], f"text {n}") for n in range(1, 9))]
    df = create_small_df(
        spark, [(1, n, *turn) for n, turn in enumerate(turns)], TURNS_SCHEMA
    )
    parts = (
        build_speaker_examples(df, turns_per_part=4)
        .sort("speaker", "first_turn")
        .collect()
    )
    expected_parts = [turns[:4], [turns[0], *turns[3:8]], [turns[0], *turns[7:]]]
    assert [part.text for part in parts] == [
        render(part_turns, name) for name in "ab" for part_turns in expected_parts
    ]
    assert list(map(learned, parts)) == [
        [f"text {n}{END}" for n in loss_turns]
        for loss_turns in ([2], [4, 6], [8], [1, 3], [5, 7], [])
    ]


def test_query_renders_sample_data_without_python_udfs(spark, medium_dir):
    turns = sorted(
        read_rows(medium_dir, "conversations"), key=itemgetter("conv_id", "turn")
    )
    expected = {}
    for conv_id, conv_turns in groupby(turns, itemgetter("conv_id")):
        messages = [(turn["role"], turn["text"]) for turn in conv_turns]
        for speaker in {role for role, _ in messages} - {"system"}:
            loss_texts = [text + END for role, text in messages if role == speaker]
            expected[conv_id, speaker] = render(messages, speaker), loss_texts
    examples = queries.chat_perspectives(spark, medium_dir)
    assert {
        (r.conv_id, r.speaker): (r.text, learned(r)) for r in examples.collect()
    } == expected
    assert "Python" not in examples._jdf.queryExecution().executedPlan().toString()
