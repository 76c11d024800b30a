"""Test the prefix trie against an in-memory reference. All conversations are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict
from contextlib import closing

import pytest

from starcast.llm.queries import trie_report
from starcast.llm.trie import prefixes
from starcast.llm.trie.prefixes import build_trie
from starcast.llm.trie.spilling_queue import SpillingQueue
from starcast.llm.words import WORD_PATTERN
from starcast.operators.keyed import create_small_df
from tests.llm.corpus import read_rows, with_conflicting_columns

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
REPORT_COLUMNS = (
    "parent_conv_id n_convs n_children n_leaves saved_tokens ends_sha256".split()
)


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> dict:
    conv_ids_by_node = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            conv_ids_by_node[tuple(turns[:depth])].append(conv_id)
    children = defaultdict(list)
    for node in filter(None, conv_ids_by_node):
        children[node[:-1]].append(node)
    word_counts = {
        node: len(re.findall(WORD_PATTERN, node[-1][1]))
        for node in conv_ids_by_node
        if node
    }

    report = {}
    for node, conv_ids in conv_ids_by_node.items():
        subtree = [other for other in conv_ids_by_node if other[: len(node)] == node]
        terminal_ids = ",".join(
            str(c) for c in conv_ids if len(conversations[c]) == len(node)
        )
        report[conv_ids[0], len(node)] = (
            conv_ids_by_node[node[:-1]][0] if node else None,
            len(conv_ids),
            len(children[node]),
            sum(not children[other] for other in subtree),
            sum(
                (len(conv_ids_by_node[other]) - 1) * word_counts[other]
                for other in subtree
                if other
            ),
            hashlib.sha256(terminal_ids.encode()).hexdigest(),
        )
    return report


def collect_report(nodes) -> dict:
    rows = nodes.select("conv_id", "depth", *REPORT_COLUMNS).collect()
    assert len({row[:2] for row in rows}) == len(rows)
    return {row[:2]: row[2:] for row in rows}


def make_turns_df(spark, conversations):
    rows = [
        (c, 3 * i, *turn)
        for c, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    return create_small_df(spark, rows, TURNS_SCHEMA)


@pytest.fixture(scope="module")
def branching() -> dict:
    """Return conversations with few distinct turns and many duplicates.

    A third share the same first turn, and two long conversations share a 61-turn prefix.
    """
    rng = random.Random(1)
    turns = [(role, "word " * n) for role in "ab" for n in range(2)]
    ids = rng.sample(range(-50_000, 50_000), 240)
    conversations = {c: rng.choices(turns, k=rng.randint(1, 7)) for c in ids}
    conversations |= {
        c: [("system", "be brief now"), *conversations[c]] for c in ids[:80]
    }
    conversations |= {c: [("user", "hello there"), ("bot", "hi")] for c in ids[80:150]}
    long_conv = rng.choices(turns, k=70)
    return conversations | {
        2**62: long_conv,
        2**62 + 1: [*long_conv[:61], ("user", "another end")],
    }


@pytest.mark.parametrize(
    "sizes", [{}, {"shard_paths": 3, "shard_levels": 4, "queue_capacity": 2}]
)
def test_nodes_match_brute_force_regardless_of_sharding(spark, branching, sizes):
    trie = build_trie(make_turns_df(spark, branching), **sizes)
    assert collect_report(trie.with_end_digests()) == brute_force(branching)


def test_shard_size_is_bounded(spark, branching, monkeypatch):
    sizes = []

    def record_shard_sizes(nodes, *_):
        sizes.extend(row["count"] for row in nodes.groupBy("shard").count().collect())
        return nodes

    monkeypatch.setattr(prefixes, "subtree_totals", record_shard_sizes)
    build_trie(make_turns_df(spark, branching), shard_paths=3, shard_levels=4)
    assert 4 <= max(sizes) <= 3 * 4


def test_trie_reconstructs_every_conversation(spark, small_dir):
    expected = defaultdict(list)
    for row in sorted(
        read_rows(small_dir, "conversations"), key=lambda row: row["turn"]
    ):
        expected[row["conv_id"]].append((row["role"], row["text"]))
    turns = spark.read.parquet(f"{small_dir}/conversations.parquet")
    trie = build_trie(turns)
    nodes = {bytes(row.node): row for row in trie.with_turns(turns).collect()}

    def get_path(node):
        row = nodes[bytes(node)]
        return [*get_path(row.parent), (row.role, row.text)] if row.depth else []

    assert {end.conv_id: get_path(end.node) for end in trie.ends.collect()} == expected


def test_report_handles_edge_case_rows(spark):
    long_text = "word " * 400_000
    rows = [
        *[
            (1, None, None, None),
            (1, 5, "user", long_text),
            (2, -1, "", ""),
            (2, 0, "user", long_text),
        ],
        *[(3, 0, "user", "twice"), (3, 0, "user", "twice")],
        *[(4, 7, "user", "tied"), (4, 7, "bot", "tied")],
        *[
            (5, 0, "ab", "c"),
            (6, 0, "a", "bc"),
            (None, 0, "user", "of no conversation"),
        ],
    ]
    conv_ids_df = create_small_df(spark, [(0,), (0,), (3,), (None,)], "conv_id int")
    report = trie_report(
        with_conflicting_columns(create_small_df(spark, rows, TURNS_SCHEMA)),
        conv_ids_df,
    )
    assert collect_report(report) == brute_force(
        {
            0: [],
            1: [("", ""), ("user", long_text)],
            2: [("", ""), ("user", long_text)],
            3: [("user", "twice")] * 2,
            4: [("bot", "tied"), ("user", "tied")],
            5: [("ab", "c")],
            6: [("a", "bc")],
        }
    )


def test_empty_input_produces_no_nodes(spark):
    assert trie_report(create_small_df(spark, [], TURNS_SCHEMA)).collect() == []


def test_queue_spills_merges_and_cleans_up(tmp_path):
    rng, pushed = random.Random(2), []
    with closing(SpillingQueue(str(tmp_path), capacity=3)) as queue:
        for current_key in range(250):
            for _ in range(rng.randrange(6)):
                message = (bytes([rng.randint(current_key, 255)]), rng.randrange(10))
                queue.push(message)
                pushed.append(message)
            expected = [
                message for message in pushed if message[0] == bytes([current_key])
            ]
            assert sorted(queue.pop_due(bytes([current_key]))) == sorted(expected)
        assert len(list(tmp_path.iterdir())) > 100
    assert not list(tmp_path.iterdir())
