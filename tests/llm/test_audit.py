"""Test the pointer sort against ``sorted``, and the audit against dense vectors and reference SQL."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from starcast.llm import queries, queries_sql
from starcast.llm.audit import divergence
from starcast.llm.audit.divergence import profile_sources
from starcast.llm.audit.pointer_sort import TermPointers, sort_pointers
from starcast.llm.batches import rebatch_by_size
from starcast.operators.keyed import create_small_df
from tests.comparison import assert_same_table
from tests.llm.corpus import documents, run_sql, with_conflicting_columns

FRAGMENTS = [
    "a",
    "B",
    "z",
    "É",
    "é",
    "語",
    "abcdefgh",
    "x" * 64,
    " ",
    "\0",
    "@",
    "[",
    "`",
    "{",
    "7",
]
TEXTS = st.none() | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join)


def extract_terms(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force(rows: list[tuple], min_documents: int, k: int) -> tuple[dict, dict]:
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_freqs = defaultdict(Counter)
    for _, text, lang, source in rows:
        term_counts[lang or ""][source or ""].update(extract_terms(text))
        doc_freqs[lang or ""].update(set(extract_terms(text)))

    distances, distinctive_terms = {}, {}
    for lang, by_source in term_counts.items():
        vocab = [term for term, n in doc_freqs[lang].items() if n >= min_documents]

        def compute_shares(counts, vocab=vocab):
            total = sum(counts[term] + 5 for term in vocab)
            return {term: 1 + 10**9 * (counts[term] + 5) // total for term in vocab}

        q = compute_shares(sum(by_source.values(), Counter()))
        p = {source: compute_shares(counts) for source, counts in by_source.items()}
        for source_a, source_b in permutations(p, 2):
            distances[lang, source_a, source_b] = sum(
                abs(p[source_a][t] - p[source_b][t]) for t in vocab
            )
        for source, shares in p.items():
            source_counts = by_source[source]
            overrepresented = sorted(
                (q[t] - shares[t], t)
                for t in vocab
                if source_counts[t] and shares[t] > q[t]
            )
            for rank, (neg_excess, term) in enumerate(overrepresented[:k], start=1):
                distinctive_terms[lang, source, term.decode()] = (-neg_excess, rank)
    return distances, distinctive_terms


def run_audit(spark, rows, min_documents, k, slice_bytes=1 << 20, **tiles):
    df = with_conflicting_columns(documents(spark, rows))
    profiles = profile_sources(df, min_documents, slice_bytes=slice_bytes)
    distances = {row[:3]: row.distance for row in profiles.distances(**tiles).collect()}
    return distances, {
        row[:3]: row[3:] for row in profiles.distinctive_terms(k).collect()
    }


@settings(max_examples=300, deadline=None)
@given(st.lists(TEXTS, max_size=8))
def test_pointer_sort_is_stable_and_flags_run_starts(texts):
    expected = sorted(
        (term, doc_index)
        for doc_index, text in enumerate(texts)
        for term in extract_terms(text)
    )
    terms = TermPointers(pa.array(["cut off", *texts], pa.string())[1:])
    order, is_run_start = sort_pointers(terms)
    actual = [term.encode() for term in terms.strings(order).to_pylist()]
    assert list(zip(actual, terms.owners[order])) == expected
    assert is_run_start.tolist() == [
        i == 0 or actual[i - 1] != term for i, term in enumerate(actual)
    ]


@given(st.lists(st.lists(TEXTS, max_size=5), max_size=5), st.integers(1, 300))
def test_rebatch_preserves_rows_and_bounds_table_size(batches, size):
    input_batches = [
        pa.record_batch({"text": pa.array(texts, pa.string())}) for texts in batches
    ]
    tables = [
        table["text"].to_pylist()
        for table in rebatch_by_size(input_batches, "text", size)
    ]
    assert sum(tables, []) == sum(batches, [])
    assert all(
        texts and len("".join(filter(None, texts[:-1])).encode()) < size
        for texts in tables
    )


@pytest.mark.parametrize(
    "sizes", [{}, {"slice_bytes": 300, "tile_sources": 2, "tile_terms": 3}]
)
def test_audit_matches_brute_force_across_slice_and_tile_sizes(spark, sizes):
    rng = random.Random(0)
    words = [a + b for a in "aBcé語" for b in ["", "x", "Y", "longer-than8"]]
    rows = [
        (i, " ".join(rng.choices(words[: 5 + i % 16], k=12)), rng.choice("de"), source)
        for i, source in enumerate(["hot"] * 40 + rng.choices("abcdefg", k=60))
    ]
    assert run_audit(spark, rows, 9, 4, **sizes) == brute_force(rows, 9, 4)


def test_audit_handles_edge_case_rows(spark):
    rows = [
        *[
            (1, None, None, None),
            (2, "", "", "wordless"),
            (None, "same Same rare", None, ""),
        ],
        *[(3, "same twin", "", "copies"), (3, "same twin", "", "copies")],
        *[
            (4, "same " * 500_000 + "q" * 300_000, "", "long"),
            (5, "Q" * 300_000, "", "long"),
        ],
        *[(6, "alone", "keeps none", "one"), (7, "apart", "keeps none", "other")],
    ]
    actual = run_audit(spark, rows, 2, 50)
    assert actual == brute_force(rows, 2, 50)
    assert actual[0]["keeps none", "one", "other"] == 0
    assert run_audit(spark, [], 2, 50) == ({}, {})


def test_shares_stay_exact_for_huge_counts(spark, monkeypatch):
    counts = {"the": 3 * 10**13 + 1, "of": 10**13}
    schema = "lang string, source string, term string, lang_count bigint, count bigint"
    counts_df = create_small_df(
        spark, [("en", "web", term, n, n) for term, n in counts.items()], schema
    )
    monkeypatch.setattr(divergence, "count_terms", lambda *_: counts_df)
    shares = profile_sources(documents(spark, [(1, "", "en", "web")])).shares
    assert dict(shares.select("term", "share").collect()) == {
        term: 1 + 10**9 * (n + 5) // (sum(counts.values()) + 10)
        for term, n in counts.items()
    }


def test_query_matches_reference_sql(spark, medium_dir):
    expected = run_sql(queries_sql.SOURCE_DIVERGENCE, medium_dir)
    assert_same_table(queries.source_divergence(spark, medium_dir), expected)
