"""Build a lexicon of person names from the whole corpus and find the texts that contain them.

1. Sum the votes for each name candidate across all texts.
2. Flag a word as *ordinary* (a common word) if it often appears in lowercase in the corpus.
3. Accept a candidate as a person name if its vote total is positive and its first word is not
   ordinary. On a tied vote, it needs at least one known name and no ordinary word.
4. Treat a name as *corpus-wide*, i.e. replace it in every text that capitalises it, unless it is
   ordinary or rarely refers to a person. A single "Mr. London" does not get the city replaced.

Only word counts and text digests are shuffled, and both are aggregated first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    inline,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    struct,
    when,
)

from starcast.llm.pii.names import FAMILY_ENDINGS
from starcast.llm.tables import attach, fits_broadcast, stored
from starcast.operators.keyed import lookup
from starcast.scratch import discard

# A word is ordinary if at least one text has it in lowercase for every N texts that capitalise it.
_CAPITALISED_PER_LOWER = 4
# A corpus-wide name must refer to a person in at least one of every N texts that capitalise it.
_CAPITALISED_PER_NAMED = 10
_NAME_KINDS = ["given_name", "surname"]
_CANDIDATE_COLUMNS = [*_NAME_KINDS, "is_inverted"]
_UNPIVOT_NAMES_EXPR = (
    "stack(2, 'given_name', given_name, 'surname', surname) AS (kind, value)"
)
_CAPITALISED_WORD = r"(?<![\p{L}\p{M}])(?:\p{Lu}['’])?\p{Lu}[\p{L}\p{M}]+"
_ANY_WORD = r"(?:\p{Lu}['’](?=\p{Lu}))?[\p{L}\p{M}]+"


def find_names_by_text(texts: DataFrame, findings: DataFrame) -> DataFrame:
    """Return ``(text_sha256, kind, value)`` for each name that appears capitalised in a text.

    ``texts`` has ``(text_sha256, text)`` for all rows. ``findings`` has one row ``(text_sha256,
    n_rows, mentions, guesses)`` for each distinct text with at least one detection.
    """
    text_cols = findings["text_sha256"], findings["n_rows"]
    confirmed = findings.select(*text_cols, inline("mentions")).filter(
        col("kind").isin(_NAME_KINDS)
    )
    confirmed = confirmed.select("text_sha256", "n_rows", "kind", "value")
    candidates = findings.select(*text_cols, inline("guesses"))
    vote_totals = (
        candidates.groupBy(_CANDIDATE_COLUMNS)
        .agg(expr("sum(vote * n_rows) AS votes"))
        .filter("votes >= 0")
    )
    if confirmed.isEmpty() and vote_totals.filter("votes > 0").isEmpty():
        return confirmed.drop("n_rows")

    name_parts = confirmed.select("kind", "value").union(
        vote_totals.selectExpr(_UNPIVOT_NAMES_EXPR)
    )
    usage = _compute_word_usage(
        texts, name_parts.select(_normalize_word(col("value")).alias("word")).distinct()
    )
    accepted = lookup(
        candidates,
        _select_person_names(vote_totals, confirmed, usage),
        _CANDIDATE_COLUMNS,
        "inner",
    )
    name_mentions = confirmed.union(
        accepted.selectExpr("text_sha256", "n_rows", _UNPIVOT_NAMES_EXPR)
    )
    name_mentions = stored(name_mentions.distinct(), "named")

    capitalised_words = texts.select(
        "text_sha256", _explode_distinct_words(_CAPITALISED_WORD)
    )
    corpus_matches = attach(
        capitalised_words,
        _select_corpus_wide_names(name_mentions, usage),
        word=_normalize_word(lower("written")),
    )
    corpus_matches = corpus_matches.filter("value IS NOT NULL").drop("written")
    names_by_text = stored(
        name_mentions.drop("n_rows").unionByName(corpus_matches).distinct(), "names"
    )
    discard(usage, name_mentions)
    return names_by_text


def _explode_distinct_words(pattern: str) -> Column:
    words = regexp_extract_all("text", lit(pattern), 0)
    return explode(array_distinct(words)).alias("written")


def _normalize_word(word: Column) -> Column:
    """Map a lowercase word's feminine surname suffix to the masculine one, so both forms match."""
    masculine_forms = (
        when(word.endswith(feminine), regexp_replace(word, f"{feminine}$", masculine))
        for feminine, masculine in FAMILY_ENDINGS.items()
    )
    return coalesce(*masculine_forms, word)


def _compute_word_usage(texts: DataFrame, words: DataFrame) -> DataFrame:
    """Return ``(word, n_capitalised, is_ordinary)`` for the given words, counted over all texts."""
    words = stored(words, "candidate_names")
    occurrences = texts.select(_explode_distinct_words(_ANY_WORD)).withColumn(
        "lower", lower("written")
    )
    occurrences = occurrences.select(
        _normalize_word(col("lower")).alias("word"), expr("written = lower is_lower")
    )
    count_exprs = expr("count_if(NOT is_lower) n_capitalised"), expr(
        "count_if(is_lower) n_lower"
    )
    if fits_broadcast(words):
        word_counts = (
            occurrences.join(broadcast(words), "word", "semi")
            .groupBy("word")
            .agg(*count_exprs)
        )
    else:
        word_counts = (
            occurrences.groupBy("word")
            .agg(*count_exprs)
            .join(words.hint("merge"), "word", "semi")
        )
    is_ordinary = f"n_lower * {_CAPITALISED_PER_LOWER} >= n_capitalised AS is_ordinary"
    return stored(word_counts.selectExpr("word", "n_capitalised", is_ordinary), "usage")


def _select_person_names(
    candidates: DataFrame, confirmed: DataFrame, usage: DataFrame
) -> DataFrame:
    """Return the candidates that are accepted as person names."""
    ordinary_words = usage.filter("is_ordinary")
    for kind in _NAME_KINDS:
        flags = ordinary_words.selectExpr("word", f"true AS plain_{kind}")
        candidates = lookup(
            candidates.withColumn("word", _normalize_word(col(kind))), flags, "word"
        ).drop("word")
    candidates = stored(candidates.fillna(False), "guesses")
    accepted_by_votes = expr(
        "votes > 0 AND NOT if(is_inverted, plain_surname, plain_given_name)"
    )

    known_names = confirmed.select("kind", "value").union(
        candidates.filter(accepted_by_votes).selectExpr(_UNPIVOT_NAMES_EXPR)
    )
    for kind in _NAME_KINDS:
        flags = known_names.filter(col("kind") == kind).selectExpr(
            f"value {kind}", f"true known_{kind}"
        )
        candidates = lookup(candidates, flags.distinct(), kind)
    accepted_by_name = "(known_given_name OR known_surname) AND NOT (plain_given_name OR plain_surname)"
    return candidates.filter(accepted_by_votes | expr(accepted_by_name)).select(
        _CANDIDATE_COLUMNS
    )


def _select_corpus_wide_names(name_mentions: DataFrame, usage: DataFrame) -> DataFrame:
    """Return ``(word, kind, value)`` for each corpus-wide name, using its most frequent role."""
    role_counts = name_mentions.groupBy("kind", "value").agg(
        F.sum("n_rows").alias("n_named")
    )
    word_stats = role_counts.groupBy(_normalize_word(col("value")).alias("word")).agg(
        F.max(struct("n_named", "kind", "value")).alias("role"),
        F.sum("n_named").alias("n_named"),
    )
    is_corpus_wide = (
        f"NOT is_ordinary AND n_named * {_CAPITALISED_PER_NAMED} >= n_capitalised"
    )
    corpus_wide_names = word_stats.join(usage, "word").filter(is_corpus_wide)
    return stored(
        corpus_wide_names.select("word", "role.kind", "role.value"), "travelling"
    )
