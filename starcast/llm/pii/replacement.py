"""Pseudonymise a corpus by replacing PII with collision-free surrogates.

Each entity maps to one surrogate in all documents, regardless of formatting, which preserves
references between texts. Distinct entities get distinct surrogates, and no surrogate equals a real
entity in the corpus. An aggregation over all distinct entities enforces both constraints, and
entities whose surrogates collide are retried.

Each text is scanned once. Findings and edits are keyed by text digest, so duplicates share them,
and texts are shuffled only if the edits are too large to broadcast. Entities are deduplicated
before the shuffle, and adaptive query execution handles join skew from frequently mentioned ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    count,
    explode,
    first,
    inline,
    lit,
    min_by,
    sequence,
    sort_array,
    struct,
)

from starcast.llm.batches import make_arrow_udf, struct_array
from starcast.llm.pii.detection import MENTIONS_TYPE, find_mentions
from starcast.llm.pii.guesses import NAME_CANDIDATES_TYPE, find_name_candidates
from starcast.llm.pii.lexicon import find_names_by_text
from starcast.llm.pii.names import CAPITALISED_WORD, family_name
from starcast.llm.pii.surrogates import generate_surrogate, format_like_mention
from starcast.llm.tables import (
    attach,
    unique_column_name,
    stored,
    text_digest,
    with_struct_fields,
)
from starcast.operators.keyed import lookup, union_all
from starcast.scratch import discard

# Maximum assignment rounds. Each tries four times as many candidates per entity as the previous.
_MAX_ATTEMPTS = 5
_ENTITY_KEY = ["kind", "value"]
_SPANS_TYPE = "array<struct<start: int, end: int, kind: string>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"start": pa.int32(), "end": pa.int32(), "kind": pa.string()})
)


class Edit(NamedTuple):
    """A replacement for one span or, if it has no span, for every capitalised use of a name."""

    start: int | None
    end: int | None
    kind: str
    value: str
    surrogate: str


def replace_personal_data(
    documents: DataFrame, key: bytes, spans_col: str = "replaced"
) -> DataFrame:
    """Replace PII in ``text`` with surrogates and add their ``(start, end, kind)`` spans.

    Spans are zero-based, end-exclusive code point offsets into the new text. They are written to
    ``spans_col``, overwriting any existing column of that name. Other columns and texts without
    PII, including null and empty ones, are unchanged, and duplicate rows are preserved. The result
    is deterministic for a given key and corpus. An entity keeps the same surrogate across corpora
    unless it causes a collision. Very long texts are scanned in full, and empty input produces
    empty output.
    """
    texts = documents.select(text_digest().alias("text_sha256"), "text")
    findings = stored(_detect_pii(texts), "findings")
    mentions = findings.select("text_sha256", inline("mentions")).unionByName(
        find_names_by_text(texts, findings), allowMissingColumns=True
    )
    surrogates = assign_surrogates(
        mentions.groupBy(*_ENTITY_KEY).agg(F.min("gender").alias("gender")), key
    )
    edits_col = unique_column_name(documents, "edits")
    edits_by_text = lookup(mentions, surrogates, _ENTITY_KEY, "inner").groupBy(
        "text_sha256"
    )
    edits_by_text = edits_by_text.agg(
        sort_array(collect_list(struct(*Edit._fields))).alias(edits_col)
    )
    documents_with_edits = attach(
        documents, stored(edits_by_text, "edits"), text_sha256=text_digest()
    )
    discard(findings)

    return_type = f"struct<text: string, spans: {_SPANS_TYPE}>"
    result = make_arrow_udf(documents.sparkSession, _apply_edits, return_type)(
        "text", edits_col
    )
    fields = struct(
        coalesce(result.text, "text").alias("text"), result.spans.alias(spans_col)
    )
    return with_struct_fields(documents_with_edits, fields, ["text", spans_col]).drop(
        edits_col
    )


def _detect_pii(texts: DataFrame) -> DataFrame:
    """Return ``(text_sha256, n_rows, mentions, guesses)`` per distinct text with any detection."""

    def detect_batch(batch: pa.Array) -> pa.StructArray:
        return struct_array(
            mentions=find_mentions(batch), guesses=find_name_candidates(batch)
        )

    return_type = f"struct<mentions: {MENTIONS_TYPE}, guesses: {NAME_CANDIDATES_TYPE}>"
    # Marked nondeterministic only to stop Spark from evaluating the UDF again for the filter.
    detect_udf = make_arrow_udf(
        texts.sparkSession, detect_batch, return_type
    ).asNondeterministic()
    return (
        texts.select("text_sha256", detect_udf("text").alias("found"))
        .filter("size(found.mentions) + size(found.guesses) > 0")
        .groupBy("text_sha256")
        .agg(count("*").alias("n_rows"), first("found").alias("found"))
        .select("text_sha256", "n_rows", "found.*")
    )


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """Map distinct ``(kind, value, gender)`` rows to collision-free ``(kind, value, surrogate)``.

    Collisions are resolved by earliest attempt and then by smallest value, so the result does not
    depend on partitioning. Raises ``ValueError`` if a format has too few values for its entities.
    """

    def generate_batch(*columns: pa.Array) -> pa.Array:
        rows = zip(*(column.to_pylist() for column in columns))
        return pa.array([generate_surrogate(key, *row) for row in rows], pa.string())

    surrogate_expr = make_arrow_udf(entities.sparkSession, generate_batch, "string")(
        *_ENTITY_KEY, "gender", "attempt"
    )
    pending = entities = stored(entities, "entities")
    reserved = entities.selectExpr("value AS surrogate")
    assignments = []
    for round_index in range(_MAX_ATTEMPTS):
        attempts = sequence(
            lit(4**round_index // 3), lit(4 ** (round_index + 1) // 3 - 1)
        )
        candidates = pending.withColumn("attempt", explode(attempts)).withColumn(
            "surrogate", surrogate_expr
        )
        # Reserved values have a null attempt, which sorts first, so no candidate can claim them.
        assigned = (
            candidates.unionByName(reserved, allowMissingColumns=True)
            .groupBy("surrogate")
            .agg(F.min(struct("attempt", *_ENTITY_KEY)).alias("bid"))
            .select("surrogate", "bid.*")
            .filter("attempt IS NOT NULL")
            .groupBy(*_ENTITY_KEY)
            .agg(min_by("surrogate", "attempt").alias("surrogate"))
        )
        assignments.append(stored(assigned, "surrogates"))
        reserved = reserved.union(assignments[-1].select("surrogate"))
        pending = stored(pending.join(assignments[-1], _ENTITY_KEY, "anti"), "waiting")
        if pending.isEmpty():
            discard(entities, pending)
            return union_all(assignments)
    raise ValueError(
        f"no free surrogate is left for entities of kind {pending.first().kind}"
    )


def _apply_edits(texts: pa.Array, edits: pa.Array) -> pa.StructArray:
    """Return the edited texts and their surrogate spans. The text is null if it has no edits."""
    edited_texts = [None] * len(texts)
    spans = [[] for _ in range(len(texts))]
    for i, row_edits in enumerate(edits.to_pylist()):
        if not row_edits:
            continue
        text = texts[i].as_py()
        segments = []
        cursor = 0
        offset = 0
        for start, end, kind, _, surrogate in _resolve_edit_spans(
            text, [Edit(**fields) for fields in row_edits]
        ):
            replacement = format_like_mention(text[start:end], kind, surrogate)
            segments += [text[cursor:start], replacement]
            spans[i].append((start + offset, start + offset + len(replacement), kind))
            cursor = end
            offset = offset + len(replacement) - (end - start)
        edited_texts[i] = "".join([*segments, text[cursor:]])
    return struct_array(
        text=pa.array(edited_texts, pa.string()),
        spans=pa.array(spans, _SPANS_ARROW_TYPE),
    )


def _resolve_edit_spans(text: str, edits: list[Edit]) -> Iterator[Edit]:
    """Yield edits in text order, expanding name edits to each occurrence outside existing spans."""
    edits_by_name = {
        family_name(edit.value): edit for edit in edits if edit.start is None
    }
    cursor = 0
    for next_edit in [*(edit for edit in edits if edit.start is not None), None]:
        gap_end = next_edit.start if next_edit else len(text)
        for match in (
            CAPITALISED_WORD.finditer(text, cursor, gap_end, overlapped=True)
            if edits_by_name
            else ()
        ):
            if match.start() >= cursor and (
                name_edit := edits_by_name.get(family_name(match[0].lower()))
            ):
                cursor = match.end()
                yield name_edit._replace(start=match.start(), end=cursor)
        if next_edit:
            cursor = next_edit.end
            yield next_edit
