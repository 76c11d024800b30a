"""Render a multi-party conversation once per participant, with that participant as the assistant.

The participant's own turns become ``assistant`` messages and contribute to the loss. Other
participants become named ``user`` messages, and system turns are unchanged::

    <|im_start|>user name=ann
    Shall we start?<|im_end|>
    <|im_start|>assistant
    Yes.<|im_end|>

Rendering uses only column expressions. Conversations are aggregated in *parts* of bounded size to
avoid skew, so a very large conversation is spread across tasks like the rest of the table. Nearly
all conversations fit in a single part.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count,
    expr,
    inline,
    isnull,
    length,
    lit,
    octet_length,
    regexp_replace,
    replace,
    row_number,
    shiftrightunsigned,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from starcast.llm.tables import attach, stored
from starcast.operators.ranking import with_group_position
from starcast.scratch import discard

START, END = "<|im_start|>", "<|im_end|>"
SYSTEM, UNKNOWN = "system", "unknown"
TURNS_PER_PART = 1024
# Text budget per turn, in bytes. A part's size limit is this times ``turns_per_part``.
CHARS_PER_TURN = 4096

_MESSAGE_KEY = ("conv_id", "turn", "tie")


def build_speaker_examples(
    turns: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Build a training example per participant and part from ``turns (conv_id, turn, role, text)``.

    The result has ``conv_id``, ``speaker``, ``first_turn``, ``piece``, the rendered ``text``, its
    ``messages (turn, role, name, is_context, start, end)``, the ``loss_spans (start, end)`` and
    ``n_loss_chars``. Offsets are zero-based, end-exclusive code point positions; a span covers a
    message's content and its end marker. To read a speaker's parts in sequence, order them by
    ``first_turn`` (nulls last) and ``piece``. Regardless of turn numbering, a conversation is only
    split if it exceeds ``turns_per_part`` messages or the size limit for a part.

    Each part after the first starts with *context* messages, which are excluded from the loss: the
    conversation's first system turn, if it came earlier, and the message immediately before the
    part. If the participant has no turns in a part, ``n_loss_chars`` is 0 and the row provides no
    training signal.

    Every ``role`` except ``system`` is a participant, and a null role becomes ``unknown``. A
    conversation with only system turns produces no rows. Null texts are treated as empty, null
    turns sort last, and null is a valid conversation id. Rows identical in all four columns are
    deduplicated; other rows sharing a turn number are all kept, ordered deterministically by
    content. Special tokens inside a text are escaped with a space to prevent message injection.
    Other columns are ignored.
    """
    messages = turns.select(
        "conv_id",
        col("turn").cast("bigint").alias("turn"),
        coalesce("role", lit(UNKNOWN)).alias("speaker"),
        coalesce("text", lit("")).alias("content"),
    )
    participants = messages.select("conv_id", "speaker").filter(
        col("speaker") != SYSTEM
    )
    speaker_parts = attach(
        _split_conversations(messages, turns_per_part),
        stored(participants.distinct(), "participants"),
        conv_id=col("conv_id"),
    ).filter("speaker IS NOT NULL")

    rendered = transform("seen", lambda msg: concat(msg.header, msg.body, lit("\n")))
    targets = F.filter(
        "messages", lambda msg: (msg.role == "assistant") & ~msg.is_context
    )
    loss_spans = transform(
        targets, lambda m: m.dropFields("turn", "role", "name", "is_context")
    )
    n_loss_chars = aggregate(
        "loss_spans", lit(0), lambda n, span: n + span.end - span.start
    )
    return (
        speaker_parts.withColumn("seen", transform("said", _to_speaker_perspective))
        .select(
            "conv_id",
            "speaker",
            "first_turn",
            "piece",
            array_join(rendered, "").alias("text"),
            _with_body_spans(col("seen")).alias("messages"),
        )
        .withColumn("loss_spans", loss_spans)
        .withColumn("n_loss_chars", n_loss_chars)
    )


def _split_conversations(messages: DataFrame, turns_per_part: int) -> DataFrame:
    """Return ``(conv_id, first_turn, piece, said)`` per part, with sorted messages in ``said``.

    Split points are computed from message sizes alone, which avoids shuffling the texts.
    """
    limit = turns_per_part * CHARS_PER_TURN
    messages = messages.withColumn(
        "tie", shiftrightunsigned(xxhash64("speaker", "content"), 1)
    )
    sizes = messages.groupBy(*_MESSAGE_KEY).agg(
        F.max(octet_length("content")).alias("n_bytes"),
        bool_or(col("speaker") == SYSTEM).alias("is_system"),
    )
    sizes = stored(sizes, "message-sizes")
    over_limit = (count("*") > turns_per_part) | (F.sum("n_bytes") > limit)
    oversized = (
        sizes.groupBy("conv_id")
        .agg(over_limit.alias("is_overfull"))
        .filter("is_overfull")
    )
    oversized = stored(oversized, "overfull")
    to_split = attach(sizes, oversized, conv_id=col("conv_id")).filter("is_overfull")
    assignments = stored(_packed(to_split, turns_per_part, limit), "packed")
    discard(sizes, oversized)
    sortable_message = struct(
        isnull("turn"), "turn", "tie", "speaker", "content", "is_context"
    )
    first_turn = expr("min(turn) FILTER (WHERE NOT is_context) AS first_turn")
    return (
        attach(messages, assignments, **{name: col(name) for name in _MESSAGE_KEY})
        .fillna(False, "is_context")
        .groupBy("conv_id", "part", coalesce("piece", lit(0)).alias("piece"))
        .agg(first_turn, sort_array(collect_set(sortable_message)).alias("said"))
        .select("conv_id", "first_turn", "piece", "said")
    )


def _packed(sizes: DataFrame, turns_per_part: int, limit: int) -> DataFrame:
    """Assign messages to parts, returning ``(conv_id, turn, tie, part, piece, is_context)``.

    A conversation is split every ``turns_per_part`` messages, and again before any message that
    would push its part over ``limit`` bytes. ``part`` is the position of the part's first message,
    and ``piece`` numbers the parts that start with the same turn number.
    """

    def add_message(acc: Column, message: Column) -> Column:
        fits = acc.load + message.n_bytes <= limit
        extended_starts = array_append(acc.starts, message.position)
        return struct(
            (when(fits, acc.load).otherwise(0) + message.n_bytes).alias("load"),
            when(fits, acc.starts).otherwise(extended_starts).alias("starts"),
        )

    # Wrap the id in a struct to make the join key null-safe.
    sizes = sizes.withColumn("conversation", struct("conv_id"))
    numbered = with_group_position(
        sizes, "conversation", [asc_nulls_last("turn"), "tie"]
    )
    initial = expr(
        f"struct(bigint({limit + 1}) AS load, CAST(array() AS array<long>) AS starts)"
    )
    message = struct("position", "n_bytes", "turn", "tie")
    assigned = (
        numbered.groupBy("conversation", expr(f"position div {turns_per_part}"))
        .agg(sort_array(collect_list(message)).alias("stretch"))
        .withColumn("starts", aggregate("stretch", initial, add_message).starts)
        .select("conversation", "starts", inline("stretch"))
        .withColumn(
            "part", expr("array_max(filter(starts, start -> start <= position))")
        )
    )
    piece = (
        row_number().over(Window.partitionBy("conversation", "turn").orderBy("part"))
        - 1
    )
    parts = assigned.filter("position = part").select(
        "conversation", "part", piece.alias("piece")
    )
    parts = stored(parts, "pieces")
    content = assigned.join(parts, ["conversation", "part"]).withColumn(
        "is_context", lit(False)
    )
    context = _select_context_messages(numbered, parts).withColumn(
        "is_context", lit(True)
    )
    columns = "conversation.conv_id", "turn", "tie", "part", "piece", "is_context"
    return content.select(*columns).union(context.select(*columns))


def _select_context_messages(numbered: DataFrame, parts: DataFrame) -> DataFrame:
    """Join ``parts`` to the ``turn`` and ``tie`` of each earlier message repeated as context."""
    system_prompts = (
        numbered.filter("is_system")
        .groupBy("conversation")
        .agg(F.min(struct("position", "turn", "tie")).alias("prompt"))
        .select("conversation", "prompt.*")
    )
    preceding = numbered.selectExpr(
        "conversation", "position + 1 AS part", "turn", "tie"
    )
    prompts = (
        parts.join(system_prompts, "conversation")
        .filter("position + 1 < part")
        .drop("position")
    )
    return prompts.unionByName(parts.join(preceding, ["conversation", "part"]))


def _to_speaker_perspective(message: Column) -> Column:
    """Format a message with the row's ``speaker`` as the assistant."""
    role = (
        when(message.speaker == col("speaker"), "assistant")
        .when(message.speaker == SYSTEM, SYSTEM)
        .otherwise("user")
    )
    name = when(role == "user", message.speaker)
    label = concat(
        lit("name="), regexp_replace(_escape_special_tokens(name), r"(?U)\s", "_")
    )
    return struct(
        message.turn.alias("turn"),
        role.alias("role"),
        name.alias("name"),
        message.is_context.alias("is_context"),
        concat(lit(START), concat_ws(" ", role, label), lit("\n")).alias("header"),
        concat(_escape_special_tokens(message.content), lit(END)).alias("body"),
    )


def _escape_special_tokens(text: Column) -> Column:
    for token in (START, END):
        text = replace(text, lit(token), lit(f"{token[0]} {token[1:]}"))
    return text


def _with_body_spans(messages: Column) -> Column:
    """Replace each message's header and body with the body's offsets in the rendered text."""

    def append_span(acc: Column, message: Column) -> Column:
        header_start = coalesce(try_element_at(acc, lit(-1)).end + 1, lit(0))
        start = header_start + length(message.header)
        span = message.withField("start", start).withField(
            "end", start + length(message.body)
        )
        return concat(acc, array(span.dropFields("header", "body")))

    fields = "turn: bigint, role: string, name: string, is_context: boolean, start: int, end: int"
    return aggregate(messages, array().cast(f"array<struct<{fields}>>"), append_span)
