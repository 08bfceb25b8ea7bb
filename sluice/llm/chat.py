"""Chat transcripts as training text: typed parts become text and placeholders, turns are marked.

A formatted conversation is a list of segments; joined, they are the text a
model reads, and each says whether its tokens count towards the loss:

    <s>user\\nHow are you?</s><s>assistant\\nFine.</s>

Control strings inside texts are escaped with a backslash, which
:func:`read_turns` takes away again.  Built-in column expressions only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, END = "<s>", "</s>"
ATTACHMENTS = ("image", "audio", "document")
LEARNED_ROLE = "assistant"

PART = "struct<type:string,text:string,ref:string,tokens:bigint>"
_NAMES = "|".join(("/?s", *ATTACHMENTS))


def escape(text: Column) -> Column:
    """Break up every control string by a backslash after its first character."""
    return F.regexp_replace(text, rf"<(\\*+(?:{_NAMES})>)", r"<\\$1")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, rf"<\\(\\*+(?:{_NAMES})>)", "<$1")


def text_part(text: Column) -> Column:
    """A message of one text part."""
    part = F.struct(
        F.lit("text").alias("type"),
        text.alias("text"),
        F.lit(None).cast("string").alias("ref"),
        F.lit(None).cast("bigint").alias("tokens"),
    )
    return F.array(part)


def _flat(parts: Column) -> Column:
    """The text of a message: its parts in order, attachments as placeholders.

    Neighbouring texts are joined before they are escaped, so that two of them
    cannot make up a control string between them.
    """
    state = "struct<done:string,open:string>"
    nothing = F.struct(F.lit("").alias("done"), F.lit("").alias("open")).cast(state)

    def visit(seen: Column, part: Column) -> Column:
        text = F.concat(seen["open"], F.coalesce(part["text"], F.lit("")))
        attached = F.concat(seen["done"], escape(seen["open"]), F.lit("<"), part["type"], F.lit(">"))
        return F.when(part["type"].isin(*ATTACHMENTS), F.struct(attached.alias("done"), F.lit("").alias("open"))).otherwise(
            F.struct(seen["done"].alias("done"), text.alias("open"))
        )

    return F.aggregate(parts, nothing, visit, lambda seen: F.concat(seen["done"], escape(seen["open"])))


def format_conversations(
    messages: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", parts: str = "parts"
) -> DataFrame:
    """One row per conversation: its segments, attachments and their expanded token count.

    ``parts`` is an array of ``PART``; ``tokens`` says how many tokens an
    attachment expands to.  Messages are ordered by turn, and equal turns by
    role and content, so repeated rows all stay and the result does not depend
    on row order.  Null roles and texts are empty; a part of unknown type counts as text.
    Conversations with a null id form one conversation.

    Returns ``conversation``, ``segments`` array<struct<text,loss>>,
    ``attachments`` array<struct<type,ref,tokens>> in the order of their
    placeholders, and ``attachment_tokens``.
    """
    items = F.coalesce(F.col(parts), F.array().cast(f"array<{PART}>"))
    attached = F.filter(items, lambda p: p["type"].isin(*ATTACHMENTS))
    rows = messages.select(
        F.col(conversation),
        F.struct(
            F.col(turn).alias("turn"),
            F.coalesce(F.col(role), F.lit("")).alias("role"),
            _flat(items).alias("text"),
            F.transform(
                attached,
                lambda p: F.struct(
                    p["type"].alias("type"), p["ref"].alias("ref"), F.coalesce(p["tokens"], F.lit(0)).alias("tokens")
                ),
            ).alias("attachments"),
        ).alias("message"),
    )
    turns = rows.groupBy(conversation).agg(F.sort_array(F.collect_list("message")).alias("turns"))

    def segment(text: Column, loss: Column | bool) -> Column:
        return F.struct(text.alias("text"), (loss if isinstance(loss, Column) else F.lit(loss)).alias("loss"))

    segments = F.transform(
        "turns",
        lambda m: F.array(
            segment(F.concat(F.lit(TURN), F.url_encode(m["role"]), F.lit("\n")), False),
            segment(m["text"], m["role"] == LEARNED_ROLE),
            segment(F.lit(END), False),
        ),
    )
    attachments = F.flatten(F.transform("turns", lambda m: m["attachments"]))
    return turns.select(
        conversation, F.flatten(segments).alias("segments"), attachments.alias("attachments")
    ).withColumn(
        "attachment_tokens",
        F.aggregate(F.col("attachments.tokens"), F.lit(0).cast("bigint"), lambda total, n: total + n),
    )


def joined(segments: Column) -> Column:
    """The text a model reads."""
    return F.array_join(segments["text"], "")


def learned_text(segments: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: unescape(s["text"])), "")


def read_turns(text: Column) -> Column:
    """Turns of a formatted text as array<struct<role,text>>, as they were before formatting.

    Placeholders of attachments stay in the text.
    """
    turns = F.slice(F.split(text, END, -1), 1, F.size(F.split(text, END, -1)) - 1)
    head = F.lit(len(TURN) + 1)
    return F.transform(
        turns,
        lambda t: F.struct(
            F.url_decode(F.substr(F.substring_index(t, "\n", 1), head)).alias("role"),
            unescape(F.substr(t, F.instr(t, F.lit("\n")) + 1)).alias("text"),
        ),
    )
