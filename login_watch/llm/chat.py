"""Conversations rebuilt from event logs and rendered for training.

A log holds events of four kinds. ``start`` opens a message, ``delta`` appends streamed text to
it, ``edit`` replaces its text, and ``regenerate`` discards it, after which deltas may follow.
The log is partitioned by conversation, sorted by turn and sequence, and folded into final
messages with DataFrame functions only.

A rendered message reads ``<|turn|>role<|text|>text<|end|>``. Text that the model should learn
to write follows ``<|learn|>`` instead of ``<|text|>``; this is the loss mask. Roles and texts may
hold such marks: every ``<``, backslashes, ``|`` sequence gains one backslash when rendered and
loses it when read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEARNED_ROLE = "assistant"


def escaped(text: Column) -> Column:
    """Text in which no mark can begin."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def final_messages(events: DataFrame) -> DataFrame:
    """(conv_id, messages) from ``events`` (conv_id, turn, seq, kind, role, text).

    ``messages`` is an array of (role, text) in order of turn and seq; ties are ordered by kind,
    role and text, and repeated ``start`` rows are messages of their own. An event of another
    kind that begins a turn opens its message. Null roles and texts are empty; a null conv_id
    is a conversation like any other. Other columns are ignored.
    """
    event = F.struct(
        "turn",
        "seq",
        F.coalesce("kind", F.lit("start")).alias("kind"),
        F.coalesce("role", F.lit("")).alias("role"),
        F.coalesce("text", F.lit("")).alias("text"),
    )
    logs = events.groupBy("conv_id").agg(F.array_sort(F.collect_list(event)).alias("log"))

    def opens(i: Column) -> Column:
        here, before = F.get("log", i - 1), F.get("log", i - 2)
        return (i == 1) | (here["kind"] == "start") | ~here["turn"].eqNullSafe(before["turn"])

    def span(first: Column, k: Column) -> Column:
        return F.slice("log", first, F.coalesce(F.get("firsts", k + 1), F.size("log") + 1) - first)

    def folded(message: Column) -> Column:
        reset = F.array_max(F.transform(message, lambda e, i: F.when(e["kind"] != "delta", i + 1).otherwise(1)))
        live = F.slice(message, reset, F.size(message))
        return F.struct(
            F.get(message, F.lit(0))["role"].alias("role"),
            F.array_join(F.transform(live, lambda e: e["text"]), "").alias("text"),
        )

    return (
        logs.withColumn("firsts", F.filter(F.sequence(F.lit(1), F.size("log")), opens))
        .withColumn("spans", F.transform("firsts", span))
        .select("conv_id", F.transform("spans", folded).alias("messages"))
    )


def render(conversations: DataFrame) -> DataFrame:
    """(conv_id, formatted) from ``conversations`` (conv_id, messages)."""

    def rendered(m: Column) -> Column:
        mark = F.when(m["role"] == LEARNED_ROLE, "<|learn|>").otherwise("<|text|>")
        return F.concat(F.lit("<|turn|>"), escaped(m["role"]), mark, escaped(m["text"]), F.lit("<|end|>"))

    return conversations.select("conv_id", F.array_join(F.transform("messages", rendered), "").alias("formatted"))


def parse(formatted: DataFrame) -> DataFrame:
    """``formatted`` with ``turns``: the (role, text, learned) of each message it shows."""

    def turn(part: Column) -> Column:
        fields = F.split(part, r"<\|(?:text|learn|end)\|>")
        return F.struct(
            unescaped(F.get(fields, F.lit(0))).alias("role"),
            unescaped(F.get(fields, F.lit(1))).alias("text"),
            F.contains(part, F.lit("<|learn|>")).alias("learned"),
        )

    parts = F.split("formatted", r"<\|turn\|>")
    return formatted.withColumn("turns", F.transform(F.slice(parts, F.lit(2), F.size(parts)), turn))


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Render ``conversations`` (conv_id, turn, role, text) and describe what the output holds.

    Returns per conversation its number of turns, the digest of its turns, the length and digest
    of the text under the loss mask, all read back from the rendered form, and that form's length.
    """
    events = conversations.select(
        "conv_id", "turn", F.lit(0).alias("seq"), F.lit("start").alias("kind"), "role", "text"
    )
    read = parse(render(final_messages(events)))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    learned = F.transform(F.filter("turns", lambda t: t["learned"]), lambda t: t["text"])
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.array_join(learned, "").alias("loss"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    ).select(
        "conv_id",
        "n_turns",
        "turns_sha256",
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
