"""Training text from chat logs that record how each message came to be.

A chat service logs events: streamed pieces of a message, edits that replace it, regenerations that throw
the answer away and start again. Events are gathered by conversation, put in sequence and folded into the
final messages, which are then rendered with a template that marks turns. Control strings inside texts are
escaped, so no message can forge a turn, and rendering can be undone exactly.

Only built-in column functions are used, and one shuffle, by conversation. A conversation becomes one
training text, so it has to fit in a task's memory; nothing else is gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<turn>", "<text>", "<end>"


def escape(text: Column) -> Column:
    """``text`` without ``<``, which starts every control string."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\b")), F.lit("<"), F.lit("\\l"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\l"), F.lit("<")), F.lit("\\b"), F.lit("\\"))


def fold_messages(events: DataFrame) -> DataFrame:
    """Final messages of an event log: (conv_id, seq, role, text), one row per message.

    ``events`` has conv_id, message (an id within the conversation), seq, kind, role and text. Kinds:
    ``delta`` appends its text, ``edit`` replaces the message so far by its text, ``regenerate`` empties it.
    A null text counts as empty, a null role too; the message takes the role and place of its first event.
    Of events with one seq, the smaller kind and text go first.
    """
    gathered = (
        events.repartition("conv_id")
        .groupBy("conv_id", "message")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("seq", "kind", F.coalesce("text", F.lit("")).alias("text"), "role"))
            ).alias("log")
        )
    )
    resets = F.transform("log", lambda e, i: F.when(e["kind"].isin("edit", "regenerate"), i).otherwise(0))
    kept = F.slice("log", F.array_max(resets) + 1, F.size("log"))
    text = F.transform(kept, lambda e: F.when(e["kind"] == "regenerate", "").otherwise(e["text"]))
    return gathered.select(
        "conv_id",
        F.col("log")[0]["seq"].alias("seq"),
        F.coalesce(F.col("log")[0]["role"], F.lit("")).alias("role"),
        F.array_join(text, "").alias("text"),
    )


def format_conversations(messages: DataFrame) -> DataFrame:
    """One training text per conversation: (conv_id, formatted, segments).

    ``segments`` cuts ``formatted`` into pieces, each with ``loss``: true for what the assistant said, the
    only text a model should learn to produce. Messages with one seq are ordered by role and text.
    """
    turns = F.sort_array(F.collect_list(F.struct("seq", "role", "text")))
    piece = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    segments = F.flatten(
        F.transform(
            turns,
            lambda t: F.array(
                piece(F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT)), F.lit(False)),
                piece(escape(t["text"]), t["role"] == "assistant"),
                piece(F.lit(END), F.lit(False)),
            ),
        )
    )
    done = messages.groupBy("conv_id").agg(segments.alias("segments"))
    return done.select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""
    return F.transform(
        F.filter(F.split(formatted, TURN), lambda t: t != ""),
        lambda t: F.struct(
            unescape(F.substring_index(t, TEXT, 1)).alias("role"),
            unescape(F.substring_index(F.substring_index(t, TEXT, -1), END, 1)).alias("text"),
        ),
    )


def loss_text(segments: Column) -> Column:
    """All text under the loss mask, as the assistant said it."""
    return unescape(F.array_join(F.transform(F.filter(segments, lambda s: s["loss"]), lambda s: s["text"]), ""))


def audit_conversations(events: DataFrame) -> DataFrame:
    """Counts and digests of every formatted conversation, read back from the formatted text and its mask."""
    done = format_conversations(fold_messages(events)).withColumns(
        {"turns": read_turns(F.col("formatted")), "learned": loss_text(F.col("segments"))}
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return done.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
