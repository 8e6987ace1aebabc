"""Chat transcripts rebuilt from event logs and rendered for training.

A conversation is logged as events in the order of ``seq``.  ``start`` opens a
message with its role and first text, ``delta`` streams more text, ``edit``
replaces the text so far, and ``regenerate`` discards it before a new answer
streams in.  A message's final text is what follows its last event that sets the
text anew.  Messages are folded on their own first, so the events of a long
conversation are shared by many tasks; only final messages meet in its row.

The template marks each turn as ``<|turn|>role<|text|>words<|end|>``.  Strings that
tokenizers or other templates read as controls (``<|``, ``</s>``, ``[INST]`` and
their like) get a backslash after their first character wherever they stand in a
role or text.  Strings that have backslashes there get one more, so unescaping
gives back every text exactly.

Defined results: null texts and roles count as empty.  Messages are ordered by
their first event; ties go by role, then text.  Events of equal ``seq`` in one
message are folded in the order of their kind, then text.  Unknown kinds count
as ``delta``.  A repeated event counts as often as it is logged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
CONTROL = r"(\||/?s>|/?INST\]|/?SYS>>)"


def escaped(text: Column) -> Column:
    """A text in which no control string is left."""
    return F.regexp_replace(text, rf"([<\[])(\\*){CONTROL}", r"$1\\$2$3")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, rf"([<\[])\\(\\*){CONTROL}", "$1$2$3")


def messages(events: DataFrame) -> DataFrame:
    """Final messages of logged conversations: conversation, message, at, role and text.

    ``events`` has the columns ``conversation``, ``message``, ``seq``, ``kind``,
    ``role`` and ``text``.
    """
    anew = F.col("kind").isin("start", "edit", "regenerate")
    event = F.struct("seq", (~F.coalesce(anew, F.lit(False))).alias("adds"), F.coalesce("text", F.lit("")).alias("text"))
    folded = events.groupBy("conversation", "message").agg(
        F.min("seq").alias("at"),
        F.max(F.when(F.col("kind") == "start", F.coalesce("role", F.lit("")))).alias("role"),
        F.sort_array(F.collect_list(event)).alias("log"),
        F.max(F.when(anew, F.col("seq"))).alias("last"),
    )
    # Of events that set the text anew at the same place, the last one in order counts.
    kept = F.expr("filter(log, e -> last is null or e.seq > last or e.seq = last and e.adds)")
    base = F.expr("coalesce(get(filter(log, e -> e.seq <=> last and not e.adds), size(filter(log, e -> e.seq <=> last and not e.adds)) - 1).text, '')")
    text = F.concat(F.when(F.col("last").isNull(), "").otherwise(base), F.array_join(F.transform(kept, lambda e: e.text), ""))
    return folded.select("conversation", "message", "at", F.coalesce("role", F.lit("")).alias("role"), text.alias("text"))


def formatted(events: DataFrame) -> DataFrame:
    """Per conversation: ``segments`` of text, each with whether the loss counts it, and ``formatted``.

    ``formatted`` is the text of all segments in a row.  The loss counts what
    assistants say, and nothing else.
    """
    said = messages(events).select("conversation", F.struct("at", "role", "text", "message").alias("m"))
    turns = said.groupBy("conversation").agg(F.sort_array(F.collect_list("m")).alias("turns"))

    def segment(text: Column, trained: Column) -> Column:
        return F.struct(text.alias("text"), trained.alias("trained"))

    segments = F.flatten(
        F.transform(
            "turns",
            lambda m: F.array(
                segment(F.concat(F.lit(TURN), escaped(m.role), F.lit(TEXT)), F.lit(False)),
                segment(escaped(m.text), m.role == "assistant"),
                segment(F.lit(END), F.lit(False)),
            ),
        )
    )
    rendered = turns.select("conversation", segments.alias("segments"))
    return rendered.withColumn("formatted", F.array_join(F.transform("segments", lambda s: s.text), ""))


def read_turns(text: Column) -> Column:
    """The turns of a formatted conversation: an array of ``role`` and ``text``."""
    parts = F.filter(F.split(text, r"<\|end\|>"), lambda part: part != "")

    def turn(part: Column) -> Column:
        cut = F.split(F.substr(part, F.lit(len(TURN) + 1)), r"<\|text\|>")
        return F.struct(unescaped(F.get(cut, F.lit(0))).alias("role"), unescaped(F.get(cut, F.lit(1))).alias("text"))

    return F.transform(parts, turn)


def loss_text(segments: Column) -> Column:
    """All text that the loss counts, as it was said."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s.trained), lambda s: unescaped(s.text)), "")


def transcript_digests(events: DataFrame) -> DataFrame:
    """Turn counts and digests of all conversations, read back from their formatted text."""
    done = formatted(events).select("conversation", "formatted", read_turns(F.col("formatted")).alias("turns"), loss_text(F.col("segments")).alias("loss"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return done.select(
        F.col("conversation").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
