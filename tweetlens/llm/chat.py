"""Chat formatting: rebuild conversations from their event logs and render them for training.

A turn reads ``### role: text</turn>`` and a line end. Where a role or text holds one of these
marks itself, a backslash goes between its characters, one more than there already are, so
reading the format back is exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Pairs that may not appear in a text: what stands before and after the backslashes.
MARKS = (("#", "#"), ("<", "/turn>"))
#: The pair that ends a role.
ROLE_END = ((":", " "),)


def escaped(text: Column, marks: tuple = MARKS) -> Column:
    for a, b in marks:
        text = F.regexp_replace(text, rf"{a}(\\*)(?={b})", rf"{a}\\$1")
    return text


def unescaped(text: Column, marks: tuple = MARKS) -> Column:
    for a, b in marks:
        text = F.regexp_replace(text, rf"{a}\\(\\*)(?={b})", rf"{a}$1")
    return text


def final_messages(events: DataFrame) -> DataFrame:
    """Fold a log of ``conv_id, turn, seq, kind, role, text`` events into the messages that remain:
    ``conv_id, turn, nth, role, text``.

    In the order of ``seq``, a ``message`` adds a message to its turn, a ``delta`` continues the
    last one, and an ``edit`` or ``regenerate`` replaces all that the turn had so far. Deltas before any
    message start one. Null texts are empty, null roles too, and an unknown kind counts as
    ``message``. Events that agree in ``seq`` are taken in the order of their texts; repeated
    rows are repeated events."""
    turn = Window.partitionBy("conv_id", "turn")
    kind = F.coalesce("kind", F.lit("message"))
    nth = F.sum(F.when(kind == "delta", 0).otherwise(1)).over(
        turn.orderBy("seq", "role", "text", kind).rowsBetween(Window.unboundedPreceding, 0))
    replaced = F.max(F.when(kind.isin("edit", "regenerate"), F.col("nth"))).over(turn)
    pieces = F.sort_array(F.collect_list(F.struct("seq", F.coalesce("role", F.lit("")).alias("role"),
                                                  F.coalesce("text", F.lit("")).alias("text"))))
    return (events.select("conv_id", "turn", "seq", "kind", "role", "text").withColumn("nth", nth)
            .withColumn("from", replaced).where(F.col("from").isNull() | (F.col("nth") >= F.col("from")))
            .groupBy("conv_id", "turn", "nth").agg(pieces.alias("pieces"))
            .select("conv_id", "turn", "nth", F.col("pieces")[0]["role"].alias("role"),
                    F.array_join("pieces.text", "").alias("text")))


def rendered(messages: DataFrame) -> DataFrame:
    """``conv_id, formatted, loss``: each conversation as one string, and its loss mask.

    ``loss`` has a ``(start, length)`` for each turn, in characters from the turn's start: the
    text to train on, which is that of assistants. Other turns have length 0."""
    head = F.concat(F.lit("### "), escaped(escaped(F.col("role")), ROLE_END), F.lit(": "))
    body = escaped(F.col("text"))
    turns = (messages.withColumn("head", head).withColumn("body", body)
             .select("conv_id", F.struct(
                 "turn", "nth", F.concat("head", "body", F.lit("</turn>\n")).alias("line"),
                 F.struct(F.length("head").alias("start"),
                          F.when(F.col("role") == "assistant", F.length("body")).otherwise(0).alias("length")).alias("loss"))
                     .alias("turn")))
    return (turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
            .select("conv_id", F.array_join("turns.line", "").alias("formatted"), F.col("turns.loss").alias("loss")))


def parsed(conversations: DataFrame) -> DataFrame:
    """Read :func:`rendered` conversations back: ``turns`` of role and text, and ``loss_text``, all
    the text under the loss mask."""
    lines = F.split("formatted", "</turn>\n")

    def turn(line: Column) -> Column:
        role = F.substring_index(line, ": ", 1)
        return F.struct(unescaped(unescaped(F.substr(role, F.lit(5)), ROLE_END)).alias("role"),
                        unescaped(F.substr(line, F.length(role) + 3)).alias("text"))

    def trained(line: Column, loss: Column) -> Column:
        return unescaped(F.substr(line, loss["start"] + 1, loss["length"]))

    return (conversations.withColumn("lines", F.slice(lines, 1, F.size(lines) - 1))
            .withColumn("turns", F.transform("lines", turn))
            .withColumn("loss_text", F.array_join(F.zip_with("lines", "loss", trained), "")).drop("lines"))


def formatted_conversations(events: DataFrame) -> DataFrame:
    """Format the conversations of an event log and report what the result holds, read back:
    ``conv_id, n_turns, turns_sha256, loss_chars, loss_sha256, formatted_chars``."""
    read = parsed(rendered(final_messages(events)))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
                       F.length("loss_text").cast("long").alias("loss_chars"),
                       F.sha2("loss_text", 256).alias("loss_sha256"), F.length("formatted").cast("long").alias("formatted_chars"))
