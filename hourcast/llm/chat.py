"""Chat transcripts in a marked format that reads back exactly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE, FEED = "<|im_start|>", "<|im_end|>\n", "<|feed|>"


def escaped(text: Column) -> Column:
    """Breaks up control strings: ``<`` and ``|`` with any backslashes between
    them get one more. Text without them stays as it is."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    """Undoes ``escaped`` and ``escaped_role``."""
    return F.regexp_replace(F.replace(text, F.lit(FEED), F.lit("\n")), r"<\\(\\*)\|", r"<$1|")


def escaped_role(role: Column) -> Column:
    """A role is one line: a line feed in it becomes a control string."""
    return F.replace(escaped(role), F.lit("\n"), F.lit(FEED))


def rendered(turns: Column, escape: bool) -> Column:
    """Turns (role, text) as one string."""
    role, text = (escaped_role, escaped) if escape else (lambda c: c, lambda c: c)
    return F.array_join(F.transform(turns, lambda t: F.concat(F.lit(OPEN), role(t["role"]), F.lit("\n"), text(t["text"]), F.lit(CLOSE))), "")


def parsed(formatted: Column) -> Column:
    """Reads turns back, taking every control string for a mark, as a
    tokenizer does: a turn lies between two marks, and its role ends at the
    first line feed. ``start`` and ``length`` give its text in ``formatted``,
    as code points from 0."""
    pieces = F.filter(F.split(formatted, r"<\|im_start\|>|<\|im_end\|>\n?"), lambda p, i: i % 2 == 1)
    turns = F.transform(pieces, lambda p: F.struct(
        F.substring_index(p, "\n", 1).alias("role"),
        F.substr(p, F.char_length(F.substring_index(p, "\n", 1)) + 2).alias("text"),
        (F.char_length(p) + len(OPEN)).alias("size"),
    ))
    return F.aggregate(
        turns,
        F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<role:string,text:string,start:int,length:int>>").alias("turns")),
        lambda state, t: F.struct(
            (state["at"] + t["size"] + len(CLOSE)).alias("at"),
            F.concat(state["turns"], F.array(F.struct(
                unescaped(t["role"]).alias("role"), unescaped(t["text"]).alias("text"),
                (state["at"] + t["size"] - F.char_length(t["text"])).alias("start"), F.char_length(t["text"]).alias("length"),
            ))).alias("turns"),
        ),
        lambda state: state["turns"],
    )


def formatted_chats(rows: DataFrame) -> DataFrame:
    """Formats the conversations of ``rows(conv_id, turn, role, text)``.

    Each conversation is rendered and read back by a deterministic parser; if
    the turns it recovers differ from the source, as they do if a text holds a
    control string, texts are escaped and it is rendered again. Turns are
    ordered by ``turn`` (NULL first), equal ones by role and text. NULL text or
    role is empty; rows that repeat stay.

    Returns ``conv_id``, ``formatted``, ``turns`` as read back from it, and
    ``mask``: start and length (code points) of the assistant's texts, on
    which a model is to be trained.
    """
    filled = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    chats = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct(F.coalesce(F.col("turn").cast("long"), F.lit(-(2**63))).alias("turn"), filled("role"), filled("text")))).alias("source"))
    chats = chats.withColumn("source", F.transform("source", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))))
    plain = chats.withColumn("formatted", rendered(F.col("source"), escape=False))
    plain = plain.withColumn("recovered", F.transform(parsed(F.col("formatted")), lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))))
    final = plain.select("conv_id", F.when(F.col("recovered") == F.col("source"), F.col("formatted")).otherwise(rendered(F.col("source"), escape=True)).alias("formatted"))
    read = final.withColumn("turns", parsed(F.col("formatted")))
    mask = F.transform(F.filter("turns", lambda t: t["role"] == "assistant"), lambda t: F.struct(t["start"].alias("start"), t["length"].alias("length")))
    return read.withColumn("mask", mask)


def masked_text(formatted: Column, mask: Column) -> Column:
    """The texts under a mask, one after the other, without escapes."""
    return F.array_join(F.transform(mask, lambda m: unescaped(F.substr(formatted, m["start"] + 1, m["length"]))), "")


def digests(chats: DataFrame) -> DataFrame:
    """Sizes and digests of ``formatted_chats``, all read from ``formatted``:
    of its turns (role, line feed, text, line feed each) and of the text under
    the loss mask."""
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = chats.withColumn("learned", masked_text(F.col("formatted"), F.col("mask")))
    return learned.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
