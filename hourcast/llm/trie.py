"""The trie of conversation prefixes, for conversations that are put together
from turns of others.

A sequence of turns has a product: a pair of its hash and of a power of the
base, and the product of two sequences after each other follows from theirs
alone. Each stored conversation keeps the hashes of all its prefixes. Those of
a rebuilt conversation are combined from the head of one and the rest of
another, without putting any text together. Equal hashes make one node of the
trie; that its members do end in equal turns is checked by references to the
stored turns.

Conversations are numbered so that those below a node follow each other, hence
sums over a subtree are differences of running totals, however deep it is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourcast.llm.tables import running_totals, shuffle_partitions, stored

#: Modulus (a prime) and base of the hashes.
MODULUS, BASE = 2**127 - 1, 0x5851F42D4C957F2D14057B7EF767814F
#: Conversation ids written as one piece of text before they are hashed.
PIECE = 1000
#: A node with more than this share of all nodes as children is looked up by
#: broadcast; there are fewer than 1 / BUSY of them.
BUSY = 1 / 1000


def _mark(value: int) -> bytes:
    return value.to_bytes(16, "big")


def prefix_marks(turns: pd.Series) -> pd.Series:
    """Hashes of all prefixes of each list of turn digests, the empty one first."""

    def marks(digests) -> list[bytes]:
        value, found = 0, [_mark(0)]
        for digest in digests:
            value = (value * BASE + int.from_bytes(digest[:16], "big") + 1) % MODULUS
            found.append(_mark(value))
        return found

    return turns.map(marks)


def combined_marks(own: pd.Series, head: pd.Series, head_turns: pd.Series) -> pd.Series:
    """Prefix hashes of the first ``head_turns`` turns of one conversation
    followed by those of ``own`` after as many."""

    def combine(own, head, turns: int) -> list[bytes]:
        found = list(head[: turns + 1]) if head is not None else [_mark(0)]
        if turns < len(own) - 1:
            # What the head has instead of the own turns it replaces.
            ahead, power = int.from_bytes(found[-1], "big") - int.from_bytes(own[turns], "big"), 1
            for mark in own[turns + 1 :]:
                power = power * BASE % MODULUS
                found.append(_mark((ahead * power + int.from_bytes(mark, "big")) % MODULUS))
        return found

    return pd.Series([combine(*row) for row in zip(own, head, head_turns, strict=True)])


def _ends_hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hashes the pieces of text of each node, which follow each other."""
    node, state = None, None
    for batch in batches:
        done = []
        for depth, mark, ids in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if (depth, mark) == node:
                state.update(b"," + ids.encode())
            else:
                if node:
                    done.append((*node, state.hexdigest()))
                node, state = (depth, mark), hashlib.sha256(ids.encode())
        yield _ended(done)
    if node:
        yield _ended([(*node, state.hexdigest())])


def _ended(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [[], [], []]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.binary(), pa.string()), strict=True)], ["depth", "mark", "ends_sha256"])


def rebuilt(rows: DataFrame, head_of: Column, head_turns: Column) -> tuple[DataFrame, DataFrame]:
    """Stored turns ``conv_id, at, digest, bytes`` (``at`` from 1) and, per
    conversation, the ``marks`` of its rebuilt prefixes, with ``head_id``,
    ``head_turns`` and ``from_head``, the turns the head does have."""
    filled = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    turns = F.array_sort(F.collect_list(F.struct(F.col("turn").isNotNull().alias("known"), "turn", filled("role"), filled("text"))))
    chats = rows.where("conv_id IS NOT NULL").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(turns.alias("turns"))
    digest = lambda t: F.unhex(F.sha2(F.concat(F.octet_length(t["role"]).cast("string"), F.lit(":"), t["role"], t["text"]), 256))
    chats = chats.select("conv_id", F.transform("turns", digest).alias("digests"), F.transform("turns", lambda t: F.octet_length(t["text"])).alias("bytes"))
    chats = stored(chats.withColumn("marks", F.pandas_udf(prefix_marks, "array<binary>")("digests")), "turns")
    said = chats.select("conv_id", F.posexplode(F.arrays_zip("digests", "bytes"))).select("conv_id", (F.col("pos") + 1).alias("at"), F.col("col.digests").alias("digest"), "col.bytes")

    own = chats.select("conv_id", F.col("marks").alias("own"), head_of.cast("long").alias("head_id"), F.coalesce(head_turns, F.lit(0)).cast("int").alias("head_turns"))
    heads = chats.select(F.col("conv_id").alias("head_id"), F.col("marks").alias("head"))
    both = own.join(heads, "head_id", "left")
    return said, both.select(
        "conv_id", "head_id", "head_turns", F.least("head_turns", F.coalesce(F.size("head") - 1, F.lit(0))).alias("from_head"),
        F.pandas_udf(combined_marks, "array<binary>")("own", "head", "head_turns").alias("marks"),
    )


def prefix_trie(rows: DataFrame, head_of: Column, head_turns: Column) -> DataFrame:
    """The trie of all prefixes of the rebuilt conversations of
    ``rows(conv_id, turn, role, text)``.

    Turns are ordered by ``turn`` (NULL first), equal ones by role and text;
    NULL role or text is empty. Each conversation becomes the first
    ``head_turns`` turns of conversation ``head_of`` (expressions over
    ``conv_id``; none if there is no such conversation) and then its own turns
    after as many. Rows without a ``conv_id`` are left out, and an empty table
    has no nodes.

    Returns per node: ``conv_id`` (smallest conversation that starts so),
    ``depth`` (turns), ``parent_conv_id``, ``n_convs``, ``n_children``,
    ``n_leaves`` (nodes without children in the subtree), ``saved_tokens``
    (bytes of turns that need not be read again, over the subtree) and
    ``ends_sha256`` (of the ids of the conversations that end here).
    """
    said, chats = rebuilt(rows, head_of, head_turns)
    one = F.lit(1).cast("long")
    ranked = running_totals(chats.withColumn("one", one), ["marks", "conv_id"], "one").withColumnRenamed("before", "rank").drop("one", "slot")
    ranked = stored(ranked, "ranked")

    in_head = F.col("depth") <= F.col("from_head")
    steps = ranked.select("*", F.posexplode("marks").alias("depth", "mark")).select(
        F.col("conv_id").alias("member"), "rank", "depth", "mark", F.get("marks", F.col("depth") - 1).alias("parent"),
        F.when(in_head, F.col("head_id")).otherwise(F.col("conv_id")).alias("conv_id"),
        F.when(in_head, F.col("depth")).otherwise(F.col("head_turns") + F.col("depth") - F.col("from_head")).alias("at"),
    )
    nodes = steps.join(said, ["conv_id", "at"], "left").groupBy("depth", "mark").agg(
        F.min("member").alias("conv_id"), F.count("*").alias("n_convs"), F.min("rank").alias("first"), F.max("rank").alias("last"),
        F.max("bytes").alias("bytes"), F.min("parent").alias("parent"),
        ((F.min("digest") == F.max("digest")) & (F.min("parent") == F.max("parent"))).alias("equal"),
    )
    clash = F.raise_error(F.lit("different turns have equal hashes: choose another BASE"))
    nodes = stored(nodes.withColumn("bytes", F.when(F.col("depth") == 0, 0).when(F.col("equal"), F.col("bytes")).otherwise(clash.cast("int"))).drop("equal"), "nodes")

    children = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("parent").alias("mark")).agg(F.count("*").alias("n_children"))
    counted = nodes.join(children, ["depth", "mark"], "left").withColumn("n_children", F.coalesce("n_children", F.lit(0).cast("long")))
    counted = stored(counted.withColumns({"leaf": (F.col("n_children") == 0).cast("long"), "saved": (F.col("n_convs") - 1) * F.col("bytes")}), "nodes")

    summed = _subtree_sums(counted, ranked.select("rank"))
    named = _with_parents(summed)
    pieces = ranked.groupBy((F.size("marks") - 1).alias("depth"), F.element_at("marks", -1).alias("mark"), F.floor(F.col("rank") / PIECE).alias("piece")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids")
    )
    pieces = pieces.repartition(shuffle_partitions(rows.sparkSession), "depth", "mark").sortWithinPartitions("depth", "mark", "piece")
    ends = pieces.select("depth", "mark", "ids").mapInArrow(_ends_hashed, "depth int, mark binary, ends_sha256 string")
    return named.join(ends, ["depth", "mark"], "left").select(
        "conv_id", F.col("depth").cast("long"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )


def _subtree_sums(nodes: DataFrame, ranks: DataFrame) -> DataFrame:
    """Adds ``n_leaves`` and ``saved_tokens``, the sums of ``leaf`` and
    ``saved`` over each subtree. In the order of ``first`` and ``depth`` a
    subtree follows its top, up to the nodes that start at rank ``last``."""
    totals = running_totals(nodes, ["first", "depth"], ["leaf", "saved"]).drop("slot")
    starting = nodes.groupBy(F.col("first").alias("rank")).agg(F.sum("leaf").alias("leaf"), F.sum("saved").alias("saved"))
    filled = ranks.join(starting, "rank", "left").fillna(0, ["leaf", "saved"])
    until = running_totals(filled, ["rank"], ["leaf", "saved"]).select(
        F.col("rank").alias("last"), (F.col("before_leaf") + F.col("leaf")).alias("until_leaf"), (F.col("before_saved") + F.col("saved")).alias("until_saved")
    )
    return totals.join(until, "last").withColumns({
        "n_leaves": F.col("until_leaf") - F.col("before_leaf"), "saved_tokens": F.col("until_saved") - F.col("before_saved"),
    })


def _with_parents(nodes: DataFrame) -> DataFrame:
    """Adds ``parent_conv_id``. The few nodes with very many children would
    send all of these to one task, so they are broadcast."""
    nodes = stored(nodes, "nodes")
    total = nodes.count()
    parents = nodes.where("n_children > 0").select((F.col("depth") + 1).alias("depth"), F.col("mark").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    busy = F.col("n_children") > total * BUSY
    key = ["depth", "parent"]
    many, few = F.broadcast(parents.where(busy).drop("n_children")), parents.where(~busy).drop("n_children")
    below = nodes.where("depth > 0")
    root = nodes.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long"))
    return root.unionByName(below.join(many, key)).unionByName(below.join(many, key, "left_anti").join(few, key))
