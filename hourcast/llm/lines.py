"""Removal of lines that repeat across documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourcast.llm.tables import SPACES, lower_ascii, shuffle_partitions, stored


def text_lines(text: Column) -> Column:
    """The lines of a text, split at line feeds; NULL is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def repeated_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Finds the lines of ``docs(doc_id, text)`` to drop.

    A line's key is the line without ASCII white space at its ends, A-Z
    lower-cased. A key of at least ``min_chars`` characters that several
    documents hold keeps its lines only in the document of the smallest id.

    Returns one row per document that loses lines: ``doc_id``, ``body`` (hash
    of its text, which tells apart rows that share an id) and ``dropped``, a
    compressed bitmap: a map from block to the 64 bits of lines 64 * block
    onward, set for lines to drop, without the blocks that lose none.

    Line hashes are range-partitioned together with document and position, so
    a line that very many documents hold is spread over several tasks. Each
    task streams its sorted lines against the first document of their hash;
    only for hashes that cross into the next partition is it looked up. Those
    are at most as many as there are partitions, so they are broadcast.
    Documents whose id is NULL neither lose lines nor count as holders.
    """
    key = lower_ascii(F.btrim(F.col("line"), F.lit(SPACES)))
    lines = (
        docs.where("doc_id IS NOT NULL")
        .select("doc_id", F.xxhash64("text").alias("body"), F.posexplode(text_lines(F.col("text"))).alias("line_no", "line"))
        .select("doc_id", "body", "line_no", key.alias("key"))
        .where(F.char_length("key") >= min_chars)
        .select(F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"), "doc_id", "body", "line_no")
    )
    # Stored first, as a range partitioning reads its input twice.
    placed = stored(
        stored(lines, "line-hashes").repartitionByRange(shuffle_partitions(docs.sparkSession), "h1", "h2", "doc_id", "line_no")
        .withColumn("slot", F.spark_partition_id()),
        "lines",
    )
    crossing = (
        placed.groupBy("h1", "h2", "slot").agg(F.min("doc_id").alias("first"))
        .groupBy("h1", "h2").agg(F.min("first").alias("earlier"), F.count("*").alias("slots"))
        .where("slots > 1").drop("slots")
    )
    seen = Window.partitionBy("slot", "h1", "h2").orderBy("doc_id", "line_no").rowsBetween(Window.unboundedPreceding, 0)
    repeats = (
        placed.withColumn("first", F.first("doc_id").over(seen))
        .join(F.broadcast(crossing), ["h1", "h2"], "left")
        .where(F.least("first", "earlier") < F.col("doc_id"))
    )
    bit = F.expr("shiftleft(1L, line_no % 64)")
    blocks = repeats.groupBy("doc_id", "body", F.expr("line_no div 64").cast("int").alias("block")).agg(F.bit_or(bit).alias("bits"))
    return blocks.groupBy("doc_id", "body").agg(F.map_from_entries(F.collect_list(F.struct("block", "bits"))).alias("dropped"))


def _marked(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` with the text that stays, its numbers of lines and the bitmap,
    as ``_kept``, ``_n_lines``, ``_n_dropped`` and ``_dropped``."""
    marked = docs.withColumn("_body", F.xxhash64("text")).join(
        dropped.select(F.col("doc_id").alias("_id"), F.col("body").alias("_hash"), F.col("dropped").alias("_dropped")),
        (F.col("doc_id") == F.col("_id")) & (F.col("_body") == F.col("_hash")),
        "left",
    )
    lines = text_lines(F.col("text"))
    is_kept = lambda _, i: F.coalesce(F.getbit(F.element_at("_dropped", F.floor(i / 64).cast("int")), i % 64), F.lit(0)) == 0
    kept = F.when(F.col("_dropped").isNull(), F.coalesce("text", F.lit(""))).otherwise(F.array_join(F.filter(lines, is_kept), "\n"))
    lost = F.aggregate(F.map_values("_dropped"), F.lit(0).cast("long"), lambda n, bits: n + F.bit_count(bits))
    return marked.withColumns({"_n_lines": F.size(lines).cast("long"), "_n_dropped": F.coalesce(lost, F.lit(0).cast("long")), "_kept": kept})


def without_lines(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """For each document, ``doc_id``, ``text`` without the marked lines,
    ``n_lines`` (before), ``n_dropped`` and ``dropped``, the bitmap of the lines
    that went (NULL if none did)."""
    return _marked(docs, dropped).select("doc_id", F.col("_kept").alias("text"), *[F.col(f"_{c}").alias(c) for c in ("n_lines", "n_dropped", "dropped")])


def cleaned_documents(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs``, with all columns, without the marked lines and without the
    documents of which only white space is left by that."""
    stays = (F.col("_n_dropped") == 0) | (F.btrim("_kept", F.lit(SPACES)) != "")
    return _marked(docs, dropped).where(stays).withColumn("text", F.col("_kept")).select(*docs.columns)
