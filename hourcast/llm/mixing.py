"""Mixing of sources to target weights."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourcast.llm.tables import SPACES, running_totals, stored, word_count


def source_targets(sizes: DataFrame, weights: Sequence[int], most: int) -> DataFrame:
    """Target size of each source of ``sizes(source, source_size)``.

    Sources in code point order, NULL last, take the ``weights`` in turn and
    share the total size by weight. No target exceeds ``most`` times its
    source's size; the excess is shared again by weight among the others
    until none is above. Each round fixes the sources above their limit.
    """
    ranked = running_totals(
        sizes.withColumns({"one": F.lit(1), "unnamed": F.col("source").isNull()}), ["unnamed", "source"], "one"
    )
    turn = (F.col("before") % len(weights) + 1).cast("int")
    ranked = stored(ranked.select(
        "source", "source_size", F.col("before").alias("source_no"),
        F.element_at(F.array(*map(F.lit, weights)), turn).alias("weight"), (most * F.col("source_size")).alias("limit"),
    ), "sources")
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    level, fixed = 0.0, None
    while True:
        above = F.col("limit") < level * F.col("weight")
        full, open_weight, n = ranked.agg(
            F.sum(F.when(above, F.col("limit")).otherwise(0)), F.sum(F.when(above, 0).otherwise(F.col("weight"))), F.count_if(above)
        ).first()
        if n == fixed or not open_weight:
            break
        level, fixed = (total - full) / open_weight, n
    return ranked.withColumn("target", F.least(F.col("limit").cast("double"), level * F.col("weight"))).drop("limit", "weight")


def mixed(docs: DataFrame, weights: Sequence[int] = (1, 2, 3), most: int = 3) -> DataFrame:
    """How many words of each document of ``docs(doc_id, source, text)`` a mix
    of the sources takes.

    Documents get hash-random keys and are range-sorted by them within their
    source; distributed prefix sums of their sizes tell where the source's
    target (see ``source_targets``, rounded down) is reached. Targets above
    the source's size take whole epochs first. The document at the cut gives
    only its first words, so each source gives exactly its target.

    Returns ``doc_id, size, source_size, target, taken`` and ``body`` (hash of
    the text) for every row. Sizes count words; a NULL text has none. Reruns
    agree.
    """
    rows = stored(docs.select("doc_id", "source", F.xxhash64("text").alias("body"), word_count(F.col("text")).alias("size")), "sizes")
    targets = source_targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    targets = targets.withColumnRenamed("source", "_source")
    keyed = rows.join(targets, F.col("source").eqNullSafe(F.col("_source"))).withColumn("key", F.xxhash64("doc_id"))
    placed = running_totals(keyed.drop("source", "_source"), ["key", "doc_id", "body"], "size", ["source_no"])
    budget = F.floor("target")
    epochs = F.when(F.col("source_size") > 0, F.expr("floor(target) div source_size")).otherwise(0)
    rest = F.greatest(F.least(budget - epochs * F.col("source_size") - F.col("before"), F.col("size")), F.lit(0))
    return placed.select("doc_id", "size", "source_size", "target", (epochs * F.col("size") + rest).cast("long").alias("taken"), "body")


def repeated_by(docs: DataFrame, takes: DataFrame) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it whole,
    and its first words once more where the mix takes only a part. Columns
    are those of ``docs``."""
    takes = takes.groupBy(F.col("doc_id").alias("_id"), F.col("body").alias("_body")).agg(
        F.max("taken").alias("_taken"), F.max("size").alias("_size")
    )
    rest = F.expr("_taken - (_copy - 1) * _size")
    first_words = F.array_join(F.slice(F.split(F.btrim("text", F.lit(SPACES)), "[ \t-\r]+"), 1, rest.cast("int")), " ")
    text = F.when(rest >= F.col("_size"), F.col("text")).otherwise(first_words)
    joined = docs.join(takes, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_body")))
    copies = joined.where("_taken > 0").withColumn("_copy", F.explode(F.sequence(F.lit(1), F.ceil(F.col("_taken") / F.col("_size")).cast("int"))))
    return copies.withColumn("text", text).select(*docs.columns)
