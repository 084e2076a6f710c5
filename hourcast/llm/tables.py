"""Helpers shared by the corpus jobs: stored intermediate tables, text
columns, running totals over a distributed order, and connected components."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourcast.session import new_output_dir

#: The white space that separates words: space and the controls 09 to 0D.
SPACES = " \t\n\x0b\f\r"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Writes the rows once to the shared folder and reads them back, so that
    later passes and recovery from a lost executor start from the files."""
    path = new_output_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def lower_ascii(text: Column) -> Column:
    """Lower-cases A-Z only."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ``SPACES``; 0 for NULL."""
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(F.length(trimmed) > 0, F.size(F.split(trimmed, "[ \t-\r]+"))).otherwise(0).cast("long")


def running_totals(rows: DataFrame, order: Sequence[str], value: str | Sequence[str], within: Sequence[str] = (), total: str | None = None) -> DataFrame:
    """Adds ``before``: the sum of ``value`` over the rows that come earlier
    in ``order`` (of the same ``within`` columns, which must not be NULL).
    Several values give ``before_<value>`` each. ``total`` names a column for
    the sum of the first value over all rows of the same ``within`` columns.

    Rows are range-partitioned on ``within`` and ``order`` and stored; each
    partition sums its own rows, and only the sums of whole partitions are
    carried on to later ones, so no task sees more than its share even when
    one group holds most rows. ``order`` should be unique for a repeatable
    result. ``slot`` numbers the partitions in order.
    """
    names = {value: "before"} if isinstance(value, str) else {v: f"before_{v}" for v in value}
    parts = shuffle_partitions(rows.sparkSession)
    placed = stored(
        rows.repartitionByRange(parts, *within, *order).withColumn("slot", F.spark_partition_id()), "ordered"
    )
    group = Window.partitionBy(*within)
    earlier = group.orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = placed.groupBy(*within, "slot").agg(*[F.sum(v).alias(f"_sum{i}") for i, v in enumerate(names)]).select(
        *within, "slot", *[F.coalesce(F.sum(f"_sum{i}").over(earlier), F.lit(0)).alias(f"_carried{i}") for i in range(len(names))],
        *([F.sum("_sum0").over(group).alias(total)] if total else []),
    )
    in_slot = Window.partitionBy(*within, "slot").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = placed.withColumns({f"_own{i}": F.coalesce(F.sum(v).over(in_slot), F.lit(0)) for i, v in enumerate(names)})
    summed = summed.join(carried, [*within, "slot"]).withColumns({name: F.col(f"_own{i}") + F.col(f"_carried{i}") for i, name in enumerate(names.values())})
    return summed.drop(*[f"_{part}{i}" for part in ("own", "carried") for i in range(len(names))])


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable over ``links(a, b)``, for every linked node.

    Returns ``node, component``. Alternates two steps that hang each node's
    neighbours below the smallest one until only stars remain; the number of
    steps grows with the logarithm of the longest path. Links stay in Spark,
    and the minimum of a node with very many links is pre-aggregated.
    """
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    before = None
    while True:
        edges = stored(edges, "links")
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == before:
            break
        before = state
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
        hung = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = hung.groupBy("a").agg(F.min("b").alias("low"))
        edges = (
            hung.join(lowest, "a")
            .select(F.when(F.col("b") == F.col("low"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("low").alias("b"))
            .distinct()
        )
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
