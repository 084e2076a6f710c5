"""How far the distribution of each column moved between periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourcast.session import materialize


def running_counts(rows: DataFrame, group: str, order: str, values: list[str]) -> DataFrame:
    """Replaces ``values`` by their sums over all rows of the same group up to
    this one. Rows must be unique in ``group`` and ``order``.

    Rows are range-partitioned, and only the sums of whole partitions are
    carried on, so that a group may be larger than a task can hold.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = materialize(rows.repartitionByRange(parts, group, order).withColumn("_slot", F.spark_partition_id()))
    earlier = Window.partitionBy(group).orderBy("_slot").rowsBetween(Window.unboundedPreceding, -1)
    carried = placed.groupBy(group, "_slot").agg(*[F.sum(v).alias(v) for v in values]).select(
        group, "_slot", *[F.coalesce(F.sum(v).over(earlier), F.lit(0)).alias(f"_{v}") for v in values]
    )
    so_far = Window.partitionBy(group, "_slot").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    summed = placed.withColumns({v: F.sum(v).over(so_far) for v in values}).join(carried, [group, "_slot"])
    return summed.select(group, order, *[(F.col(v) + F.col(f"_{v}")).alias(v) for v in values])


def distribution_drift(rows: DataFrame, columns: list[str], base: str = "train", later: tuple[str, ...] = ("validation", "test")) -> DataFrame:
    """Compares each column of ``rows(split, ...)`` between ``base`` and every
    later split that has rows.

    Returns ``feature, split, n_train, n, mean_train, mean`` and ``distance``,
    the largest gap between the two cumulative distributions (0 for equal
    ones, 1 for disjoint ones). Values are counted before they are ranked, and
    never collected. NULLs are left out; without values on a side, the
    distance is NULL.
    """
    entries = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value")) for c in columns])
    splits = [base, *later]
    # Stored, as values, totals and means are three passes over it.
    long = materialize(
        rows.select("split", F.inline(entries)).groupBy("feature", "value").agg(*[F.count_if(F.col("split") == s).alias(s) for s in splits])
    )
    present = long.where("value IS NOT NULL")
    ranked = running_counts(present, "feature", "value", splits)
    mean = lambda s: F.sum(F.when(F.col("value").isNotNull(), F.col("value") * F.col(s))) / F.nullif(F.sum(F.when(F.col("value").isNotNull(), F.col(s))), F.lit(0))
    totals = long.groupBy("feature").agg(*[
        column for s in splits for column in (
            F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col(s))), F.lit(0)).alias(f"n_{s}"), mean(s).alias(f"mean_{s}"), F.sum(s).alias(f"rows_{s}"),
        )
    ])
    # One row per feature.
    shared = ranked.join(F.broadcast(totals), "feature")
    share = lambda s: F.col(s) / F.nullif(F.col(f"n_{s}"), F.lit(0))
    gaps = shared.groupBy("feature").agg(*[F.max(F.abs(share(base) - share(s))).alias(f"gap_{s}") for s in later])
    per_split = F.array(*[
        F.struct(
            F.lit(s).alias("split"), F.col(f"n_{base}").alias("n_train"), F.col(f"n_{s}").alias("n"), F.col(f"mean_{base}").alias("mean_train"),
            F.col(f"mean_{s}").alias("mean"), F.col(f"gap_{s}").alias("distance"), F.col(f"rows_{s}").alias("_rows"),
        )
        for s in later
    ])
    return totals.join(gaps, "feature", "left").select("feature", F.inline(per_split)).where("_rows > 0").drop("_rows")
