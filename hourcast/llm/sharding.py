"""Shards of near-equal size over a fixed number of virtual slots.

Every record hashes into one of thousands of slots, which never change. A small
map says which shard holds each slot. To rebalance, or to add shards, a new
version of the map is written in which only as many slots move as must; records
are never hashed anew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.llm.tables import running_totals

#: Virtual slots. Each holds about 1 / SLOTS of the data, which bounds how far
#: shards can be apart.
SLOTS = 4096


def virtual_slot(key: Column, slots: int = SLOTS) -> Column:
    """The slot of a record by its key; NULL is a key like any other."""
    return F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")


def slot_sizes(records: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Bytes of each slot, 0 for empty ones, from ``records(virtual_slot, size)``."""
    every = records.sparkSession.range(slots).select(F.col("id").cast("int").alias("virtual_slot"))
    sums = records.groupBy("virtual_slot").agg(F.sum("size").alias("bytes"))
    return every.join(sums, "virtual_slot", "left").select("virtual_slot", F.coalesce("bytes", F.lit(0)).alias("bytes"))


def rebalanced(sizes: DataFrame, shards: int, current: DataFrame | None = None) -> DataFrame:
    """A slot-to-shard map with shards of near-equal bytes, as ``virtual_slot, shard``.

    ``sizes(virtual_slot, bytes)`` has one row per slot and ``current`` is the
    map in force, if there is one. A shard keeps its slots, largest first, up
    to an even share of all bytes; what is beyond that, or lies in a shard that
    no longer exists, moves. Moving slots go, largest first, to the shard that
    is emptiest then. All this is one row of as many entries as there are slots.
    """
    if current is None:
        current = sizes.select("virtual_slot", F.lit(None).cast("int").alias("shard"))
    entry = F.struct((-F.col("bytes")).alias("less"), "virtual_slot", F.col("shard").cast("int").alias("shard"))
    row = sizes.join(current, "virtual_slot", "left").agg(F.array_sort(F.collect_list(entry)).alias("slots"), F.sum("bytes").alias("total"))
    slot_type = "array<struct<less:bigint,virtual_slot:int,shard:int>>"
    start = F.struct(
        F.array_repeat(F.lit(0).cast("long"), shards).alias("loads"), F.array().cast(slot_type).alias("placed"), F.array().cast(slot_type).alias("moving")
    )

    def placed(state: Column, slot: Column, shard: Column) -> Column:
        return F.struct(
            F.transform(state["loads"], lambda held, i: F.when(i == shard, held - slot["less"]).otherwise(held)).alias("loads"),
            F.concat(state["placed"], F.array(F.struct(slot["less"].alias("less"), slot["virtual_slot"].alias("virtual_slot"), shard.alias("shard")))).alias("placed"),
            state["moving"].alias("moving"),
        )

    def keep(state: Column, slot: Column) -> Column:
        fits = (F.get(state["loads"], slot["shard"]) - slot["less"]) * shards <= F.col("total")
        moved = F.struct(state["loads"].alias("loads"), state["placed"].alias("placed"), F.concat(state["moving"], F.array(slot)).alias("moving"))
        return F.when((slot["shard"] < shards) & fits, placed(state, slot, slot["shard"])).otherwise(moved)

    def deal(state: Column, slot: Column) -> Column:
        return placed(state, slot, (F.array_position(state["loads"], F.array_min(state["loads"])) - 1).cast("int"))

    kept = row.select(F.aggregate("slots", start, keep).alias("kept"))
    final = kept.select(F.aggregate("kept.moving", F.col("kept"), deal).alias("final"))
    return final.select(F.inline("final.placed")).select("virtual_slot", "shard")


def write_map(slot_map: DataFrame, path: str, version: int) -> None:
    """Adds a version of the map; an existing one is never changed."""
    slot_map.coalesce(1).write.mode("errorifexists").parquet(f"{path}/version={version}")


def read_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    """One stored version of the map."""
    return spark.read.schema("virtual_slot int, shard int").parquet(f"{path}/version={version}")


def sharded(records: DataFrame, slot_map: DataFrame, order: str) -> DataFrame:
    """Adds ``shard`` by the map, and ``slot``: the place of the record in its
    shard, from 0 without gaps, by virtual slot and then ``order``.

    Rows that repeat in ``order`` are numbered in any order. The map has
    ``SLOTS`` rows and is broadcast; records are numbered over a distributed
    order, however large a shard is.
    """
    placed = records.join(F.broadcast(slot_map), "virtual_slot").withColumn("one", F.lit(1).cast("long"))
    numbered = running_totals(placed, ["virtual_slot", order], "one", ["shard"])
    return numbered.withColumn("slot", F.col("before")).drop("one", "before")
