"""Sharding by fixed virtual slots: records hash into slots for good, and a versioned map deals slots to shards.

Only the map changes when shards fill unevenly or a shard is added, so a rebalance moves whole slots
and leaves every other record where it is. All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLOTS = 4096


def slot_of(key: str, slots: int = SLOTS) -> Column:
    """The virtual slot of a record, decided by its key alone; null keys share one slot."""
    return F.pmod(F.xxhash64(F.col(f"`{key}`")), F.lit(slots)).cast("int")


def slot_sizes(df: DataFrame, key: str, size: Column, slots: int = SLOTS) -> DataFrame:
    """Bytes and records of every slot that holds any: ``virtual_slot``, ``bytes``, ``records``."""
    return (
        df.select(slot_of(key, slots).alias("virtual_slot"), size.alias("_size"))
        .groupBy("virtual_slot")
        .agg(F.sum("_size").alias("bytes"), F.count("*").alias("records"))
    )


def deal_slots(sizes: DataFrame, shards: int) -> DataFrame:
    """The first version of the slot map: ``version``, ``virtual_slot``, ``shard``, ``bytes``, ``records``.

    Slots go, largest first, to the shard with the fewest bytes so far, so shards end up apart by at
    most the size of one slot. ``sizes`` has one row per slot, a few thousand at most, whatever the
    number of records. No slots give an empty map.
    """
    loads = F.array_repeat(F.lit(0).cast("bigint"), shards)
    largest_first = F.sort_array(F.collect_list(F.struct("bytes", "records", "virtual_slot")), asc=False)

    def give(state: Column, slot: Column) -> Column:
        shard = F.array_position(state["loads"], F.array_min(state["loads"])).cast("int") - 1
        return F.struct(
            F.transform(state["loads"], lambda x, i: F.when(i == shard, x + slot["bytes"]).otherwise(x)).alias("loads"),
            F.concat(state["shards"], F.array(shard)).alias("shards"),
        )

    start = F.struct(loads.alias("loads"), F.expr("cast(array() as array<int>)").alias("shards"))
    return (
        sizes.agg(largest_first.alias("slots"))
        .select("slots", F.aggregate("slots", start, give)["shards"].alias("shards"))
        .select(F.explode(F.arrays_zip("slots", "shards")).alias("dealt"))
        .select(
            F.lit(1).alias("version"), "dealt.slots.virtual_slot", F.col("dealt.shards").alias("shard"),
            "dealt.slots.bytes", "dealt.slots.records",
        )
    )


def add_shard(slot_map: DataFrame, shards: int) -> DataFrame:
    """The next version of a map of ``shards`` shards, with one more shard that only receives slots.

    Each shard gives up slots, smallest first, while what it has given stays within its excess over
    the new fair share.
    """
    total = slot_map.agg(F.sum("bytes").alias("_total"))
    by_shard = Window.partitionBy("shard")
    given = F.sum("bytes").over(by_shard.orderBy("bytes", "virtual_slot").rowsBetween(Window.unboundedPreceding, 0))
    excess = F.sum("bytes").over(by_shard) - F.col("_total") / (shards + 1)
    return slot_map.join(F.broadcast(total)).select(
        (F.col("version") + 1).alias("version"),
        "virtual_slot",
        F.when(given <= excess, F.lit(shards)).otherwise(F.col("shard")).cast("int").alias("shard"),
        "bytes",
        "records",
    )


def store_map(slot_map: DataFrame, path: str) -> None:
    """Add a version to the stored map; earlier versions stay readable under their own ``version``."""
    slot_map.write.mode("append").partitionBy("version").parquet(path)


def load_map(spark, path: str, version: int | None = None) -> DataFrame:
    """One version of a stored map, the newest unless named."""
    stored = spark.read.parquet(path)
    if version is None:
        version = stored.agg(F.max("version")).first()[0]
    return stored.where(F.col("version") == version)


def assign_shards(df: DataFrame, slot_map: DataFrame, key: str, slots: int = SLOTS) -> DataFrame:
    """Add ``virtual_slot``, ``shard`` and ``position``, the record's place in its shard from 0 without gaps.

    Records are numbered within their slot, in order of the key, and slots follow each other within
    their shard, so no shard is sorted in one task. Rows with equal keys share a slot and are numbered
    in any order. Columns of ``df`` with one of the three names are replaced.
    """
    before = F.sum("records").over(
        Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    )
    places = slot_map.select("virtual_slot", "shard", F.coalesce(before, F.lit(0)).alias("_before"))
    return (
        df.drop("virtual_slot", "shard", "position")
        .withColumn("virtual_slot", slot_of(key, slots))
        .withColumn("_rank", F.row_number().over(Window.partitionBy("virtual_slot").orderBy(F.col(f"`{key}`"))) - 1)
        .join(F.broadcast(places), "virtual_slot")
        .withColumn("position", F.col("_before") + F.col("_rank"))
        .drop("_before", "_rank")
    )
