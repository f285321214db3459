"""Place documents in shards through a fixed number of virtual slots.

A document's slot is a hash of it and never changes. A small versioned table
maps slots to shards. To even out the shards or to add one, only that table is
edited, and only the documents of the slots that it moves change place.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 4096


def with_slots(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """Adds ``size`` (UTF-8 bytes of the text plus one; a null text has none)
    and ``virtual_slot``. The text is part of the hash, so that documents that
    share an id, or have none, still spread over the slots."""
    return docs.withColumns({
        "size": F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1,
        "virtual_slot": F.pmod(F.xxhash64("doc_id", "text"), F.lit(slots)).cast("int"),
    })


def slot_loads(slotted: DataFrame) -> dict[int, int]:
    """Bytes per slot: at most one row per slot reaches the driver."""
    return {r[0]: r[1] for r in slotted.groupBy("virtual_slot").agg(F.sum("size")).collect()}


def rebalance(slot_map: Mapping[int, int], loads: Mapping[int, int], shards: int) -> dict[int, int]:
    """The next version of a slot-to-shard map, with nearly equal bytes.

    Every shard keeps its slots, the largest first, as long as they fit the
    average; the others move, the largest first, to the emptiest shard. A slot
    above the average has a shard to itself, and the others share the rest."""
    left, sharing = sum(loads.values()), shards
    for load in sorted(loads.values(), reverse=True):
        if sharing == 1 or load * sharing <= left:
            break
        left, sharing = left - load, sharing - 1
    average = left / sharing
    filled, edited, moving = [0] * shards, {}, []
    for slot in sorted(slot_map, key=lambda s: (-loads.get(s, 0), s)):
        shard, load = slot_map[slot], loads.get(slot, 0)
        if shard < shards and (not filled[shard] or filled[shard] + load <= average):
            filled[shard] += load
            edited[slot] = shard
        else:
            moving.append(slot)
    emptiest = [(load, shard) for shard, load in enumerate(filled)]
    heapq.heapify(emptiest)
    for slot in moving:
        load, shard = heapq.heappop(emptiest)
        edited[slot] = shard
        heapq.heappush(emptiest, (load + loads.get(slot, 0), shard))
    return edited


def save_version(spark: SparkSession, path: str, version: int, slot_map: Mapping[int, int]) -> None:
    """Writes one version of the map under ``path``; earlier ones stay."""
    by_slot = F.split(F.lit(",".join(str(slot_map[slot]) for slot in range(len(slot_map)))), ",")
    rows = spark.range(0, len(slot_map), 1, 1).withColumn("shard", by_slot[F.col("id").cast("int")].cast("int"))
    rows.select(F.col("id").cast("int").alias("virtual_slot"), "shard").write.parquet(f"{path}/version={version}")


def read_version(spark: SparkSession, path: str, version: int) -> DataFrame:
    """``virtual_slot`` and ``shard`` of one version of the map."""
    return spark.read.schema("virtual_slot int, shard int").parquet(f"{path}/version={version}")


def assign(docs: DataFrame, map_path: str, shards: int = 16, slots: int = SLOTS) -> DataFrame:
    """Adds ``size``, ``virtual_slot`` and ``shard`` (0 to ``shards`` - 1) to
    every row, replacing columns of these names.

    Version 1 of the map under ``map_path``, a new folder, deals the slots in
    turn; version 2 is edited to the measured bytes and is the one used. Shards
    differ by about one slot's bytes at most. Identical rows share a slot. No
    rows give no rows."""
    spark = docs.sparkSession
    slotted = with_slots(docs.drop("shard"), slots)
    dealt = {slot: slot % shards for slot in range(slots)}
    save_version(spark, map_path, 1, dealt)
    save_version(spark, map_path, 2, rebalance(dealt, slot_loads(slotted), shards))
    # One row per slot, so the map can always be broadcast.
    return slotted.join(F.broadcast(read_version(spark, map_path, 2)), "virtual_slot")


def with_positions(assigned: DataFrame) -> DataFrame:
    """Adds ``slot``, the row's place in its shard, from 0 without gaps.

    Places are counted within virtual slots, each after the rows of the
    shard's earlier slots, so that a shard is never one task."""
    counts = assigned.groupBy("shard", "virtual_slot").agg(F.count("*").alias("_rows"))
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("virtual_slot", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start"))
    within = Window.partitionBy("virtual_slot").orderBy("doc_id", "size")
    return (
        assigned.join(F.broadcast(starts), "virtual_slot")
        .withColumn("slot", F.col("_start") + F.row_number().over(within) - 1)
        .drop("_start")
    )
