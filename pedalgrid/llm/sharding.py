"""Placing records into shards of near-equal size through fixed virtual slots.

A record's slot depends on the record alone and never changes.  A small versioned map says
which shard holds each slot; rebalancing edits the map and moves whole slots, so most
records stay where they are.  Only the per-slot totals, as many as there are slots, reach
the driver.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pedalgrid.llm.common import saved

SLOTS = 8192
#: Bytes that a record takes besides its text.
OVERHEAD = 16


@dataclass(frozen=True)
class SlotMap:
    """Which shard holds each slot, and how often the map has been edited."""

    version: int
    shards: int
    shard_of: tuple[int, ...]

    def rebalanced(self, sizes: Mapping[int, int], shards: int | None = None, slack: float = 0.002) -> SlotMap:
        """The next version, for ``shards`` shards: no shard lies over the mean by more than
        ``slack`` where slots allow it, and only slots that must move do.

        Every shard first keeps its slots, largest first, while they fit; what is left over
        goes, largest first, to the emptiest shard.
        """
        shards = shards or self.shards
        slots = sorted(range(len(self.shard_of)), key=lambda s: (-sizes.get(s, 0), s))
        most = sum(sizes.values()) / shards * (1 + slack)
        load, shard_of, moving = [0] * shards, list(self.shard_of), []
        for slot in slots:
            at = shard_of[slot]
            if at < shards and load[at] + sizes.get(slot, 0) <= most:
                load[at] += sizes.get(slot, 0)
            else:
                moving.append(slot)
        heap = [(size, shard) for shard, size in enumerate(load)]
        heapq.heapify(heap)
        for slot in moving:
            size, shard_of[slot] = heapq.heappop(heap)
            heapq.heappush(heap, (size + sizes.get(slot, 0), shard_of[slot]))
        return SlotMap(self.version + 1, shards, tuple(shard_of))

    def table(self, spark: SparkSession) -> DataFrame:
        """slot_number, shard and version: as many rows as slots."""
        rows = [(slot, shard, self.version) for slot, shard in enumerate(self.shard_of)]
        return spark.createDataFrame(rows, "slot_number int, shard int, version int")

    def write(self, spark: SparkSession, path: str) -> None:
        """Add this version to the maps kept below ``path``; earlier versions stay."""
        self.table(spark).coalesce(1).write.mode("errorifexists").parquet(f"{path.rstrip('/')}/version={self.version}")


def read_map(spark: SparkSession, path: str, version: int) -> SlotMap:
    rows = spark.read.parquet(f"{path.rstrip('/')}/version={version}").orderBy("slot_number").collect()
    return SlotMap(version, 1 + max(r.shard for r in rows), tuple(r.shard for r in rows))


def first_map(shards: int, slots: int = SLOTS) -> SlotMap:
    """Version 0: slots dealt out in turn, before any size is known."""
    return SlotMap(0, shards, tuple(slot % shards for slot in range(slots)))


def virtual_slot(doc_id: str, text_crc32: str, slots: int) -> Column:
    """A record's fixed slot; the text's checksum spreads records whose id is null or repeated."""
    return F.pmod(F.xxhash64(doc_id, text_crc32), F.lit(slots)).cast("int")


def place_records(docs: DataFrame, shards: int = 40, current: SlotMap | None = None, slots: int = SLOTS) -> tuple[DataFrame, SlotMap]:
    """Every record's shard and its place there, and the slot map used.

    ``docs`` needs doc_id and text; other columns are ignored.  A null text has no bytes
    (and null's checksum is that of an empty text).  Equal rows share a slot and get places
    of their own.  With ``current``, that map is edited rather than a new one made.

    Columns: doc_id, size, text_crc32, shard, slot (the place in the shard, gapless from
    0), virtual_slot, map_version.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    records = saved(
        docs.select("doc_id", (F.length(text).cast("long") + OVERHEAD).alias("size"), F.crc32(text).alias("text_crc32"))
        .withColumn("virtual_slot", virtual_slot("doc_id", "text_crc32", slots)), "records")
    totals = records.groupBy("virtual_slot").agg(F.sum("size").alias("size"), F.count("*").alias("n")).collect()
    current = (current or first_map(shards, slots)).rebalanced({r.virtual_slot: r["size"] for r in totals}, shards)

    before, rows = [0] * shards, []
    for r in sorted(totals):
        shard = current.shard_of[r.virtual_slot]
        rows.append((r.virtual_slot, shard, before[shard]))
        before[shard] += r.n
    places = records.sparkSession.createDataFrame(rows, "virtual_slot int, shard int, first_place long")
    in_slot = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size"))
    placed = (records.withColumn("in_slot", in_slot)
              .join(F.broadcast(places), "virtual_slot")  # at most one row per slot
              .select("doc_id", "size", "text_crc32", "shard", (F.col("first_place") + F.col("in_slot") - 1).alias("slot"),
                      "virtual_slot", F.lit(current.version).alias("map_version")))
    return placed, current
