"""Dealing documents into shards of nearly equal size, by best-fit decreasing."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.places import numbered
from fleetlake.session import cut_lineage

#: Parts of a shard's size below which groups are first packed into parcels of that size.
#: Of larger groups there are at most this many for each shard, of parcels about twice as many.
FINEST = 1000


class Rooms:
    """Bins in the order of the room left in them: a balanced tree of two levels.

    Its leaves are sorted blocks, which split in two when they grow too long.
    """

    def __init__(self, longest: int = 512) -> None:
        self.longest = longest
        self.blocks: list[list[tuple[int, int]]] = [[]]
        self.tops: list[tuple[int, int]] = [(1 << 62, 0)]  # greatest entry of each block; the last takes all above

    def add(self, room: int, which: int) -> None:
        i = bisect_left(self.tops, (room, which))
        block = self.blocks[i]
        insort(block, (room, which))
        if len(block) > self.longest:
            half = len(block) // 2
            self.blocks[i : i + 1] = [block[:half], block[half:]]
            self.tops.insert(i, block[half - 1])

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Removes and returns the bin with the least room of at least ``size``."""
        for i in range(bisect_left(self.tops, (size, -1)), len(self.blocks)):
            j = bisect_left(self.blocks[i], (size, -1))
            if j < len(self.blocks[i]):
                return self.blocks[i].pop(j)
        return None

    def take_roomiest(self) -> tuple[int, int]:
        return next(b for b in reversed(self.blocks) if b).pop()


def fill_parcels(sizes: Iterable[int], capacity: int, least: int) -> Iterator[int]:
    """The parcel of each size: the tightest that has room, else a new one.  Sizes come in descending order."""
    rooms, opened = Rooms(), 0
    for size in sizes:
        room, parcel = rooms.take_tightest(size) or (capacity, opened)
        opened = max(opened, parcel + 1)
        if room - size >= least:
            rooms.add(room - size, parcel)
        yield parcel


def fill_shards(sizes: list[int], shards: int) -> list[int]:
    """The shard of each size, so that all shards fill up to about the same total.

    What exceeds an equal share has a shard to itself, and the others share the
    rest equally.  A size that fits nowhere enters the emptiest shard: by then no
    shard has room for it, so totals differ by less than that size.
    """
    order = sorted(range(len(sizes)), key=lambda i: -sizes[i])
    left, rest, found = shards, sum(sizes), [0] * len(sizes)
    alone = 0
    while left > 1 and alone < len(order) and sizes[order[alone]] * left > rest:
        found[order[alone]] = alone
        rest -= sizes[order[alone]]
        left, alone = left - 1, alone + 1
    rooms, offset = Rooms(), 1 << 40
    share = -(-rest // left)
    # An offset keeps the room of overfull shards above zero.
    for shard in range(alone, shards):
        rooms.add(share + offset, shard)
    for i in order[alone:]:
        room, shard = rooms.take_tightest(sizes[i] + offset) or rooms.take_roomiest()
        found[i] = shard
        rooms.add(room - sizes[i], shard)
    return found


def shard_documents(docs: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text", overhead: int = 16) -> DataFrame:
    """Each document's ``size``, ``text_crc32``, ``shard`` and ``slot``, its place there by id.

    A document is as large as its text in UTF-8 and ``overhead`` bytes more.
    Documents with equal texts form a group and stay together; a group larger
    than an equal share fills a shard by itself.  All other shards differ by
    about a thousandth of their size at most.

    The driver sees only the larger groups and the parcels that Spark has packed
    the smaller ones into: some thousand for each shard, however many documents
    there are.  Null texts count as empty, null ids come first, and repeated rows
    take a slot each.  Other columns are not looked at.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = cut_lineage(
        docs.select(
            F.col(id_col).alias("id"), (F.octet_length(text) + F.lit(overhead)).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"), F.unhex(F.sha2(text, 256)).alias("digest"),
        )
    )
    groups = cut_lineage(rows.groupBy("digest").agg(F.sum("size").alias("size")))
    total = groups.agg(F.sum("size")).first()[0] or 0
    capacity = total // (shards * FINEST) + 1

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts: list[pd.DataFrame] = []

        def sizes() -> Iterator[int]:
            for part in batches:
                if not len(part):
                    continue
                parts.append(part)
                yield from part["size"].tolist()

        parcels: list[int] = []
        for parcel in fill_parcels(sizes(), capacity, overhead):
            parcels.append(parcel)
            if len(parcels) == len(parts[0]):
                yield parts.pop(0).assign(parcel=parcels)
                parcels = []

    small = groups.where(F.col("size") < capacity).repartition("digest").sortWithinPartitions(F.desc("size"), "digest")
    small = cut_lineage(small.withColumn("part", F.spark_partition_id()).mapInPandas(pack, "digest binary, size long, part int, parcel int"))
    large = groups.where(F.col("size") >= capacity).orderBy("digest").collect()
    parcels = small.groupBy("part", "parcel").agg(F.sum("size").alias("size")).orderBy("part", "parcel").collect()
    found = fill_shards([r["size"] for r in [*large, *parcels]], shards)

    of_group = spark.createDataFrame([(r["digest"], s) for r, s in zip(large, found)], "digest binary, shard int")
    of_parcel = spark.createDataFrame([(r["part"], r["parcel"], s) for r, s in zip(parcels, found[len(large):])], "part int, parcel int, shard int")
    alone = rows.join(F.broadcast(of_group), "digest")
    packed = rows.join(F.broadcast(of_group), "digest", "left_anti").join(
        small.join(F.broadcast(of_parcel), ["part", "parcel"]).select("digest", "shard"), "digest"
    )
    placed = alone.unionByName(packed).select("id", "size", "text_crc32", "shard")
    return numbered(placed, ["shard"], ["id", "text_crc32"]).select(F.col("id").alias(id_col), "size", "text_crc32", "shard", F.col("place").alias("slot"))
