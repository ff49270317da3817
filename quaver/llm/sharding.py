"""Shards of near-equal bytes over fixed virtual slots.

Records hash into 4,096 slots by their text, so copies share a slot.  A map,
stored with a version number, says which shard holds each slot; it is balanced
by the bytes in each slot.  Rebalancing edits the map, and only the records of
the slots that it moves change their shard.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quaver.llm.stored import store
from quaver.session import work_dir

SLOTS = 4096


@dataclass(frozen=True)
class SlotMap:
    """Shard of each slot, and the texts whose copies are dealt over all slots."""

    version: int
    shards: int
    shard_of: tuple[int, ...]
    spread: tuple[int, ...] = ()

    def rebalanced(self, slot_bytes: dict[int, int], shards: int) -> SlotMap:
        """The next version: moves the fewest heavy slots that even out ``shards`` shards by bytes."""
        fair = sum(slot_bytes.values()) / shards
        load, own = [0] * shards, [[] for _ in range(shards)]
        moving = []
        for slot in sorted(range(SLOTS), key=lambda s: (-slot_bytes.get(s, 0), s)):
            at, size = self.shard_of[slot], slot_bytes.get(slot, 0)
            # Slots without bytes are dealt too, so that later records find them even.
            room = len(own[at]) < -(-SLOTS // shards) if at < shards and not size else at < shards and load[at] + size <= fair
            if room:
                own[at].append(slot)
                load[at] += size
            else:
                moving.append(slot)
        heap = [(load[i], len(own[i]), i) for i in range(shards)]
        heapq.heapify(heap)
        to = list(self.shard_of)
        for slot in moving:
            size, n, at = heapq.heappop(heap)
            to[slot] = at
            heapq.heappush(heap, (size + slot_bytes.get(slot, 0), n + 1, at))
        return SlotMap(self.version + 1, shards, tuple(to), self.spread)

    def save(self, spark: SparkSession, path: str) -> None:
        """Add this version to the table of versions at ``path``."""
        row = [(self.version, self.shards, list(self.shard_of), list(self.spread))]
        spark.createDataFrame(row, _MAP_SCHEMA).coalesce(1).write.mode("append").parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str, version: int | None = None) -> SlotMap:
        """The given version, or the latest."""
        table = spark.read.schema(_MAP_SCHEMA).parquet(path)
        table = table if version is None else table.where(F.col("version") == version)
        row = table.orderBy(F.desc("version")).first()
        return SlotMap(row["version"], row["shards"], tuple(row["shard_of"]), tuple(row["spread"]))


_MAP_SCHEMA = "version int, shards int, shard_of array<int>, spread array<long>"


def record_bytes(text: Column) -> Column:
    """UTF-8 bytes of the text and one for the end of the record; 1 for null."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def slot_of(text_key: Column, id_: Column, spread: tuple[int, ...] = ()) -> Column:
    """Slot of a record: by its text, or by text and id if the text's copies are spread."""
    slot = F.pmod(text_key, F.lit(SLOTS))
    if spread:
        slot = F.when(text_key.isin(list(spread)), F.pmod(F.xxhash64(text_key, id_), F.lit(SLOTS))).otherwise(slot)
    return slot.cast("int")


def balanced_map(records: DataFrame, shards: int) -> SlotMap:
    """First version of the map for ``records`` (columns id, text_key, size).

    A text whose copies hold more than a shard's share of all bytes does not fit in
    one; its copies are dealt over all slots.  There are fewer than ``shards`` such
    texts.
    """

    def slot_bytes(spread: tuple[int, ...] = ()) -> dict[int, int]:
        slot = slot_of(F.col("text_key"), F.col("id"), spread)
        return {r["slot"]: r["bytes"] for r in records.groupBy(slot.alias("slot")).agg(F.sum("size").alias("bytes")).collect()}

    sizes, spread = slot_bytes(), ()
    most = sum(sizes.values()) / shards
    heavy = [s for s, n in sizes.items() if n > most]
    if heavy:
        texts = records.where(slot_of(F.col("text_key"), F.col("id")).isin(heavy)).groupBy("text_key").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"))
        spread = tuple(sorted(r["text_key"] for r in texts.where((F.col("bytes") > most) & (F.col("n") > 1)).collect()))
        sizes = slot_bytes(spread) if spread else sizes
    return SlotMap(0, shards, (shards,) * SLOTS, spread).rebalanced(sizes, shards)


def shard_column(slot: Column, slots: SlotMap) -> Column:
    return F.element_at(F.lit(list(slots.shard_of)), slot + 1)


def _positions(records: DataFrame) -> DataFrame:
    """Number the records of each shard from 0 without gaps.

    Records are cut into small random cells; counts per cell give the offsets,
    so no task orders a whole shard.
    """
    spark = records.sparkSession
    cells = max(1, records.count() // 2000)
    records = records.withColumn("cell", F.pmod(F.xxhash64("id", F.lit("cell")), F.lit(cells)))
    counts = records.groupBy("shard", "cell").agg(F.count("*").alias("n"))
    counts = counts.withColumn("offset", F.sum("n").over(Window.partitionBy("shard").orderBy("cell")) - F.col("n"))
    offsets = store(spark, counts.select("shard", "cell", "offset"), "offsets")
    order = Window.partitionBy("shard", "cell").orderBy("id", "text_key")
    return records.withColumn("place", F.row_number().over(order) - 1).join(offsets, ["shard", "cell"]).withColumn("slot", F.col("offset") + F.col("place"))


def shard_records(docs: DataFrame, shards: int = 8, id_column: str = "doc_id", text_column: str = "text") -> tuple[DataFrame, SlotMap]:
    """Deal all rows into ``shards`` shards of near-equal bytes.

    Returns ``id``, ``size``, ``text_crc32``, ``shard``, ``slot`` (place within
    the shard, from 0) and ``virtual_slot`` for every row, and the slot map.
    Null texts are records of one byte.  Equal texts share a shard unless their
    copies alone hold over half of a shard's share.
    """
    text = F.col(text_column)
    records = docs.select(
        F.col(id_column).alias("id"), record_bytes(text).alias("size"),
        F.crc32(F.coalesce(text, F.lit(""))).alias("text_crc32"), F.xxhash64(text).alias("text_key"),
    )
    records = store(docs.sparkSession, records, "records")
    slots = balanced_map(records, shards)
    records = records.withColumn("virtual_slot", slot_of(F.col("text_key"), F.col("id"), slots.spread))
    placed = _positions(records.withColumn("shard", shard_column(F.col("virtual_slot"), slots)))
    return placed.select("id", "size", "text_crc32", "shard", "slot", "virtual_slot"), slots


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Every document with its size, its shard out of eight and its place there."""
    placed, slots = shard_records(spark.read.parquet(f"{root}/documents.parquet"))
    slots.save(spark, work_dir(spark, "slot-maps"))
    return placed.select(
        F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot",
    )


def with_shards(docs: DataFrame, shards: int = 8, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with a column ``shard`` (replacing one of that name)."""
    text_key = F.xxhash64(F.col(text_column))
    records = docs.select(F.col(id_column).alias("id"), record_bytes(F.col(text_column)).alias("size"), text_key.alias("text_key"))
    slots = balanced_map(store(docs.sparkSession, records, "records"), shards)
    return docs.withColumn("shard", shard_column(slot_of(text_key, F.col(id_column), slots.spread), slots))
