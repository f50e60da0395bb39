"""Shards of even size through a fixed number of slots.

Every record belongs to one of a few thousand slots for good, by the hash of
its id and text.  A small table says which shard holds each slot.  When sizes or
the number of shards change, a new version of that table moves as few slots
as it takes to even out the shards; records of all other slots stay where
they are, and earlier versions stay readable.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.llm.tables import table, written
from keyflow.session import new_work_path

#: Slots of a corpus. Fixed: another number would move every record.
SLOTS = 4096
#: What a record takes besides its text.
RECORD_BYTES = 8
#: Shards whose sizes differ by less than this share of the mean are even enough to leave alone.
EVEN = 0.001
#: Wanted rows in one task when records are numbered.
ROWS = 1_000_000

MAP = "slot int, shard int, bytes long"


def place_slots(sizes: Mapping[int, int], shards: int, held: Mapping[int, int] = {}) -> dict[int, int]:
    """The shard of each of the ``SLOTS`` slots, evened out by the slots' ``sizes``.

    Slots stay in the shard that ``held`` names while that shard exists.  Then slots
    move from the fullest shard to the emptiest, each time the one that evens the two
    out best, until the shards are ``EVEN`` or no single move helps.
    """
    loads = dict.fromkeys(range(shards), 0)
    inside: dict[int, set[int]] = {shard: set() for shard in loads}

    def put(slot: int, shard: int) -> None:
        inside[shard].add(slot)
        loads[shard] += sizes.get(slot, 0)

    free = [slot for slot in range(SLOTS) if held.get(slot) not in loads]
    for slot, shard in held.items():
        if shard in loads:
            put(slot, shard)
    order = [(load, len(inside[shard]), shard) for shard, load in loads.items()]
    heapq.heapify(order)
    for slot in sorted(free, key=lambda slot: (-sizes.get(slot, 0), slot)):
        shard = heapq.heappop(order)[2]
        put(slot, shard)
        heapq.heappush(order, (loads[shard], len(inside[shard]), shard))
    while True:
        full, empty = max(loads, key=lambda s: (loads[s], -s)), min(loads, key=lambda s: (loads[s], s))
        gap = loads[full] - loads[empty]
        movable = [slot for slot in inside[full] if 0 < sizes.get(slot, 0) < gap]
        if not movable or gap * shards <= EVEN * sum(loads.values()):
            return {slot: shard for shard, slots in inside.items() for slot in slots}
        slot = min(movable, key=lambda slot: (abs(2 * sizes[slot] - gap), slot))
        inside[full].remove(slot)
        loads[full] -= sizes[slot]
        put(slot, empty)


def read_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    """Version ``version`` of the slot map in folder ``path``: ``slot, shard, bytes``."""
    return spark.read.schema(MAP).parquet(f"{path}/version={version}")


def write_map(records: DataFrame, shards: int, path: str, version: int) -> DataFrame:
    """Write version ``version`` of the slot map for ``records(slot, size)``, and read it back.

    Versions count from 1; each but the first goes on from the one before.  Only sums
    by slot, at most ``SLOTS`` of them, leave the tasks.
    """
    spark = records.sparkSession
    sizes = {row["slot"]: row["bytes"] for row in records.groupBy("slot").agg(F.sum("size").alias("bytes")).collect()}
    held = {row["slot"]: row["shard"] for row in read_map(spark, path, version - 1).collect()} if version > 1 else {}
    rows = [(slot, shard, sizes.get(slot, 0)) for slot, shard in sorted(place_slots(sizes, shards, held).items())]
    spark.createDataFrame(rows, MAP).coalesce(1).write.parquet(f"{path}/version={version}")
    return read_map(spark, path, version)


def slotted(docs: DataFrame) -> DataFrame:
    """``doc_id, size, text_crc32, slot, mark`` for every row of ``docs(doc_id, text)``.

    ``size`` is in bytes with ``RECORD_BYTES`` for the record itself; a null text counts
    as empty.  ``mark`` is the whole hash behind the slot.
    """
    text = F.coalesce("text", F.lit(""))
    mark = F.xxhash64("doc_id", text)
    return docs.select("doc_id", (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"),
                       F.pmod(mark, F.lit(SLOTS)).cast("int").alias("slot"), mark.alias("mark"))


def sharded(records: DataFrame, slot_map: DataFrame) -> DataFrame:
    """``records``, as :func:`slotted` gives them, with their ``shard`` and their ``place`` in it from 0.

    Records are numbered slot by slot and by hash, in parts of about ``ROWS`` rows; equal
    rows can't be parted.
    """
    parts = 1 + records.count() // (SLOTS * ROWS)
    # The hash above the bits that choose the slot.
    part = F.pmod(F.floor(F.col("mark") / SLOTS), F.lit(parts)).cast("int")
    records = records.join(F.broadcast(slot_map.select("slot", "shard")), "slot").withColumn("part", part)
    before = Window.partitionBy("shard").orderBy("slot", "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (records.groupBy("shard", "slot", "part").agg(F.count("*").alias("n"))
              .select("slot", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    inside = Window.partitionBy("slot", "part").orderBy("mark", "doc_id", "text_crc32")
    return (records.withColumn("number", F.row_number().over(inside) - 1).join(starts, ["slot", "part"])
            .withColumn("place", F.col("start") + F.col("number")).drop("part", "start", "number", "mark"))


def document_shards(spark: SparkSession, folder: str, shards: int = 24) -> DataFrame:
    """All documents in shards of near equal size in bytes.

    ``slot`` is the document's place in its shard and ``virtual_slot`` the slot of the map.
    """
    records = written(slotted(table(spark, folder, "documents")), "records")
    slot_map = write_map(records, shards, new_work_path(spark, "slot-map"), 1)
    return sharded(records, slot_map).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), F.col("slot").alias("virtual_slot"))
