"""Shards through slots: even sizes, gapless places, and few moves between versions."""

from __future__ import annotations

import random
import zlib

from keyflow.llm import sharding

DOCS = "doc_id long, text string, shard int, slot int, part int"


def test_every_document_gets_a_place(spark, scratch, monkeypatch):
    monkeypatch.setattr(sharding, "SLOTS", 32)
    monkeypatch.setattr(sharding, "ROWS", 10)
    rng = random.Random(1)
    texts = [None, "", "Größe", "x" * 3000] + ["word " * rng.randint(1, 40) for _ in range(600)] + ["same"] * 300
    docs = [(i if i % 50 else None, text, 9, 9, 9) for i, text in enumerate(texts)] + [(5, "word", 9, 9, 9)] * 3
    records = sharding.slotted(spark.createDataFrame(docs, DOCS).select("doc_id", "text")).persist()
    slot_map = sharding.write_map(records, 4, f"{scratch}/map", 1)
    rows = sharding.sharded(records, slot_map).collect()
    want = sorted(((i, len((t or "").encode()) + 8, zlib.crc32((t or "").encode())) for i, t, *_ in docs), key=repr)
    assert sorted(((r.doc_id, r["size"], r.text_crc32) for r in rows), key=repr) == want
    for shard in range(4):
        places = sorted(r.place for r in rows if r.shard == shard)
        assert places == list(range(len(places))) and places
    held = {}
    for row in rows:
        assert held.setdefault(row.slot, row.shard) == row.shard
    sizes = [sum(r["size"] for r in rows if r.shard == shard) for shard in range(4)]
    assert max(sizes) - min(sizes) <= 0.05 * sum(sizes)


def test_no_documents(spark, scratch):
    records = sharding.slotted(spark.createDataFrame([], "doc_id long, text string"))
    assert sharding.sharded(records, sharding.write_map(records, 3, f"{scratch}/none", 1)).count() == 0


def test_versions_move_few_slots(spark, scratch):
    rng = random.Random(2)
    sizes = [(slot, rng.randint(100, 1000)) for slot in range(sharding.SLOTS)]
    records = spark.createDataFrame(sizes, "slot int, size long")
    path = f"{scratch}/versions"
    shards = lambda slot_map: {row.slot: row.shard for row in slot_map.collect()}
    first = shards(sharding.write_map(records, 10, path, 1))
    grown = shards(sharding.write_map(records, 11, path, 2))
    moved = [slot for slot in first if first[slot] != grown[slot]]
    assert {grown[slot] for slot in moved} == {10} and len(moved) < sharding.SLOTS / 10
    load = [sum(n for slot, n in sizes if grown[slot] == shard) for shard in range(11)]
    assert max(load) - min(load) < 0.01 * max(load)
    # Fewer shards: only the slots of those that are gone must move.
    shrunk = shards(sharding.write_map(records, 9, path, 3))
    assert all(shrunk[slot] == grown[slot] for slot in grown if grown[slot] < 9) and max(shrunk.values()) == 8
    # One slot grows and its shard sheds others.
    bigger = records.withColumn("size", records["size"] + (records["slot"] == 0).cast("long") * 50_000)
    evened = shards(sharding.write_map(bigger, 9, path, 4))
    moved = [slot for slot in shrunk if shrunk[slot] != evened[slot]]
    assert sum(shrunk[slot] == shrunk[0] for slot in moved) > 0.8 * len(moved) and len(moved) < 100
    assert shards(sharding.read_map(spark, path, 1)) == first
