"""Near-duplicate documents by SimHash, found with a generalised pigeonhole index.

Fingerprints that differ in at most ``t`` of 64 bits must, for any split of
the bits into parts with thresholds whose sum of (threshold + 1) is ``t + 1``,
be within the threshold in at least one part.  The parts hold correlated bits
together, and the thresholds are unequal: dynamic programming picks those with
the least estimated work.  Each fingerprint is filed under its part's bits
with every choice of ``threshold`` bits blanked out; fingerprints that meet
under a key are verified on all 64 bits.  The estimates steer speed only; the
links found are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
import xxhash

from keyflow.llm.components import connected_components
from keyflow.llm.tables import table, written

#: Fingerprints that the work of a threshold is estimated from.
SAMPLE = 4000
#: Relative cost of filing a fingerprint under one key, and of verifying one pair.
FILE_COST, PAIR_COST = 20.0, 1.0
#: Runs of fingerprints under one key up to this length are compared by shifting the column.
SHORT_RUN = 8

_SEED = 42
_BLOCK = 1 << 16


def simhash(text: bytes | None, words: int) -> int:
    """SimHash of a UTF-8 text: a bit is set if over half of the shingles' XXH64 have it.

    Shingles are ``words`` consecutive words, A-Z lower-cased; a shorter text
    is one shingle, and a text without words has fingerprint 0.
    """
    tokens = (text or b"").lower().split()
    if not tokens:
        return 0
    shingles = (map(b" ".join, zip(*(tokens[i:] for i in range(words)))) if len(tokens) >= words
                else iter([b" ".join(tokens)]))
    total, ones = max(1, len(tokens) - words + 1), np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    hashes = (digest(s, _SEED) for s in shingles)
    for start in range(0, total, _BLOCK):
        block = np.fromiter(hashes, np.uint64, min(_BLOCK, total - start))
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, bits``: the SimHash of every whole text, as a signed 64-bit number."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].cast(pa.binary())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([simhash(t.as_py(), words) for t in texts], pa.int64())],
                ["doc_id", "bits"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(hashed, "doc_id long, bits long")


def group_bits(bits: np.ndarray, parts: int) -> list[list[int]]:
    """Split the 64 bit positions into parts of even size that hold correlated bits together."""
    columns = np.unpackbits(bits.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(float)
    columns -= columns.mean(0)
    spread = np.sqrt((columns ** 2).sum(0)) + 1e-9
    tied = np.abs(columns.T @ columns / np.outer(spread, spread))
    free, groups = list(range(64)), []
    for part in range(parts):
        size = len(free) // (parts - part)
        group = [free.pop(0)]
        while len(group) < size:
            group.append(free.pop(int(np.argmax(tied[np.ix_(group, free)].sum(0)))))
        groups.append(group)
    return groups


def plan_index(bits: np.ndarray, rows: int, most: int) -> list[tuple[list[int], int]]:
    """Parts and thresholds with the least estimated work to link ``rows`` fingerprints.

    ``bits`` is a sample of distinct fingerprints.  For each number of parts,
    dynamic programming spends the budget of ``most + 1`` on the parts; a part
    that gets none is not filed at all.
    """
    if len(bits) < 2:
        return [(list(range(64)), most)]
    left, right = bits[:len(bits) // 2], bits[len(bits) // 2:2 * (len(bits) // 2)]
    pairs = np.concatenate([left ^ np.roll(right, s) for s in range(min(len(left), 500))])
    plans = []
    for parts in range(1, most + 2):
        groups = group_bits(bits, parts)
        best: dict[int, tuple[float, list]] = {0: (0.0, [])}
        for group in groups:
            apart = np.bitwise_count(pairs & np.uint64(sum(1 << b for b in group)))
            cost = [0.0]
            for t in range(min(most, len(group)) + 1):
                # At least the rate of evenly spread bits, where the sample holds no such pair.
                rate = max(np.mean(apart <= t), sum(comb(len(group), i) for i in range(t + 1)) / 2 ** len(group))
                cost.append(FILE_COST * rows * comb(len(group), t) + PAIR_COST * rate * rows ** 2 / 2)
            step: dict[int, tuple[float, list]] = {}
            for spent, (so_far, chosen) in best.items():
                for share, extra in enumerate(cost):
                    total = spent + share
                    if total <= most + 1 and (total not in step or so_far + extra < step[total][0]):
                        step[total] = (so_far + extra, chosen + ([(group, share - 1)] if share else []))
            best = step
        plans.append(best[most + 1])
    return min(plans, key=lambda p: p[0])[1]


def file_keys(bits: np.ndarray, plan: list[tuple[list[int], int]]) -> Iterator[tuple[int, np.ndarray]]:
    """For each key that fingerprints are filed under: its number, and the bits that count in it."""
    number = 0
    for group, threshold in plan:
        whole = sum(1 << b for b in group)
        for blanked in combinations(group, threshold):
            yield number, bits & np.uint64(whole - sum(1 << b for b in blanked))
            number += 1


def link_run(bits: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect a run of fingerprints as all its links within ``most`` bits would.

    Walks from each reached fingerprint to those not reached yet, so a dense
    group costs about its size and gives one link for each member.
    """
    waiting = bits
    while len(waiting):
        queue, waiting = [waiting[:1]], waiting[1:]
        while queue and len(waiting):
            near = queue.pop()
            for one in near:
                close = np.bitwise_count(waiting ^ one) <= most
                if close.any():
                    found, waiting = waiting[close], waiting[~close]
                    queue.append(found)
                    yield np.full(len(found), one), found


def find_links(keys: np.ndarray, bits: np.ndarray, most: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links within ``most`` bits among fingerprints that share a key; equal keys are adjacent."""
    starts = np.flatnonzero(np.r_[True, np.any(keys[1:] != keys[:-1], axis=1)])
    lengths = np.diff(np.r_[starts, len(bits)])
    run = np.repeat(np.arange(len(starts)), lengths)
    short = np.repeat(lengths <= SHORT_RUN, lengths)
    for shift in range(1, min(SHORT_RUN, int(lengths.max(initial=0)))):
        here = np.flatnonzero((run[shift:] == run[:-shift]) & short[shift:])
        here = here[np.bitwise_count(bits[here] ^ bits[here + shift]) <= most]
        if len(here):
            yield bits[here], bits[here + shift]
    for i in np.flatnonzero(lengths > SHORT_RUN):
        yield from link_run(bits[starts[i]:starts[i] + lengths[i]], most)


def link_fingerprints(distinct: DataFrame, most: int) -> DataFrame:
    """``a, b``: links that join distinct fingerprints ``bits`` within ``most`` differing bits.

    Any two fingerprints within ``most`` bits are connected by the links,
    directly or through others.
    """
    sample = distinct.orderBy(F.xxhash64("bits"), "bits").limit(SAMPLE).toPandas()["bits"].to_numpy(np.int64)
    plan = plan_index(sample.view(np.uint64), distinct.count(), most)

    def filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch["bits"].to_numpy(zero_copy_only=False)
            for number, key in file_keys(bits.view(np.uint64), plan):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(bits), number, np.int32)), pa.array(key.view(np.int64)), pa.array(bits)],
                    ["number", "key", "bits"])

    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, bits = np.empty((0, 2), np.int64), np.empty(0, np.uint64)

        def linked(keys, bits):
            for a, b in find_links(keys, bits, most):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            number, key, more = (batch[c].to_numpy(zero_copy_only=False) for c in ("number", "key", "bits"))
            keys = np.concatenate([keys, np.column_stack([number.astype(np.int64), key])])
            bits = np.concatenate([bits, more.view(np.uint64)])
            # The last key may go on in the next batch.
            other = np.flatnonzero(np.any(keys != keys[-1:], axis=1))
            if len(other):
                end = other[-1] + 1
                yield from linked(keys[:end], bits[:end])
                keys, bits = keys[end:], bits[end:]
        if len(bits):
            yield from linked(keys, bits)

    return (distinct.select("bits").mapInArrow(filed, "number int, key long, bits long")
            .repartition("number", "key").sortWithinPartitions("number", "key")
            .mapInArrow(verified, "a long, b long"))


def near_copies(docs: DataFrame, words: int, most: int) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``docs(doc_id, text)``.

    ``fingerprint`` is the SimHash over shingles of ``words`` words in
    hexadecimal, ``component_id`` the smallest ``doc_id`` reachable over
    fingerprints that differ in at most ``most`` bits.  Null and empty texts
    share fingerprint 0.  Rows that repeat a ``doc_id`` are kept as they are.
    """
    prints = written(fingerprints(docs, words), "fingerprints")
    first = written(prints.groupBy("bits").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    groups = connected_components(link_fingerprints(first, most))
    named = first.join(groups.withColumnRenamed("node", "bits"), "bits")
    smallest = named.groupBy("component").agg(F.min("first").alias("smallest"))
    moved = named.join(smallest, "component").select("bits", "smallest")
    known = first.join(moved, "bits", "left").select("bits", F.coalesce("smallest", "first").alias("component_id"))
    return prints.join(known, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def document_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near-copy groups of all documents: shingles of four words, at most four differing bits."""
    return near_copies(table(spark, folder, "documents"), words=4, most=4)
