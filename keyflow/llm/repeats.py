"""Removal of passages that repeat across documents, word for word.

Every window of ``length`` words that also starts in a document with a smaller
id is removed.  Windows are found level by level: short ones that occur in two
documents are extended to twice their length, to either side, and only those
that repeat again go on.  Whole windows are compared only where a half of one
has survived.

The first level doesn't need every position.  Each document keeps the short
windows whose hash is the smallest within some whole window; equal passages
keep the same ones, so every repeated window holds a kept one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
import xxhash

from keyflow.llm.tables import table, written

#: Hashes with more than one part in so many of all windows are looked up where the windows are.
FREQUENT = 1000

_BASE = 0x9E3779B97F4A7C15
_MIX = np.uint64(0xD6E8FEB86659FD93)


def words_of(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text: runs of anything but ASCII white space."""
    return (text or b"").split()


class WindowHashes:
    """64-bit hashes of all windows of a word sequence, of any length."""

    def __init__(self, words: list[bytes]):
        digest = xxhash.xxh64_intdigest
        values = np.fromiter(map(digest, words), np.uint64, len(words))
        self._powers = np.full(len(words) + 1, _BASE, np.uint64)
        self._back = np.full(len(words) + 1, pow(_BASE, -1, 1 << 64), np.uint64)
        for powers in (self._powers, self._back):
            powers[0] = 1
            np.multiply.accumulate(powers, out=powers)
        self._sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(values * self._powers[:-1], out=self._sums[1:])

    def at(self, starts: np.ndarray, length: int) -> np.ndarray:
        raw = (self._sums[starts + length] - self._sums[starts]) * self._back[starts]
        raw = (raw ^ (raw >> np.uint64(32))) * _MIX
        return raw ^ (raw >> np.uint64(29))


def sliding(values: np.ndarray, width: int, extreme: np.ufunc) -> np.ndarray:
    """Minimum or maximum of every run of ``width`` values, in time that doesn't depend on it."""
    count = len(values) - width + 1
    padded = np.resize(values, -(-len(values) // width) * width)
    padded[len(values):] = values[-1]
    blocks = padded.reshape(-1, width)
    ahead = extreme.accumulate(blocks, axis=1).ravel()
    behind = extreme.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return extreme(behind[:count], ahead[width - 1:width - 1 + count])


def kept_windows(hashes: np.ndarray, within: int) -> np.ndarray:
    """Positions whose hash is the smallest of some ``within`` consecutive ones."""
    smallest = sliding(hashes, within, np.minimum)
    edge = np.zeros(within - 1, np.uint64)
    # The largest minimum among the runs that hold a position is its own hash only if it won one.
    return np.flatnonzero(sliding(np.concatenate([edge, smallest, edge]), within, np.maximum) == hashes)


def _signed(hashes: np.ndarray) -> pa.Array:
    return pa.array(hashes.view(np.int64))


def _start_level(docs: DataFrame, length: int) -> DataFrame:
    """``hash, doc_id, start, left, right``: kept windows of a quarter of the length, and the
    hashes of the windows twice as long that end or begin with them (null beyond the text)."""
    quarter = length // 4

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.binary())):
                words = words_of(text.as_py())
                if len(words) < length:
                    continue
                hashes = WindowHashes(words)
                short = hashes.at(np.arange(len(words) - quarter + 1), quarter)
                starts = kept_windows(short, length - quarter + 1)
                left, right = starts - quarter, np.minimum(starts, len(words) - 2 * quarter)
                yield pa.RecordBatch.from_arrays([
                    _signed(short[starts]), pa.array(np.full(len(starts), doc_id)), pa.array(starts.astype(np.int32)),
                    pa.array(hashes.at(np.maximum(left, 0), 2 * quarter).view(np.int64), mask=left < 0),
                    pa.array(hashes.at(right, 2 * quarter).view(np.int64), mask=right < starts)],
                    ["hash", "doc_id", "start", "left", "right"])

    return docs.mapInArrow(kept, "hash long, doc_id long, start int, left long, right long")


def _repeated(windows: DataFrame) -> DataFrame:
    """The rows of a written table of windows whose hash several documents have, with the smallest as ``first``.

    A hash may have a large share of all windows.  There are at most ``FREQUENT`` such hashes, so
    they are sent to the windows and not the windows to them.
    """
    counts = written(windows.groupBy("hash").agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("n"))
        .where("first < last").select("hash", "first", "n"), "hashes")
    often = F.col("n") > windows.count() / FREQUENT
    frequent = F.broadcast(counts.where(often).drop("n"))
    others = windows.join(frequent, "hash", "left_anti").join(counts.where(~often).drop("n"), "hash")
    return windows.join(frequent, "hash").unionByName(others)


def repeated_windows(docs: DataFrame, length: int) -> DataFrame:
    """``doc_id, starts``: where windows of ``docs(doc_id, text)`` start that a smaller id has too."""
    quarter = length // 4
    short = _repeated(written(_start_level(docs, length), "windows")).drop("first")
    halves = short.select("doc_id", F.explode(F.array(
        F.struct(F.col("left").alias("hash"), (F.col("start") - quarter).alias("start")),
        F.struct(F.col("right").alias("hash"), "start"))).alias("half")).select("doc_id", "half.*")
    halves = _repeated(written(halves.where("hash IS NOT NULL").distinct(), "halves"))
    near = halves.groupBy("doc_id").agg(F.collect_list("start").alias("halves"))

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, found in zip(*(batch[c] for c in ("doc_id", "text", "halves"))):
                words = words_of(text.cast(pa.binary()).as_py())
                # A window that holds a half starts at most `length - 2 * quarter` words before it.
                change = np.zeros(len(words) + 2, np.int64)
                found = found.values.to_numpy()
                np.add.at(change, np.maximum(found - (length - 2 * quarter), 0), 1)
                np.add.at(change, found + 1, -1)
                starts = np.flatnonzero(np.cumsum(change)[:len(words) - length + 1])
                yield pa.RecordBatch.from_arrays([
                    _signed(WindowHashes(words).at(starts, length)),
                    pa.array(np.full(len(starts), doc_id.as_py())), pa.array(starts.astype(np.int32))],
                    ["hash", "doc_id", "start"])

    windows = written(docs.join(near, "doc_id").mapInArrow(whole, "hash long, doc_id long, start int"), "windows")
    return _repeated(windows).where("first < doc_id").groupBy("doc_id").agg(F.collect_list("start").alias("starts"))


def remove_repeats(docs: DataFrame, length: int = 50) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` for every row of ``docs(doc_id, text)``.

    ``kept`` has the words that no repeated window of ``length`` words
    covers, joined by one space.  Null texts have no words; texts shorter than
    a window lose none.  The document with the smallest id keeps a passage.
    ``doc_id`` must be unique and not null.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    # Copies of a whole text lose every window to its first document, so only that one is searched.
    digests = written(docs.where("text IS NOT NULL").select("doc_id", F.unhex(F.md5("text")).alias("digest")), "digests")
    first = digests.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = written(digests.join(first, "digest").where("doc_id > first").select("doc_id"), "copies")
    starts = repeated_windows(docs.join(copies, "doc_id", "left_anti"), length)
    marked = (docs.join(starts, "doc_id", "left")
              .join(copies.withColumn("copy", F.lit(True)), "doc_id", "left"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, removed, kept = [], [], []
            for text, found, copy in zip(*(batch[c] for c in ("text", "starts", "copy"))):
                words = words_of(text.cast(pa.binary()).as_py())
                counts.append(len(words))
                if copy.as_py() and len(words) >= length:
                    words = []
                elif found.is_valid:
                    change = np.zeros(len(words) + 1, np.int64)
                    found = found.values.to_numpy()
                    np.add.at(change, found, 1)
                    np.add.at(change, found + length, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(change)[:-1] == 0)]
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array(counts, pa.int64()), pa.array(removed, pa.int64()),
                pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    return marked.mapInArrow(cut, "doc_id long, n_words long, n_removed long, kept string")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words left in every document once passages of 50 words or more that repeat are removed."""
    return remove_repeats(table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
