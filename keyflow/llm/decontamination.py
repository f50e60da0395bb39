"""Benchmark items inside documents: MinHash containment search, then exact proof.

An item is short and a document may be very long, so the item's share of the
document's own signature vanishes.  Only items are sketched: those of similar
size form a partition, and each item keeps its minimal shingle hashes, as many
as its partition needs for the containment sought.  A document that holds an
item to that degree cannot miss all of them, whatever its length.  Candidates
are confirmed by comparing the shingles themselves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.llm.tables import table, written

#: A table of item shingles is sent to every task up to this many rows (some 20 bytes each for hashes).
BROADCAST_ROWS = 500_000


def _with_words(df: DataFrame) -> DataFrame:
    return df.withColumn("words", F.filter(F.split(F.lower("text"), r"[\x20\x09-\x0D]+"), lambda w: w != ""))


def _shingles(width: int, joined) -> Column:
    """``joined`` over every run of ``width`` consecutive ``words``, in order."""
    every = F.transform("words", lambda w, i: joined(w, *(F.get("words", i + j) for j in range(1, width))))
    return F.slice(every, F.lit(1), F.greatest(F.size("words") - (width - 1), F.lit(0)))


def _text_shingles(width: int) -> Column:
    return F.array_distinct(_shingles(width, lambda *words: F.concat_ws(" ", *words)))


def _sent(small: DataFrame) -> DataFrame:
    """``small`` marked for broadcast if it is proven small; else the join shuffles both sides."""
    return F.broadcast(small) if small.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else small


def find_benchmark_items(docs: DataFrame, items: DataFrame, width: int = 5, least: float = 0.8) -> DataFrame:
    """``doc_id, item_id, containment``: items of which a document holds enough.

    ``containment`` is the share of an item's distinct shingles (``width``
    lower-cased words) that ``docs(doc_id, text)`` holds, at least ``least``.
    Items with fewer words than a shingle have none and match nothing, as do
    null texts.  Items that share a text are found each; rows of a document
    that repeat its id count as one document.
    """
    texts = items.where("text IS NOT NULL").select("text").distinct()
    shingled = (_with_words(texts).select("text", F.explode(_text_shingles(width)).alias("shingle"))
                .withColumn("n", F.count("*").over(Window.partitionBy("text")))
                .select(F.xxhash64("text").alias("item"), "n", "shingle",
                        F.xxhash64(F.split("shingle", " ")).alias("hash")))
    shingled = written(shingled, "item-shingles")
    # Items of 2^s to 2^(s+1) - 1 shingles form partition s. One more minimum than an
    # item of that partition may lack leaves at least one in every document sought.
    largest = F.pow(F.lit(2), F.floor(F.log2("n")) + 1) - 1
    spare = lambda n: F.floor(n * (1 - least) + 1e-9)
    order = Window.partitionBy("item").orderBy("hash", "shingle")
    sketches = (shingled.withColumn("place", F.row_number().over(order))
                .withColumn("kept", F.least(spare(largest) + 1, F.col("n")))
                .where("place <= kept")
                .select("item", "hash", (F.col("kept") - spare(F.col("n"))).alias("needed")))
    sketches = written(sketches, "item-sketches")

    hashes = (_with_words(docs.select(F.col("doc_id").cast("long"), "text"))
              .select("doc_id", F.explode(_shingles(width, lambda *words: F.xxhash64(F.array(*words)))).alias("hash")))
    candidates = written(
        hashes.join(_sent(sketches), "hash").distinct()
        .groupBy("doc_id", "item").agg(F.count("*").alias("met"), F.first("needed").alias("needed"))
        .where("met >= needed").select("doc_id", "item"), "candidates")
    # Only candidate documents are read a second time, for the exact shingles.
    suspects = docs.select(F.col("doc_id").cast("long"), "text").join(
        candidates.select("doc_id").distinct(), "doc_id", "left_semi")
    proven = (_with_words(suspects).select("doc_id", F.explode(_text_shingles(width)).alias("shingle"))
              .join(_sent(shingled.select("item", "n", "shingle")), "shingle").distinct()
              .join(candidates, ["doc_id", "item"])
              .groupBy("doc_id", "item").agg((F.count("*") / F.first("n")).alias("containment"))
              .where(F.col("containment") >= least - 1e-9))
    named = items.select("item_id", F.xxhash64("text").alias("item")).where("text IS NOT NULL").distinct()
    return proven.join(named, "item").select("doc_id", "item_id", "containment")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items held by documents: shingles of five words, containment 0.8 or more."""
    return find_benchmark_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
