"""Mixing sources to target weights, counted in words.

Documents get hash-random places.  Within a source the places are cut into
ranges, each range is sorted and summed on its own, and the sums of earlier
ranges are added, so that the words before every document are known without
gathering a source.  A source is taken whole as often as its budget allows,
then in order of place until the budget is used up to the word.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.llm.tables import table, written

WORD = r"[^\x20\x09-\x0D]+"
_BLANK = r"\x20\x09-\x0D"


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``source, source_size, number, n, target`` from ``sizes(source, size)``, one row per source.

    Sources in code point order, null last, take the ``weights`` in turn.
    Together they get ``share`` times all words; no source gets over ``most``
    times its own, and what it can't take goes to the others by weight.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    numbered = totals.withColumn("number", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))))
    weighted = numbered.withColumn("weight", F.element_at(
        F.array(*map(F.lit, map(float, weights))), F.pmod(F.col("number") - 1, F.lit(len(weights))) + 1)
    ).withColumn("limit", F.col("source_size") * float(most))
    # Fill the sources that reach their limit first; the level that is left for
    # the others rises with each of them and then falls, so its peak is the answer.
    fill = Window.orderBy(F.col("limit") / F.col("weight"), "number")
    everything = Window.partitionBy()
    before = F.coalesce(F.sum("limit").over(fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    rest = F.sum("weight").over(fill.rowsBetween(0, Window.unboundedFollowing))
    levels = weighted.withColumn("level", (F.sum("source_size").over(everything) * float(share) - before) / rest)
    return levels.withColumn("level", F.max("level").over(everything)).select(
        "source", "source_size", "number", "n", F.least("limit", F.col("level") * F.col("weight")).alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5,
                most: float = 2.0, seed: int = 7, keep: Sequence[str] = ()) -> DataFrame:
    """How many words the mix takes of each row of ``docs(doc_id, source, text)``.

    Returns ``doc_id, size, source_size, target, taken``.  ``taken`` counts
    repeats; summed over a source it equals the rounded target.  Null and
    wordless texts have size 0 and are never taken.  Rows that repeat a
    ``doc_id`` share a place and count each.  Reruns take the same words.
    Columns named in ``keep`` are returned too, and order rows of equal id and size.
    """
    sizes = written(docs.select(
        F.col("doc_id").cast("long"), "source",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 1).alias("place"), *keep), "sizes")
    targets = written(source_targets(sizes, weights, share, most), "targets")
    # As many ranges as rows in a range, so neither step grows faster than the root of a source.
    ranges = F.ceil(F.sqrt("n"))
    placed = (sizes.join(targets, sizes["source"].eqNullSafe(targets["source"])).drop(targets["source"])
              .withColumn("range", F.least(F.floor(F.col("place") / 2.0 ** 63 * ranges), ranges - 1)))
    inside = (Window.partitionBy("number", "range").orderBy("place", "doc_id", "size", *keep)
              .rowsBetween(Window.unboundedPreceding, -1))
    earlier = Window.partitionBy("number").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (placed.groupBy("number", "range").agg(F.sum("size").alias("words"))
              .select("number", "range", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start")))
    budget = F.round("target").cast("long")
    before = F.col("start") + F.coalesce("inside", F.lit(0))
    whole = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - whole * F.col("source_size")
    return (placed.withColumn("inside", F.sum("size").over(inside)).join(starts, ["number", "range"])
            .select("doc_id", *keep, "size", "source_size", "target",
                    (whole * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest - before)))
                    .cast("long").alias("taken")))


def mixed_texts(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the columns of ``docs`` and ``repeat``, a row for each time a text is taken.

    A text of which the budget covers only the first words is cut after them.
    Options are those of :func:`mix_sources`.  Every row counts for itself,
    also where its ``doc_id`` is null or repeated.
    """
    # Row numbers change when the rows are computed again, so they are written with them.
    numbered = written(docs.withColumns({"_hash": F.xxhash64("text"), "_row": F.monotonically_increasing_id()}), "rows")
    taken = mix_sources(numbered, keep=["_hash", "_row"], **options).where("taken > 0").select(
        F.col("_row").alias("_taker"), F.col("size").alias("_size"), F.col("taken").alias("_taken"))
    # Every piece is a word with the white space behind it; white space before the first word is a piece too.
    pieces = F.split("text", f"(?<=[{_BLANK}])(?=[^{_BLANK}])")
    words = F.least(F.col("_size"), F.col("_taken") - F.col("_repeat") * F.col("_size"))
    cut = F.array_join(F.slice(pieces, F.lit(1), (
        words + F.col("text").rlike(f"^[{_BLANK}]").cast("int")).cast("int")), "")
    rows = (numbered.join(taken, F.col("_row") == F.col("_taker"))
            .withColumn("_repeat", F.explode(F.sequence(F.lit(0), F.ceil(F.col("_taken") / F.col("_size")) - 1)))
            .withColumn("_text", F.when(words < F.col("_size"), cut).otherwise(F.col("text"))))
    changed = {"text": F.col("_text"), "n_chars": F.length("_text").cast("long")}
    return rows.select(*(changed.get(c, F.col(c)).alias(c) for c in docs.columns),
                       F.col("_repeat").cast("int").alias("repeat"))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """All documents mixed by source: weights 5, 2, 1 in turn, half as many words again as there are."""
    return mix_sources(table(spark, folder, "documents"))
