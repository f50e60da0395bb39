"""Document fingerprints by Order MinHash, for texts that are edited copies.

A text's k-mers are its pairs of neighbouring words, numbered by occurrence,
so that repeated ones differ.  Hashes place them on a ring with ``SLOTS``
evenly spaced slots; each slot takes the two k-mers that come next on the
ring, puts them in the order of the text and hashes that pair.  Moved or
changed passages change both which k-mers come next and their order, so
agreement of slots falls with the edit distance, not only with the loss of
words.  Even a text of few words fills every slot with an ordered pair.  All
work is done by built-in column functions, one row at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.llm.tables import table, written
from keyflow.operators.prefix import number_bucket, running_last

#: Slots of a fingerprint, as a power of two.
SLOT_BITS = 6
SLOTS = 1 << SLOT_BITS
#: A k-mer is one number: its hash, and its place in the text in the low bits, enough for any array.
PLACE_BITS = 31
#: Behind this many code points a word is cut into single ones, as texts written without spaces need.
LONGEST_WORD = 30
#: Code points that follow each other in a cut word and are hashed together.
CUT_KMER = 5
#: Neighbouring ids that are ordered together.
IDS = 1000

_WORD = r"[^\x20\x09-\x0D]"
_GAPS = r"[\x20\x09-\x0D]+"
# Not between the two halves of a code point outside the basic plane.
_CUTS = rf"{_GAPS}|(?<={_WORD}{{{LONGEST_WORD}}})(?={_WORD})(?![\x{{DC00}}-\x{{DFFF}}])"


def _hash_of(kmer: Column) -> Column:
    return F.shiftright(kmer, PLACE_BITS)


def _place_of(kmer: Column) -> Column:
    return kmer.bitwiseAND(F.lit((1 << PLACE_BITS) - 1))


def _slot_of(kmer: Column) -> Column:
    """The slot whose stretch of the ring a k-mer lies in; it grows with the k-mer."""
    return (F.shiftright(kmer, 64 - SLOT_BITS) + SLOTS // 2).cast("int")


def _kmer(hashed: Column, place: Column) -> Column:
    return F.shiftleft(_hash_of(hashed), PLACE_BITS).bitwiseOR(place.cast("long"))


def with_fingerprint(df: DataFrame, text: str, name: str) -> DataFrame:
    """Add the array ``name``: for each slot, its number and a 16-bit hash of its pair.

    Texts without words, and null texts, have an empty fingerprint.  A text of
    one word has that word in every slot.
    """
    w, s, r = (f"_{step}_{name}" for step in ("words", "sorted", "ranked"))
    trimmed = F.trim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\f\r"))
    long_words = trimmed.rlike(f"{_WORD}{{{LONGEST_WORD + 1}}}")
    df = df.withColumn(w, F.when(long_words, F.split(trimmed, _CUTS)).otherwise(F.split(trimmed, _GAPS)))
    # The last word stands alone, so that it counts too.
    after = lambda i, n: F.get(F.col(w), i + n)
    single = lambda word: F.length(word) == 1
    kmers = F.transform(w, lambda word, i: _kmer(
        F.when(single(word) & single(after(i, 1)), F.xxhash64(word, *(after(i, n) for n in range(1, CUT_KMER))))
        .otherwise(F.xxhash64(word, after(i, 1))), i))
    df = df.withColumn(s, F.when(F.col(w) == F.array(F.lit("")), F.array().cast("array<bigint>"))
                       .otherwise(F.sort_array(kmers)))

    same = lambda i, j: _hash_of(F.get(s, i)).eqNullSafe(_hash_of(F.get(s, j)))
    where = lambda test: F.filter(F.transform(s, lambda _, i: F.when(test(i), i)), lambda i: i.isNotNull())
    before = lambda i: F.when(i > 0, same(i - 1, i)).otherwise(False)
    firsts = F.filter(s, lambda _, i: ~before(i))
    # Runs of equal k-mers: later occurrences get hashes of their own from their number.
    begins = where(lambda i: ~before(i) & same(i, i + 1))
    ends = where(lambda i: before(i) & ~same(i, i + 1))
    later = F.flatten(F.zip_with(begins, ends, lambda begin, end: F.transform(
        F.sequence(begin + 1, end),
        lambda i: _kmer(F.xxhash64(_hash_of(F.get(s, begin)), i - begin), _place_of(F.get(s, i))))))
    df = df.withColumn(r, F.sort_array(F.concat(firsts, later)))

    # Where each stretch in use begins among the k-mers; the slots behind the last of them take the first again.
    count = F.size(r)
    starts = F.filter(F.transform(r, lambda kmer, i: F.when(
        (i == 0) | (_slot_of(kmer) != _slot_of(F.get(r, F.greatest(i - 1, F.lit(0))))), i)), lambda i: i.isNotNull())
    starts = F.when(count > 0, F.concat(starts, F.array(count))).otherwise(starts)

    def slots(i: Column) -> Column:
        a, b = F.get(r, i % count), F.get(r, (i + 1) % count)
        first = F.when(i == 0, 0).otherwise(_slot_of(F.get(r, F.greatest(i - 1, F.lit(0)))) + 1)
        last = F.when(i == count, SLOTS - 1).otherwise(_slot_of(a))
        pair = F.when(_place_of(b) < _place_of(a), F.xxhash64(_hash_of(b), _hash_of(a))).otherwise(
            F.xxhash64(_hash_of(a), _hash_of(b))).bitwiseAND(F.lit(0xFFFF)).cast("int")
        return F.when(first <= last, F.transform(F.sequence(first, last), lambda slot: F.shiftleft(slot, 16).bitwiseOR(pair))
                      ).otherwise(F.array().cast("array<int>"))

    return df.withColumn(name, F.flatten(F.transform(starts, slots))).drop(w, s, r)


def likeness(a: str, b: str) -> Column:
    """Share of the slots on which two fingerprints agree; 1 if both are empty."""
    slots = F.greatest(F.size(a), F.size(b))
    return F.when(slots == 0, 1.0).otherwise(F.size(F.array_intersect(a, b)) / slots)


def as_text(fingerprint: str) -> Column:
    """A fingerprint as text: two hexadecimal digits for each slot and four for its hash."""
    return F.array_join(F.transform(fingerprint, lambda slot: F.lower(F.lpad(F.hex(slot), 6, "0"))), "")


def with_next(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add columns of the document with the next smaller id; the smallest is followed by the largest.

    ``columns`` maps names of ``docs`` to the new names.  Ids that lie close
    together are ordered in one task, at most ``IDS`` of them; each such group
    also gets a copy of the first document of the group behind it.  ``doc_id``
    must be unique; a row without an id gets nulls.
    """
    group = number_bucket("doc_id", IDS)
    firsts = docs.where("doc_id IS NOT NULL").groupBy(group.alias("group")).agg(F.max("doc_id").alias("first"))
    firsts = written(firsts, "first-ids")
    behind = running_last(firsts, [], ["group"], {"behind": F.col("first")}, number_bucket("group", IDS),
                          include_current=False)
    top = firsts.agg(F.max("first").alias("top"))
    guests = written(behind.crossJoin(top).select(
        F.coalesce("behind", "top").alias("doc_id"), F.col("group").alias("_host")), "guests")
    placed = docs.join(guests, "doc_id", "left").withColumn("_group", F.explode(F.array_compact(F.array(
        F.struct(group.alias("group"), F.lit(False).alias("guest")),
        F.when(F.col("_host").isNotNull(), F.struct(F.col("_host").alias("group"), F.lit(True).alias("guest")))))))
    order = Window.partitionBy("_group.group").orderBy("_group.guest", F.desc("doc_id"))
    return (placed.withColumns({new: F.when(F.col("doc_id").isNotNull(), F.lead(old).over(order))
                                for old, new in columns.items()})
            .where("NOT _group.guest").drop("_group", "_host"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are.

    The edited copy has its last third replaced by the first code points of
    the next document, in descending order of id.
    """
    docs = table(spark, folder, "documents").select(
        F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    docs = with_next(with_fingerprint(docs, "text", "own"), {"text": "next_text", "own": "next"})
    n_chars = F.length("text")
    third = F.floor(n_chars / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n_chars - third),
                      F.substring(F.coalesce("next_text", F.lit("")), F.lit(1), third))
    docs = with_fingerprint(docs.withColumn("edited_text", edited), "edited_text", "edited")
    return docs.select(
        "doc_id", n_chars.cast("long").alias("n_chars"), F.sha2("edited_text", 256).alias("edited_sha256"),
        as_text("own").alias("fingerprint"), as_text("edited").alias("edited_fingerprint"),
        likeness("own", "edited").alias("near_edited"), likeness("own", "next").alias("near_next"))
