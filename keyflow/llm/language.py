"""Language identification with one Bloom filter per language, read together.

Each language owns a Bloom filter of its typical character n-grams.  The
filters are stored bit-sliced: a slot of the table holds one bit per
language, so two look-ups joined by AND give all languages that contain an
n-gram.  A text's count for a language is the number of its n-grams that the
language contains, less what its filter would report by chance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from keyflow.llm.tables import sample_ids, table

#: Labelled texts per language that the filters are built from, and n-grams kept for each.
TEXTS_PER_LANGUAGE = 1500
GRAMS_PER_LANGUAGE = 30_000
#: A language contains an n-gram if it is at least this share as frequent there as anywhere.
LEAST_RATIO = 0.2
#: Slots of the table, as a power of two.
SLOT_BITS = 18
UNKNOWN = "und"

_PIECE = 1 << 20
# After lower-casing, a-z and the bytes of non-ASCII characters stay; the rest separates words.
_BYTES = np.array([b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256)], np.uint8)
_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)


def grams(text: str) -> Iterator[np.ndarray]:
    """The four-byte n-grams of a whole text as numbers, in pieces of bounded size."""
    data = np.frombuffer(f" {text.lower()} ".encode("utf-8", "replace"), np.uint8)
    for start in range(0, len(data), _PIECE):
        piece = _BYTES[data[start:start + _PIECE + 3]]
        blank = piece == 32
        keep = np.ones(len(piece), bool)
        keep[1:] = ~(blank[1:] & blank[:-1])
        wide = piece[keep].astype(np.uint32)
        if len(wide) >= 4:
            yield (wide[:-3] << 24) | (wide[1:-2] << 16) | (wide[2:-1] << 8) | wide[3:]


def _slots(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mixed = codes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    shift = np.uint64(64 - SLOT_BITS)
    return mixed >> shift, (mixed << np.uint64(SLOT_BITS)) >> shift


@dataclass(frozen=True)
class LanguageFilters:
    """The learned languages and their bit-sliced filters, eight languages to a plane."""

    languages: list[str]
    planes: np.ndarray
    chance: np.ndarray

    @classmethod
    def build(cls, members: dict[str, list[int]]) -> LanguageFilters:
        languages = sorted(members)
        planes = np.zeros((-(-len(languages) // 8), 1 << SLOT_BITS), np.uint8)
        chance = np.zeros(len(languages))
        for i, language in enumerate(languages):
            bit = np.uint8(1 << i % 8)
            for slot in _slots(np.array(members[language], np.uint64)):
                planes[i // 8][slot] |= bit
            chance[i] = np.mean(planes[i // 8] & bit > 0) ** 2
        return cls(languages, planes, chance)

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language with most n-grams, and the share of all n-grams that it contains."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0
        total, counts = 0, np.zeros(8 * len(self.planes), np.int64)
        for codes in grams(text):
            first, second = _slots(codes)
            total += len(codes)
            for i, plane in enumerate(self.planes):
                counts[8 * i:8 * i + 8] += np.bincount(plane[first] & plane[second], minlength=256) @ _BITS
        share = (counts[:len(self.languages)] / max(total, 1) - self.chance) / (1 - self.chance)
        best = int(np.argmax(share))
        return self.languages[best], float(np.clip(share[best], 0, 1))


def _count_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts: dict[str, list[np.ndarray]] = {}
        for language, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            texts.setdefault(language, []).extend(grams(text))
        for language, codes in texts.items():
            if codes:
                gram, n = np.unique(np.concatenate(codes), return_counts=True)
                yield pa.RecordBatch.from_pydict({
                    "lang": pa.array([language] * len(gram)), "gram": gram.astype(np.int64), "n": n})


def learn_languages(labelled: DataFrame) -> LanguageFilters:
    """Build the filters from the columns ``doc_id``, ``text`` and ``lang``.

    Reads ``TEXTS_PER_LANGUAGE`` texts of each language, those with the
    smallest hash of their id.  Rows without text or language teach nothing;
    without any labelled row, every text is predicted as unknown.
    """
    # At most TEXTS_PER_LANGUAGE ids for each language.
    chosen = (labelled.select("doc_id", "text").where("text IS NOT NULL")
              .join(F.broadcast(sample_ids(labelled, "lang", TEXTS_PER_LANGUAGE)), "doc_id").select("text", "lang"))
    counts = (chosen.mapInArrow(_count_grams, "lang string, gram long, n long")
              .groupBy("lang", "gram").agg(F.sum("n").alias("n")))
    share = counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("lang")))
    typical = (share.withColumn("most", F.max("share").over(Window.partitionBy("gram")))
               .where((F.col("share") >= LEAST_RATIO * F.col("most")) & (F.col("n") > 1))
               .withColumn("place", F.row_number().over(
                   Window.partitionBy("lang").orderBy(F.desc("n"), "gram")))
               .where(F.col("place") <= GRAMS_PER_LANGUAGE))
    # At most GRAMS_PER_LANGUAGE numbers for each language.
    rows = typical.groupBy("lang").agg(F.collect_list("gram").alias("grams")).collect()
    return LanguageFilters.build({r["lang"]: r["grams"] for r in rows})


def predict_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row, from its whole text alone.

    ``lang_pred`` is ``und`` with score 0 where the text is null or has no
    letter.  Equal scores go to the language that sorts first.
    """
    shared = docs.sparkSession.sparkContext.broadcast(filters)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            found = [known.predict(text.as_py()) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([
                batch["doc_id"], pa.array([f[0] for f in found], pa.string()),
                pa.array([f[1] for f in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double")


def language_of(spark: SparkSession, filters: LanguageFilters):
    """The predicted language as a function of a text column, for use in a filter."""
    shared = spark.sparkContext.broadcast(filters)

    @F.pandas_udf(StringType())
    def language(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: shared.value.predict(text)[0])

    return language


def held_out(parts: int, part: int):
    """Whether a document is kept from learning: CRC-32 of its id as text, by remainder."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == part


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from four fifths of the labelled ones."""
    docs = table(spark, folder, "documents")
    filters = learn_languages(docs.where(~held_out(5, 0)))
    return predict_languages(docs, filters).select(
        "doc_id", held_out(5, 0).alias("held_out"), "lang_pred", "score")
