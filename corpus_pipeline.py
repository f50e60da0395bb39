"""From raw documents to a training mix, in five stages.

Every stage takes the documents that the one before it kept and is written to
the shared work folder before the next begins.  All but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.decontamination import find_benchmark_items
from keyflow.llm.language import UNKNOWN, language_of, learn_languages
from keyflow.llm.mixing import mixed_texts
from keyflow.llm.near_copies import near_copies
from keyflow.llm.secrets import redacted
from keyflow.llm.tables import table, written


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any language: null and empty texts, and those without a letter.

    Where no document is labelled, no language can be told, and all texts with a letter stay.
    """
    filters = learn_languages(docs)
    if not filters.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    return docs.where(language_of(spark, filters)("text") != UNKNOWN)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.

    Shingles of four words, at most four differing bits.  Rows that repeat an
    id stay or go together.
    """
    copies = written(near_copies(docs, words=4, most=4).where("doc_id <> component_id").select("doc_id"), "copies")
    return docs.join(copies, "doc_id", "left_anti")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    leaks = find_benchmark_items(docs, table(spark, sf_dir, "benchmark"))
    return docs.join(written(leaks.select("doc_id").distinct(), "leaks"), "doc_id", "left_anti")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in texts by a mark; every document stays."""
    return docs.withColumn("text", redacted("text")).withColumn("n_chars", F.length("text").cast("long"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The mix of all sources, a row for each time a document is taken."""
    return mixed_texts(docs)


STAGES = [
    ("language", keep_known_languages),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("mix", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of a corpus folder."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
