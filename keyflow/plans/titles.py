"""Database titles: incremental copy, search-index documents, Avro table.

The titles table grows by serial id.  The copy job reads the highest id the
target index holds, pulls only newer rows and appends them as bulk index
lines.  The table is also kept as Avro files keyed by id and read back as
a latest-value table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators.changelog import latest_per_key
from keyflow.schemas import TITLES
from keyflow.session import new_work_path
from keyflow.sources.avro import avro_schema, read_avro, write_avro
from keyflow.sources.tables import (append_to_index, highest_id, index_documents, indexed_documents, rows_after,
                                    write_changes)
from keyflow.sources.topics import load

#: Search index the titles are written to.
TITLES_INDEX = "titles"


def incremental_pull(titles: DataFrame, mark: int | None) -> DataFrame:
    """Rows above ``mark`` with ``next_mark``, the highest id returned."""
    next_mark = highest_id(rows_after(titles, mark))
    rows = rows_after(titles, mark, upper=next_mark).select("id", "title")
    return rows.withColumn("next_mark", F.lit(next_mark).cast("bigint"))


def titles_incremental_pull(spark: SparkSession, folder: str) -> DataFrame:
    """A first pull with no mark: every title, with the mark for the next pull."""
    return incremental_pull(load(spark, folder, "titles"), None)


def titles_index_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Bulk action and document lines for every title, keyed by ``id``."""
    return index_documents(load(spark, folder, "titles").select("id", "title"), TITLES_INDEX)


def copy_titles_to_index(spark: SparkSession, titles: DataFrame, index_path: str) -> DataFrame:
    """The database-to-index job: append titles newer than the index holds."""
    return append_to_index(spark, titles.select("id", "title"), index_path, TITLES_INDEX)


def after_edits(titles: DataFrame, edits: DataFrame) -> DataFrame:
    """The titles table after all changes in its log, in the order of ``edit_id``."""
    last = edits.groupBy("id").agg(F.max_by(F.struct("deleted", "title"), "edit_id").alias("_last"))
    return (titles.select("id", "title").join(last, "id", "full").where("_last IS NULL OR NOT _last.deleted")
            .select("id", F.when(F.col("_last").isNull(), F.col("title")).otherwise(F.col("_last.title")).alias("title")))


def sync_titles_index(spark: SparkSession, table: DataFrame, index_path: str) -> DataFrame:
    """Bring the index to the state of ``table(id, title)``; returns what had to change.

    Returns ``id``, ``action`` (``index`` or ``delete``), ``title`` and ``missed``: whether a copy of newer ids
    alone would have left the document wrong.  Only these documents are written, so a rerun writes nothing.
    """
    documents = indexed_documents(spark, index_path, TITLES)
    mark = highest_id(documents)
    both = table.select("id", "title", F.lit(True).alias("_kept")).join(
        documents.select("id", F.col("title").alias("_indexed"), F.lit(True).alias("_held")), "id", "full")
    wrong = F.col("_kept").isNull() | F.col("_held").isNull() | ~F.col("title").eqNullSafe(F.col("_indexed"))
    action = F.when(F.col("_kept"), "index").otherwise("delete")
    newer = F.col("_kept").isNotNull() & (F.lit(True) if mark is None else F.col("id") > mark)
    # Written first: once the index has changed, the same comparison would find nothing.
    path = new_work_path(spark, "index-changes")
    both.where(wrong).select("id", action.alias("action"), "title", (~newer).alias("missed")).write.parquet(path)
    changed = spark.read.parquet(path)
    if not changed.isEmpty():
        write_changes(changed.drop("missed"), TITLES_INDEX, index_path)
    return changed


def keep_as_avro_table(spark: SparkSession, titles: DataFrame, path: str) -> DataFrame:
    """Write titles as Avro files, read them back as the latest title per id."""
    write_avro(titles.select("id", "title"), path, avro_schema("Title", TITLES, "keyflow.titles"))
    return latest_titles(read_avro(spark, path, TITLES))


def latest_titles(titles: DataFrame) -> DataFrame:
    """One row per id (the table's primary key)."""
    return latest_per_key(titles.withColumn("_one", F.lit(0)), "id", ["_one"], ["title"],
                          F.lit(False))


def titles_avro_table(spark: SparkSession, folder: str) -> DataFrame:
    """Titles round-tripped through an Avro-valued table in the work folder."""
    return keep_as_avro_table(spark, load(spark, folder, "titles"),
                              new_work_path(spark, "titles_avro"))


# --- SQL (DuckDB) stating what the queries return ------------------------------

TITLES_INCREMENTAL_PULL_SQL = """
SELECT id, title, max(id) OVER () AS next_mark FROM titles"""

TITLES_INDEX_SYNC_SQL = """
WITH last AS (SELECT id, arg_max({'deleted': deleted, 'title': title}, edit_id) AS e FROM title_edits GROUP BY id)
SELECT id, CASE WHEN e.deleted THEN 'delete' ELSE 'index' END AS action,
       CASE WHEN NOT e.deleted THEN e.title END AS title,
       e.deleted OR id <= (SELECT max(id) FROM titles) AS missed
FROM last LEFT JOIN (SELECT id, title, true AS held FROM titles) t USING (id)
WHERE CASE WHEN e.deleted THEN held ELSE held IS NULL OR e.title IS DISTINCT FROM t.title END"""

TITLES_AVRO_TABLE_SQL = """
SELECT id, title FROM titles"""
