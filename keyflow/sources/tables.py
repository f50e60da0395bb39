"""Database tables: incremental pulls by a growing id, and bulk index documents.

An incremental pull copies only rows whose id exceeds the highest id the
target already holds.  Updates and deletes of older rows are not seen, by
design: the id is the only change marker.  The mark is read from the target
itself, so a rerun with nothing new appends nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def rows_after(table: DataFrame, mark: int | None, id_col: str = "id",
               upper: int | None = None) -> DataFrame:
    """Rows whose id exceeds ``mark``, up to ``upper`` (no bound where one is None).

    A live table answers every pass anew.  A pull therefore fixes ``upper``
    before it reads, and rows that arrive meanwhile are left to the next one.
    """
    if mark is not None:
        table = table.where(F.col(id_col) > F.lit(mark))
    return table if upper is None else table.where(F.col(id_col) <= F.lit(upper))


def highest_id(df: DataFrame, id_col: str = "id") -> int | None:
    """The highest id in ``df`` (one scalar aggregate), or None when empty."""
    return df.agg(F.max(id_col).alias("m")).first()["m"]


def read_jdbc_after(spark: SparkSession, url: str, table: str, mark: int | None, *,
                    id_col: str = "id", upper_bound: int | None = None,
                    num_partitions: int = 8, properties: dict | None = None) -> DataFrame:
    """Read a database table's rows above ``mark`` in parallel range slices.

    The ``id > mark`` predicate is pushed to the database; with an
    ``upper_bound`` the read is split into ``num_partitions`` id ranges.
    """
    props = dict(properties or {})
    if upper_bound is not None:
        lower = (mark or 0) + 1
        df = spark.read.jdbc(url, table, column=id_col, lowerBound=lower,
                             upperBound=max(upper_bound, lower + 1),
                             numPartitions=num_partitions, properties=props)
    else:
        df = spark.read.jdbc(url, table, properties=props)
    return rows_after(df, mark, id_col, upper_bound)


def index_documents(rows: DataFrame, index: str, id_col: str = "id") -> DataFrame:
    """Bulk-index action and document lines for each row, keyed by ``id_col``.

    ``action`` is ``{"index": {"_index": index, "_id": "<id>"}}``; ``document``
    holds the row's fields with null fields omitted.
    """
    action = F.to_json(F.struct(F.struct(F.lit(index).alias("_index"),
                                         F.col(id_col).cast("string").alias("_id")).alias("index")))
    document = F.to_json(F.struct(*[F.col(c) for c in rows.columns]))
    return rows.select(F.col(id_col), action.alias("action"), document.alias("document"))


def bulk_lines(docs: DataFrame) -> Column:
    """The two NDJSON lines of one bulk entry, as one text value."""
    return F.concat_ws("\n", F.col("action"), F.col("document"))


def write_bulk(docs: DataFrame, path: str) -> None:
    """Append bulk NDJSON files (action line, then document line, per row)."""
    docs.select(bulk_lines(docs).alias("value")).write.mode("append").text(path)


def read_indexed_ids(spark: SparkSession, path: str, id_col: str = "id") -> DataFrame:
    """Ids of the documents in a folder of bulk NDJSON files."""
    lines = spark.read.text(path)
    doc = F.from_json("value", f"{id_col} bigint, index struct<_id: string>")
    return (lines.select(doc.alias("d"))
            .where(F.col("d.index").isNull() & F.col(f"d.{id_col}").isNotNull())
            .select(F.col(f"d.{id_col}").alias(id_col)))


def index_mark(spark: SparkSession, path: str, id_col: str = "id") -> int | None:
    """The highest id already indexed under ``path`` (None if nothing is)."""
    try:
        return highest_id(read_indexed_ids(spark, path, id_col), id_col)
    except Exception as err:
        # A target that does not exist yet holds nothing.
        if "PATH_NOT_FOUND" in str(err) or "does not exist" in str(err):
            return None
        raise


def append_to_index(spark: SparkSession, table: DataFrame, path: str, index: str,
                    id_col: str = "id") -> DataFrame:
    """Append documents for rows newer than the index holds; return those rows.

    Both marks are fixed before writing, so the returned rows are exactly the
    ones appended, and a rerun with nothing new appends and returns nothing.
    """
    mark = index_mark(spark, path, id_col)
    new_rows = rows_after(table, mark, id_col, highest_id(table, id_col))
    write_bulk(index_documents(new_rows, index, id_col), path)
    return new_rows


def write_changes(changes: DataFrame, index: str, path: str, id_col: str = "id") -> None:
    """Write ``changes(id, action, ...)`` as one more run of bulk files: documents to index and ids to delete."""
    run = 1 + max(_runs(changes.sparkSession, path), default=0)
    target = F.struct(F.lit(index).alias("_index"), F.col(id_col).cast("string").alias("_id"))
    document = F.to_json(F.struct(*[c for c in changes.columns if c != "action"]))
    lines = F.when(F.col("action") == "delete", F.to_json(F.struct(target.alias("delete")))).otherwise(
        F.concat_ws("\n", F.to_json(F.struct(target.alias("index"))), document))
    changes.select(lines.alias("value")).write.text(f"{path}/run={run}")


def _runs(spark: SparkSession, path: str) -> list[int]:
    """Numbers of the runs under ``path`` that have been started."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in (fs.listStatus(root) if fs.exists(root) else [])]
    return [int(name[4:]) for name in names if name.startswith("run=")]


def indexed_documents(spark: SparkSession, path: str, schema: StructType, id_col: str = "id") -> DataFrame:
    """The documents that an index holds after all runs of bulk files under ``path``."""
    if not _runs(spark, path):
        return spark.createDataFrame([], schema)
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)
    line = F.from_json("value", f"{fields}, delete struct<_id: string>, index struct<_id: string>")
    lines = spark.read.text(path).select("run", line.alias("_d")).where("_d.index IS NULL").select(
        "run", F.coalesce(f"_d.{id_col}", F.col("_d.delete._id").cast("long")).alias("_id"), "_d")
    last = lines.groupBy("_id").agg(F.max_by("_d", "run").alias("_d"))
    return last.where("_d.delete IS NULL").select(*(f"_d.{name}" for name in schema.fieldNames()))
