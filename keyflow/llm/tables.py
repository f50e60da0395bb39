"""Reading corpus tables and keeping intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keyflow.session import new_work_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Later uses read the files instead of repeating the work, and lost
    executors cost no more than their running tasks.
    """
    path = new_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sample_ids(rows: DataFrame, by: str, most: int) -> DataFrame:
    """``doc_id`` and ``by`` of at most ``most`` rows for each value of ``by``, always the same ones.

    Takes the smallest hashes of ``doc_id``.  All but about twice as many rows
    as wanted are dropped where they are read, so a frequent value is never
    gathered.
    """
    rows = rows.select("doc_id", by).where(F.col("doc_id").isNotNull() & F.col(by).isNotNull())
    sizes = written(rows.groupBy(by).agg(F.count("*").alias("_n")), "sizes")
    place = F.shiftrightunsigned(F.xxhash64("doc_id"), 1)
    likely = rows.join(sizes, by).where(place / 2.0 ** 63 * F.col("_n") <= 2 * most + 20)
    order = Window.partitionBy(by).orderBy(place, "doc_id")
    return written(likely.withColumn("_place", F.row_number().over(order))
                   .where(F.col("_place") <= most).select("doc_id", by), "sample")
