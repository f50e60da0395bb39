"""Stored results that answer lookups by key from a small part of their files."""

from __future__ import annotations

from collections.abc import Sequence
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Folders that a stored result is spread over by its key.
BUCKETS = 64


def store_by_key(rows: DataFrame, key: str, path: str) -> None:
    """Write ``rows`` so that :func:`read_keys` finds those of a key in one folder."""
    bucket = (F.crc32(F.col(key).cast("string").cast("binary")) % BUCKETS).cast("int")
    rows.withColumn("bucket", F.coalesce(bucket, F.lit(-1))).write.mode("overwrite").partitionBy("bucket").parquet(path)


def read_keys(spark: SparkSession, path: str, key: str, asked: Sequence[str | int]) -> DataFrame:
    """Stored rows of the ``asked`` keys; other folders aren't read."""
    buckets = {zlib.crc32(str(value).encode()) % BUCKETS for value in asked}
    return spark.read.parquet(path).where(
        F.col("bucket").isin(sorted(buckets)) & F.col(key).isin(list(asked))).drop("bucket")
