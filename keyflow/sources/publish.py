"""Appending records to a topic: partitions, gap-free offsets, and no record twice.

A topic that jobs publish to is a folder with one sub-folder for each run that
appended to it.  Records are keyed JSON lines with their partition and offset,
and ``source_offset``, the offset of the record that they were made from.  A
run's records count once its write has committed, so a run that was stopped
midway leaves nothing behind that a reader would see.
"""

from __future__ import annotations

from collections.abc import Sequence
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyflow.operators.event_time import offset_chunk_width
from keyflow.operators.prefix import number_bucket, with_position
from keyflow.sources.json_codec import encode_json

_LINES = "key string, value string, partition int, offset long, source_offset long"


def published(spark: SparkSession, topic: str) -> DataFrame:
    """All records of the runs that have committed: ``key, value, partition, offset, source_offset``."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(topic)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    runs = [run.getPath() for run in (fs.listStatus(root) if fs.exists(root) else [])]
    done = [run.toString() for run in runs if fs.exists(jvm.org.apache.hadoop.fs.Path(run, "_SUCCESS"))]
    return spark.read.schema(_LINES).json(done) if done else spark.createDataFrame([], _LINES)


def publish(records: DataFrame, topic: str, fields: Sequence[str], existing: DataFrame) -> int:
    """Append ``records(partition, offset, key, *fields)`` that ``topic`` doesn't hold yet; returns how many.

    Each goes to the partition with the number of its source record's and in that record's
    order, so a partition takes only what lies behind the last record taken from it.  Offsets go on
    by one from the highest in ``existing(partition, offset)`` or in the topic.  They are counted in
    chunks, so no partition is numbered in one task.
    """
    before = published(records.sparkSession, topic)
    taken = before.groupBy("partition").agg(F.max("source_offset").alias("_taken"))
    ends = existing.select("partition", "offset").unionByName(before.select("partition", "offset")).groupBy(
        "partition").agg(F.max("offset").alias("_end"))
    # One row for each partition in both.
    fresh = records.join(F.broadcast(taken), "partition", "left").where("_taken IS NULL OR offset > _taken")
    width = offset_chunk_width(fresh)
    numbered = with_position(fresh, ["offset"], number_bucket("offset", width), "_number", by=["partition"])
    lines = numbered.join(F.broadcast(ends), "partition", "left").withColumns({
        "source_offset": F.col("offset"), "offset": F.coalesce("_end", F.lit(-1)) + F.col("_number")})
    path = f"{topic}/run-{uuid.uuid4().hex}"
    encoded = encode_json(lines, F.col("key"), fields, keep=["partition", "offset", "source_offset"])
    encoded.withColumnRenamed("json", "value").write.json(path)
    return records.sparkSession.read.schema(_LINES).json(path).count()


def read_published(spark: SparkSession, topic: str, schema: StructType) -> DataFrame:
    """The published records as typed columns: ``partition, offset, key`` and the fields of ``schema``."""
    return published(spark, topic).select(
        "partition", "offset", "key", F.from_json("value", schema).alias("_value")).select(
        "partition", "offset", "key", "_value.*")
