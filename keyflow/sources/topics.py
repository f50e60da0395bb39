"""Topic captures: reading them with declared schemas and ordering them.

A topic capture is a table with the envelope ``offset, partition,
record_ts`` followed by the payload fields.  Within a partition the offset
identifies a record; a producer that redelivers a record writes an exact
copy with the same ``(partition, offset)``, so copies are removed on that
pair before anything is counted.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keyflow import schemas

#: Columns that identify one record of a topic.
RECORD_ID = ["partition", "offset"]

#: Arrival order of an append-time topic: record time, then partition, then
#: offset.
ARRIVAL_ORDER = ["record_ts", "partition", "offset"]


def read_topic(spark: SparkSession, path: str, schema: StructType | None = None,
               name: str | None = None) -> DataFrame:
    """Read a topic capture (Parquet) with its declared schema.

    ``schema`` defaults to the one registered for ``name`` in
    :data:`keyflow.schemas.TOPICS`.  Column pruning and filters reach the
    Parquet scan because nothing here is opaque to the optimizer.
    """
    if schema is None:
        if name is None:
            raise ValueError("pass a schema or a registered topic name")
        schema = schemas.TOPICS[name]
    return spark.read.schema(schema).parquet(path)


def read_topic_stream(spark: SparkSession, path: str, schema: StructType,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a folder of topic capture files as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def distinct_records(df: DataFrame) -> DataFrame:
    """Drop redelivered copies: rows equal in ``(partition, offset)``.

    The shuffle is hashed on the record id, which is close to uniform, so no
    key can concentrate work; partial de-duplication happens map-side.
    Streaming jobs call this for each micro-batch.
    """
    return df.dropDuplicates(RECORD_ID)


def table_path(folder: str, name: str) -> str:
    """Path of table ``name`` in a folder of ``<name>.parquet`` captures."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from a folder of captures with its declared schema."""
    return read_topic(spark, table_path(folder, name), name=name)


#: A start position: the earliest record, only records after those in the topic now, or an offset.
EARLIEST = "earliest"
LATEST = "latest"

Starts = Mapping[int, str | int] | str


def fixed_starts(df: DataFrame, starts: Starts) -> dict[int, str | int]:
    """``starts`` with the offset after the last record of ``df`` in place of each ``"latest"``.

    A partition without records starts with its first one.  ``"latest"`` for
    all partitions covers those that don't exist yet, too.
    """
    everywhere = starts == LATEST
    if everywhere or not isinstance(starts, str) and LATEST in starts.values():
        ends = {row["partition"]: row["end"] + 1 for row in
                df.groupBy("partition").agg(F.max("offset").alias("end")).collect()}
        if everywhere:
            return ends
        return {part: ends.get(part, EARLIEST) if start == LATEST else start for part, start in starts.items()}
    return {} if isinstance(starts, str) else dict(starts)


def replay_from(df: DataFrame, starts: Starts, others: str | None = None) -> DataFrame:
    """Records at or after each partition's start position.

    ``starts`` maps a partition to ``"earliest"``, ``"latest"`` (nothing
    already in the log) or an offset.  Partitions not named are skipped, or
    read as a whole if ``others`` is ``"earliest"``.  The predicate is plain
    SQL, so it reaches the Parquet scan.
    """
    cond = F.lit(False) if others is None else ~F.col("partition").isin(list(starts))
    for part, start in starts.items():
        in_part = F.col("partition") == F.lit(part)
        if start == EARLIEST:
            cond = cond | in_part
        elif start != LATEST:
            cond = cond | (in_part & (F.col("offset") >= F.lit(int(start))))
    return df.where(cond)
