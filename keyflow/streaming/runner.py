"""Running streaming queries and writing per-batch outputs idempotently."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from keyflow.functions.time import utc_date
from keyflow.sources.topics import distinct_records


def batch_path(root: str, batch_id: int) -> str:
    """Folder of one micro-batch's output under ``root``."""
    return f"{root.rstrip('/')}/batch={batch_id}"


def latest_batch(spark: SparkSession, root: str, before: int) -> int | None:
    """The highest committed batch id below ``before`` under ``root``.

    Usually that is the batch right before, which is looked at first; only if
    it isn't there are the folder names listed.  A folder counts only once its
    write committed (its ``_SUCCESS`` marker exists).
    """
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jvm.org.apache.hadoop.fs.Path(batch_path(root, before - 1), "_SUCCESS")):
        return before - 1
    if not fs.exists(path):
        return None
    best = None
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if not (status.isDirectory() and name.startswith("batch=")):
            continue
        batch = int(name[len("batch="):])
        if batch < before and (best is None or batch > best) and fs.exists(
                jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            best = batch
    return best


def previous_batch(spark: SparkSession, root: str, batch_id: int) -> DataFrame | None:
    """The state written under ``root`` by the latest batch before ``batch_id``, if any."""
    last = latest_batch(spark, root, batch_id)
    return None if last is None else spark.read.parquet(batch_path(root, last))


def earlier_batches(spark: SparkSession, root: str, batch_id: int,
                    file_format: str = "parquet") -> DataFrame | None:
    """All rows written under ``root`` by batches before ``batch_id``, if there are any."""
    if latest_batch(spark, root, batch_id) is None:
        return None
    return spark.read.format(file_format).load(root).where(F.col("batch") < batch_id)


def new_records(records: DataFrame, state: str, batch_id: int) -> DataFrame:
    """The records of a batch that no earlier batch has read, each once."""
    return distinct_records(unread_records(records, state, batch_id))


def unread_records(records: DataFrame, state: str, batch_id: int) -> DataFrame:
    """The records of a batch that no earlier batch has read, with the copies that the batch holds of them.

    ``{state}/seen`` keeps the span of offsets that each batch read of each partition, so no
    earlier output is looked at.  A record inside an earlier span is a redelivery.  A partition
    may be read ahead of others and its files in any order, but a batch must take the records
    between two offsets as a whole, as files of consecutive records do.
    """
    spark = records.sparkSession
    rows = records
    seen = previous_batch(spark, f"{state}/seen", batch_id)
    if seen is not None:
        read = records.groupBy("partition").agg(F.min("offset").alias("low"), F.max("offset").alias("high"))
        near = (seen.join(read, "partition").where("last >= low AND first <= high")
                .select(F.col("partition").alias("_partition"), "first", "last")).toArrow()
        # One span for each overlapping batch and partition, so the list is short, and mostly empty.
        if near.num_rows:
            rows = rows.join(F.broadcast(spark.createDataFrame(near)), (F.col("partition") == F.col("_partition"))
                             & F.col("offset").between(F.col("first"), F.col("last")), "left_anti")
    spans = rows.groupBy("partition").agg(F.min("offset").alias("first"), F.max("offset").alias("last"))
    if seen is not None:
        spans = seen.select(*spans.columns).unionByName(spans)
    spans.coalesce(1).write.mode("overwrite").parquet(batch_path(f"{state}/seen", batch_id))
    return rows


def read_until(batch: DataFrame, topic: str, partitions: int | None, state: str, batch_id: int) -> dict[str, datetime]:
    """For each topic, the time before which no record is left to read, if its partitions are read in arrival order.

    ``topic`` names the column that tells topics apart.  A topic is missing
    until all of its ``partitions`` have been read from.  ``{state}/clocks``
    keeps one row for each partition.
    """
    spark = batch.sparkSession
    ends = batch.groupBy(topic, "partition").agg(F.max("record_ts").alias("end"))
    before = previous_batch(spark, f"{state}/clocks", batch_id)
    if before is not None:
        ends = ends.unionByName(before.select(*ends.columns)).groupBy(topic, "partition").agg(F.max("end").alias("end"))
    path = batch_path(f"{state}/clocks", batch_id)
    ends.coalesce(1).write.mode("overwrite").parquet(path)
    clocks = spark.read.parquet(path).groupBy(topic).agg(F.count("*").alias("n"), F.min("end").alias("end")).collect()
    return {row[topic]: row["end"] for row in clocks if row["n"] == partitions}


def write_by_day(rows: DataFrame, time: str, root: str, batch_id: int) -> None:
    """Store a batch's ``rows`` under ``root`` by the UTC day of ``time``; a repeated batch replaces itself.

    The rows of a day are brought together first; otherwise every task would write a file for each day.
    """
    (rows.withColumns({"day": utc_date(time), "batch": F.lit(batch_id)}).hint("rebalance", "day").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("day", "batch").parquet(root))


def stored_near(rows: DataFrame, time: str, root: str, batch_id: int, schema: StructType,
                within_seconds: int = 0) -> DataFrame:
    """What earlier batches stored under ``root`` for the days that ``rows`` touch.

    Reads the folders of those days only, however much is stored for others.
    """
    spark = rows.sparkSession
    around = F.explode(F.array(*(F.col(time) + F.make_dt_interval(secs=F.lit(s))
                                 for s in {-within_seconds, within_seconds})))
    days = rows.select(around.alias("at")).select(utc_date("at").alias("day")).distinct().collect()
    jvm = spark.sparkContext._jvm
    folders = [f"{root}/day={row['day']}" for row in days]
    fs = jvm.org.apache.hadoop.fs.Path(root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    folders = [folder for folder in folders if fs.exists(jvm.org.apache.hadoop.fs.Path(folder))]
    if not folders:
        # No Python worker has to start for this empty table.
        return spark.range(0).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in schema))
    stored = spark.read.schema(schema).option("basePath", root).parquet(*folders)
    return stored.where(F.col("batch") < batch_id).select(*schema.fieldNames())


def run(writer: DataStreamWriter, *, available_now: bool = True,
        processing_time: str | None = None) -> StreamingQuery:
    """Start a query; with ``available_now`` process what exists, then stop."""
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.trigger(processingTime=processing_time or "10 seconds").start()


def each_batch(stream: DataFrame, checkpoint: str,
               handle: Callable[[DataFrame, int], None]) -> DataStreamWriter:
    """A writer that hands every micro-batch, persisted once, to ``handle``."""

    def wrapped(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            handle(batch, batch_id)
        finally:
            batch.unpersist()

    return stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(wrapped)
