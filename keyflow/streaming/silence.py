"""Alarms for devices that fall silent, raised without any record of theirs.

The clock is the latest record time read from any device.  After each batch,
every device whose last record lies a given time or more behind the clock has
an alarm, and the alarm ends with the device's next record.  Partitions may be
read unevenly: an alarm that turns out to be wrong, because the device's next
record was only read late, is withdrawn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyflow import schemas
from keyflow.operators.prefix import running_last, time_bucket
from keyflow.sources.topics import read_topic_stream
from keyflow.streaming.runner import batch_path, each_batch, new_records, previous_batch, run

#: Chunk of the scan for the record before; a device with very many records is spread over its chunks.
CHUNK_SECONDS = 3600


def silence_stream(spark: SparkSession, source: str, state: str, out: str, checkpoint: str, *,
                   silence_seconds: int = 86_400, max_files_per_trigger: int | None = None,
                   available_now: bool = True) -> StreamingQuery:
    """Publish alarms to ``out/alarms`` as JSON, keyed by device, when they fall due, end or are withdrawn.

    ``event`` is ``raised``, ``ended`` or ``withdrawn``.  A silence that began and ended in one batch is
    published as ended only.  Between batches only each device's last record is kept.  A device's
    records must be read in the order of ``record_ts``, as those of a partition are.
    """
    length = F.make_dt_interval(secs=F.lit(silence_seconds))

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = new_records(batch, state, batch_id).select("key", "record_ts", "partition", "offset")
        held = previous_batch(spark, f"{state}/devices", batch_id)
        if held is None:
            held = spark.createDataFrame([], "key string, last_seen timestamp, alarm boolean")
        # The device's last record before this batch comes first; it is no sign of life by itself.
        rows = rows.unionByName(held.select(
            "key", F.col("last_seen").alias("record_ts"), F.lit(-1).alias("partition"), F.lit(-1).alias("offset")))
        gaps = running_last(rows, ["key"], ["record_ts", "partition", "offset"], {"last_seen": F.col("record_ts")},
                            time_bucket("record_ts", CHUNK_SECONDS), include_current=False)
        ended = gaps.where(F.col("record_ts") >= F.col("last_seen") + length).select(
            "key", "last_seen", F.col("record_ts").alias("back_at"))

        clock = F.lit(rows.agg(F.max("record_ts")).first()[0])
        path = batch_path(f"{state}/devices", batch_id)
        (rows.groupBy("key").agg(F.max("record_ts").alias("last_seen"))
         .withColumn("alarm", F.col("last_seen") + length <= clock)
         .write.mode("overwrite").parquet(path))
        devices = spark.read.parquet(path)
        ended.write.mode("overwrite").parquet(batch_path(f"{state}/ended", batch_id))
        ended = spark.read.parquet(batch_path(f"{state}/ended", batch_id))

        same = ["key", "last_seen"]
        alarms = held.where("alarm").select(same)
        raised = devices.where("alarm").select(same).join(alarms, same, "left_anti")
        withdrawn = alarms.join(devices.where("alarm"), same, "left_anti").join(ended, same, "left_anti")
        events = ended.withColumn("event", F.lit("ended"))
        for name, some in (("raised", raised), ("withdrawn", withdrawn)):
            events = events.unionByName(some.withColumn("event", F.lit(name)), allowMissingColumns=True)
        (events.withColumn("raised_at", F.col("last_seen") + length)
         .write.mode("overwrite").json(batch_path(f"{out}/alarms", batch_id)))

    stream = read_topic_stream(spark, source, schemas.TURBINE_STATES, max_files_per_trigger)
    return run(each_batch(stream, checkpoint, handle), available_now=available_now)


def silences(spark: SparkSession, state: str, silence_seconds: int = 86_400) -> DataFrame:
    """All silences so far: ``key, last_seen, raised_at, back_at``; ``back_at`` is null while one lasts."""
    ended = spark.read.parquet(f"{state}/ended").drop("batch")
    lasting = previous_batch(spark, f"{state}/devices", 1 << 62).where("alarm").select("key", "last_seen")
    return ended.unionByName(lasting, allowMissingColumns=True).select(
        "key", "last_seen", (F.col("last_seen") + F.make_dt_interval(secs=F.lit(silence_seconds))).alias("raised_at"),
        "back_at")


# --- SQL (DuckDB) stating what the silences of a day or more in ``reported_states`` are ---

SILENCES_SQL = """
WITH seen AS (SELECT DISTINCT ON (partition, "offset") * FROM reported_states),
gaps AS (
  SELECT key, record_ts AS last_seen,
         lead(record_ts) OVER (PARTITION BY key ORDER BY record_ts, partition, "offset") AS back_at,
         max(record_ts) OVER () AS clock
  FROM seen)
SELECT key, last_seen, last_seen + INTERVAL 1 DAY AS raised_at, back_at
FROM gaps WHERE last_seen + INTERVAL 1 DAY <= coalesce(back_at, clock)"""
