"""Patient monitoring as two continuous queries, exact however unevenly the topics are read.

The first query times pulses, counts them in minute windows and publishes each
window once it has closed.  Every topic partition has its own clock, the
highest event time read so far, which is carried from batch to batch; so are
the windows that are still open.  Spark's own watermark is one for all
partitions and moves between batches only, so it would refuse other pulses.

The second query reads the closed windows and the temperature topic and pairs
fast pulses with fevers.  Neither side has to wait for the other: what is new
on one side meets all that is stored on the other for the same days.

Both keep a row for each patient, and :func:`ward_status` joins the two.
Each partition of a topic has to be read in offset order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from keyflow import schemas
from keyflow.functions.time import utc_date
from keyflow.operators.event_time import offset_chunk_width, with_event_time, with_parsed_time
from keyflow.operators.windows import mark_late
from keyflow.plans.vitals import (GRACE_SECONDS, HIGH_PULSE, JOIN_WITHIN_MS, WINDOW_SECONDS, encode_alerts, fevers,
                                  pair_with_readings)
from keyflow.sources.topics import RECORD_ID, read_topic_stream
from keyflow.streaming.runner import (batch_path, each_batch, previous_batch, run, stored_near, unread_records,
                                      write_by_day)

#: What is known of a record's time before it is put in order.
PARSED_TIME = ["parsed", "fallback"]

#: Records of a partition that are put in order at a time: so few that each scan fits Spark's window buffer.
ROWS_PER_SCAN = 2_000

#: Closed windows as the intermediate table stores them.
CLOSED_WINDOW = T.StructType([
    T.StructField("key", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()),
    T.StructField("count", T.LongType()),
    T.StructField("latest_pulse", T.TimestampType()),
])


def _timed(records: DataFrame, state: str, batch_id: int, keep: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """New records with event times and the columns ``keep``, and the partitions' clocks after them.

    ``records`` have parsed times.  One shuffle orders them, times them and drops copies.
    """
    before = previous_batch(records.sparkSession, f"{state}/clocks", batch_id)
    timed = with_event_time(unread_records(records, state, batch_id), chunk_width=offset_chunk_width(records, ROWS_PER_SCAN),
                            carried=before, drop_copies=True).select(
        "partition", "offset", "key", "event_time", "stream_time", "final_stream_time", "time_reject", *keep).persist()
    clocks = timed.select("partition", F.col("final_stream_time").alias("stream_time"))
    if before is not None:
        clocks = clocks.unionByName(before.select(*clocks.columns))
    path = batch_path(f"{state}/clocks", batch_id)
    (clocks.groupBy("partition").agg(F.max("stream_time").alias("stream_time"))
     .coalesce(1).write.mode("overwrite").parquet(path))
    return timed, records.sparkSession.read.parquet(path)


def _merged(rows: DataFrame, state: str, batch_id: int, by: list[str], **parts) -> DataFrame:
    """``rows`` joined into the table that the batch before left under ``state``, written and returned."""
    before = previous_batch(rows.sparkSession, state, batch_id)
    if before is not None:
        rows = rows.unionByName(before.select(*rows.columns))
    path = batch_path(state, batch_id)
    rows.groupBy(*by).agg(*(part.alias(name) for name, part in parts.items())).write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.parquet(path)


def closed_windows_stream(spark: SparkSession, pulses: str, state: str, out: str, checkpoint: str, *,
                          max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Publish closed one-minute windows to ``out/closed_windows`` and rejects to ``out/rejects``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        timed, clocks = _timed(batch, state, batch_id, keep=[])
        (timed.where("time_reject IS NOT NULL").select("partition", "offset", F.col("time_reject").alias("reason"))
         .write.mode("overwrite").parquet(batch_path(f"{out}/rejects", batch_id)))
        marked = mark_late(timed.where("event_time IS NOT NULL"), WINDOW_SECONDS, GRACE_SECONDS)
        window = ["partition", "key", "window_start", "window_end"]
        # The only pass over single pulses; all else follows from the windows, late ones included.
        counts = marked.groupBy(*window).agg(
            F.count_if(~F.col("late")).alias("count"),
            F.max(F.when(~F.col("late"), F.col("event_time"))).alias("latest_pulse"),
            F.count_if("late").alias("late_pulses"))
        # Windows that closed before can't get pulses any more, so only open ones go on.
        before = previous_batch(spark, f"{state}/windows", batch_id)
        if before is not None:
            counts = counts.unionByName(before.where("NOT closed").select(
                *window, "count", "latest_pulse", F.lit(0).cast("long").alias("late_pulses")))
        path = batch_path(f"{state}/windows", batch_id)
        grace = F.expr(f"INTERVAL {GRACE_SECONDS} SECONDS")
        (counts.groupBy(*window).agg(F.sum("count").alias("count"), F.max("latest_pulse").alias("latest_pulse"),
                                     F.sum("late_pulses").alias("late_pulses"))
         .join(F.broadcast(clocks), "partition")
         .withColumn("closed", F.col("window_end") + grace <= F.col("stream_time")).drop("stream_time")
         .write.mode("overwrite").parquet(path))
        windows = spark.read.parquet(path)
        # A window that only late pulses touched was published before.
        published = F.col("closed") & (F.col("count") > 0)
        closed = windows.where(published).select(*CLOSED_WINDOW.fieldNames())
        closed.write.mode("overwrite").parquet(batch_path(f"{out}/closed_windows", batch_id))

        latest = F.struct("window_start", F.col("count").cast("int").alias("heart_rate"))
        patients = windows.select("key", F.when(published, latest).alias("latest"), "late_pulses")
        _merged(patients, f"{state}/patients", batch_id, ["key"],
                latest=F.max("latest"), late_pulses=F.sum("late_pulses"))
        timed.unpersist()

    # Times are parsed as the topic is read, so batches hold no texts.
    stream = with_parsed_time(read_topic_stream(spark, pulses, schemas.PULSE_EVENTS, max_files_per_trigger)).select(
        *RECORD_ID, "key", *PARSED_TIME)
    return run(each_batch(stream, checkpoint, handle), available_now=available_now)


def alerts_stream(spark: SparkSession, windows: str, temps: str, state: str, out: str, checkpoint: str, *,
                  max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Pair closed windows in the folder ``windows`` with fevers; keyed JSON alerts to ``out/alerts``."""
    closed = spark.readStream.schema(CLOSED_WINDOW).option("recursiveFileLookup", True).parquet(windows)
    stream = with_parsed_time(read_topic_stream(spark, temps, schemas.BODY_TEMPS, max_files_per_trigger)).unionByName(
        closed, allowMissingColumns=True)

    reading_fields = schemas.BODY_TEMP.fieldNames()

    def handle(batch: DataFrame, batch_id: int) -> None:
        timed, _ = _timed(batch.where("window_start IS NULL").select(
            *RECORD_ID, "key", *PARSED_TIME, *reading_fields), state, batch_id, keep=reading_fields)
        reason = F.coalesce("time_reject", F.when(F.col("temperature").isNull(), "null_temperature"))
        (timed.select("partition", "offset", reason.alias("reason")).where("reason IS NOT NULL")
         .write.mode("overwrite").parquet(batch_path(f"{out}/rejects", batch_id)))

        high = batch.where(F.col("count") >= HIGH_PULSE).select(
            "key", "window_start", F.col("count").cast("int").alias("heart_rate"),
            F.col("latest_pulse").alias("event_time")).dropDuplicates(["key", "window_start"])
        # A batch of windows that was published again after a failure is known already.
        known = stored_near(high, "event_time", f"{state}/high", batch_id, high.schema).select("key", "window_start")
        high = high.join(known, ["key", "window_start"], "left_anti").persist()
        hot = fevers(timed).select("key", "partition", "offset", "event_time", "timestamp", "temperature", "unit")
        write_by_day(high, "event_time", f"{state}/high", batch_id)
        write_by_day(hot, "event_time", f"{state}/fevers", batch_id)
        within = JOIN_WITHIN_MS // 1000
        earlier_high = stored_near(hot, "event_time", f"{state}/high", batch_id, high.schema, within)
        earlier_hot = stored_near(high, "event_time", f"{state}/fevers", batch_id, hot.schema, within)
        pairs = pair_with_readings(high, hot.unionByName(earlier_hot)).unionByName(
            pair_with_readings(earlier_high, hot))
        alerts = pairs.select("key", "window_start", "heart_rate", "temp_partition", "temp_offset",
                              F.struct("timestamp", "temperature", "unit").alias("body_temp")).persist()
        (encode_alerts(alerts).select("key", F.col("json").alias("value"), "window_start", "temp_partition", "temp_offset")
         .write.mode("overwrite").json(batch_path(f"{out}/alerts", batch_id)))

        reading = F.struct(F.col("event_time").alias("measured_at"), "partition", "offset", "temperature", "unit")
        readings = (timed.where("event_time IS NOT NULL AND temperature IS NOT NULL")
                    .select("key", reading.alias("latest"), F.lit(0).cast("long").alias("alerts"))
                    .unionByName(alerts.select("key", F.lit(1).cast("long").alias("alerts")), allowMissingColumns=True))
        _merged(readings, f"{state}/readings", batch_id, ["key"], latest=F.max("latest"), alerts=F.sum("alerts"))
        for part in (alerts, high, timed):
            part.unpersist()

    return run(each_batch(stream, checkpoint, handle), available_now=available_now)


def ward_status(spark: SparkSession, windows_state: str, alerts_state: str) -> DataFrame:
    """Each patient's latest pulse rate and temperature, late pulses and alerts so far."""
    patients = previous_batch(spark, f"{windows_state}/patients", 1 << 62).select(
        "key", F.col("latest.window_start").alias("minute"), "latest.heart_rate", "late_pulses")
    readings = previous_batch(spark, f"{alerts_state}/readings", 1 << 62).select(
        "key", "latest.measured_at", "latest.temperature", "latest.unit", "alerts")
    return patients.join(readings, "key", "full").select(
        "key", "minute", "heart_rate", "measured_at", "temperature", "unit",
        F.coalesce("late_pulses", F.lit(0)).alias("late_pulses"), F.coalesce("alerts", F.lit(0)).alias("alerts"))


def read_alerts(spark: SparkSession, out: str) -> DataFrame:
    """Alerts that :func:`alerts_stream` has written."""
    return spark.read.schema("key string, value string, window_start timestamp, temp_partition int, "
                             "temp_offset bigint").json(f"{out}/alerts")
