"""The digital-twin service: a current twin table, commands, state changes and rejects.

Both turbine topics are read as one stream, so one checkpoint holds all
source positions.  Each micro-batch writes, under folders named by its id:

* rejects, and shutdown commands, state changes and expiries as device-keyed JSON;
* its valid records, and what the twin table still needs of all records so far;
* the last write of every slot, from which the next batch's changes go on.

A batch replayed after a failure starts from the batch before it and
overwrites its own folders, so no record is lost or applied twice.  Which
devices have expired follows from the history by arrival time alone, so it
doesn't matter how the input is cut or how late a record is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyflow import schemas
from keyflow.plans.twin import (ORDER, STATE_FIELDS, device_chunk_seconds, encode_twins, first_sweep,
                                folded, reject_turbines, turbine_records, twin_changelog, twin_table, with_commands)
from keyflow.sources.json_codec import encode_json
from keyflow.sources.topics import read_topic_stream
from keyflow.streaming.runner import batch_path, each_batch, earlier_batches, latest_batch, previous_batch, read_until, run


def twin_table_stream(spark: SparkSession, reported: str, desired: str, state: str, out: str,
                      checkpoint: str, *, max_files_per_trigger: int | None = None,
                      chunk_seconds: int | None = None, partitions: int | None = None,
                      available_now: bool = True) -> StreamingQuery:
    """Run the service over two topic folders; read the table with :func:`current_twin_table`.

    ``partitions`` is the number of partitions of each topic, which must be
    read in arrival order.  With it each batch folds the records that no
    unread one can precede into one row for each slot, so that reading the
    table costs as much as there are devices.  Without it the table is
    computed from all records, which may then be read in any order.
    """
    records = turbine_records(*(read_topic_stream(spark, path, schemas.TURBINE_STATES, max_files_per_trigger)
                                for path in (reported, desired)))

    def handle(batch: DataFrame, batch_id: int) -> None:
        reject_turbines(batch).write.mode("overwrite").parquet(batch_path(f"{out}/rejects", batch_id))
        history = batch_path(f"{state}/events", batch_id)
        with_commands(batch).drop("reject").write.mode("overwrite").parquet(history)
        events = spark.read.parquet(history)
        width = chunk_seconds or device_chunk_seconds(events)
        read = read_until(batch, "source", partitions, state, batch_id)
        if len(read) == 2:
            earlier = _kept(spark, state, batch_id)
            known = events if earlier is None else events.unionByName(earlier, allowMissingColumns=True)
            (folded(known, F.lit(min(read.values())), width)
             .write.mode("overwrite").parquet(batch_path(f"{state}/table", batch_id)))
        commands = encode_json(events.where("pos = 1"), F.col("key"), STATE_FIELDS, keep=["partition", "offset"])
        (commands.select("key", F.col("json").alias("value"), "partition", "offset")
         .write.mode("overwrite").json(batch_path(f"{out}/commands", batch_id)))

        rows = events.withColumn("_held", F.lit(False))
        held = previous_batch(spark, f"{state}/slots", batch_id)
        if held is not None:
            rows = rows.unionByName(held.select(*events.columns).withColumn("_held", F.lit(True)))
        changes = twin_changelog(rows, width, keep=["_held"]).where("NOT _held")
        (encode_twins(changes).select("key", F.col("json").alias("value"), "source", "partition", "offset", "pos")
         .write.mode("overwrite").json(batch_path(f"{out}/changes", batch_id)))
        last = F.max_by(F.struct(*events.columns, "_held"), F.struct(*ORDER)).alias("last")
        path = batch_path(f"{state}/slots", batch_id)
        rows.groupBy("key", "type").agg(last).select("last.*").write.mode("overwrite").parquet(path)

        # A silent device sends nothing, so every batch looks for those that fell due since the last.
        clock = lambda slots: slots and slots.agg(F.max("record_ts")).first()[0]
        slots = spark.read.parquet(path)
        due = slots.where("type = 'REPORTED'").withColumn("expired_at", first_sweep("record_ts", "event_time")).where(
            (F.col("expired_at") <= F.lit(clock(slots)))
            & (~F.col("_held") | (F.col("expired_at") > F.lit(clock(held)))))
        due.select("key", "expired_at").write.mode("overwrite").json(batch_path(f"{out}/expired", batch_id))

    return run(each_batch(records, checkpoint, handle), available_now=available_now)


def _kept(spark: SparkSession, state: str, before: int) -> DataFrame | None:
    """What the batches before ``before`` left of their records: folded by the last one, or all of them."""
    last = latest_batch(spark, f"{state}/events", before)
    if last is not None and latest_batch(spark, f"{state}/table", before) == last:
        return spark.read.parquet(batch_path(f"{state}/table", last))
    rows = earlier_batches(spark, f"{state}/events", before)
    return rows and rows.drop("batch")


def current_twin_table(spark: SparkSession, state: str, as_of: Column) -> DataFrame:
    """Every device seen so far: its twin at ``as_of``, at or after the last record, or when it expired."""
    events = _kept(spark, state, 1 << 62)
    return twin_table(events, as_of, device_chunk_seconds(events))
