"""The digital twin published after every record, with expiry.

Records of both topics are validated, and high-wind reports are followed by
their shutdown command.  Each micro-batch goes on from the last write of every
slot and publishes the twin after each of its records.  Expiry runs on the
append clock of the topics (record time, the time each record reached the
log): a device whose reported state was swept before a record arrived starts
again empty with it.  A silent device publishes nothing; it costs at most two
rows of state until it reports again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyflow import schemas
from keyflow.plans.twin import (ORDER, device_chunk_seconds, encode_twins, live_changelog, turbine_records,
                                with_commands)
from keyflow.sources.topics import read_topic_stream
from keyflow.streaming.runner import batch_path, each_batch, previous_batch, run


#: What the changelog returns for each record by itself.
TWIN_COLUMNS = ("source", "partition", "offset", "pos", "key", "deleted_at")


def twin_stream(spark: SparkSession, reported: str, desired: str, state: str, out: str, checkpoint: str, *,
                max_files_per_trigger: int | None = None, chunk_seconds: int | None = None,
                available_now: bool = True) -> StreamingQuery:
    """Publish the twin after every record to ``out`` (JSON lines keyed by device).

    Every record is applied, however late it is read; a late one shows only
    what was written before it and is still held.  A device with very many
    records is spread over chunks of ``chunk_seconds``, by default as many as
    the busiest device of a batch needs.
    """
    records = turbine_records(*(read_topic_stream(spark, path, schemas.TURBINE_STATES, max_files_per_trigger)
                                for path in (reported, desired)))

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = with_commands(batch).drop("reject").withColumns(
            {"deleted_at": F.lit(None).cast("timestamp"), "_held": F.lit(False)})
        columns = rows.columns
        held = previous_batch(spark, f"{state}/slots", batch_id)
        if held is not None:
            rows = rows.unionByName(held.withColumn("_held", F.lit(True)))
        twins = live_changelog(rows, chunk_seconds or device_chunk_seconds(batch), keep=[c for c in columns if c not in TWIN_COLUMNS]).persist()
        (encode_twins(twins.where("NOT _held")).withColumnRenamed("json", "value")
         .write.mode("overwrite").json(batch_path(out, batch_id)))
        last = F.max_by(F.struct(*[c for c in columns if c != "_held"]), F.struct(*ORDER)).alias("last")
        (twins.groupBy("key", "type").agg(last).select("last.*")
         .write.mode("overwrite").parquet(batch_path(f"{state}/slots", batch_id)))
        twins.unpersist()

    return run(each_batch(records, checkpoint, handle), available_now=available_now)


def read_twin_updates(spark: SparkSession, out: str) -> DataFrame:
    """Twin updates written by :func:`twin_stream`."""
    return spark.read.schema("key string, value string, source string, partition int, "
                             "offset bigint, pos int").json(out).drop("batch")
