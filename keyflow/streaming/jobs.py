"""Continuous jobs that take each record by itself: sentiment, season changes, greetings, replay, live SQL."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from keyflow import schemas
from keyflow.functions.text import register_stop_words_function
from keyflow.plans.changes import SEASON_CHANGE_COLUMNS, episode_count_versions, reject_changes, season_changes
from keyflow.plans.greetings import greet
from keyflow.plans.sentiment import ENTITY_SENTIMENT_AVRO, reject_tweets, sentiment_rows
from keyflow.schemas import ENTITY_SENTIMENT
from keyflow.sources.avro import AVRO_FORMAT, write_avro
from keyflow.sources.topics import EARLIEST, Starts, fixed_starts, read_topic, read_topic_stream, replay_from
from keyflow.streaming.runner import batch_path, each_batch, latest_batch, new_records, run


def entity_sentiment_stream(spark: SparkSession, source: str, out: str, checkpoint: str, *,
                            max_files_per_trigger: int | None = None,
                            available_now: bool = True) -> StreamingQuery:
    """Scored mentions to ``out/results`` (Avro) and rejects to ``out/rejects``."""
    tweets = read_topic_stream(spark, source, schemas.TWEETS, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        records = new_records(batch, out, batch_id)
        write_avro(sentiment_rows(records).select("partition", "offset", "token_pos", *ENTITY_SENTIMENT.fieldNames()),
                   batch_path(f"{out}/results", batch_id))
        reject_tweets(records).write.mode("overwrite").parquet(batch_path(f"{out}/rejects", batch_id))

    return run(each_batch(tweets, checkpoint, handle), available_now=available_now)


def season_changes_stream(spark: SparkSession, source: str, out: str, checkpoint: str, *,
                          max_files_per_trigger: int | None = None,
                          available_now: bool = True) -> StreamingQuery:
    """Season changes to ``out/results`` (Avro) and rejects to ``out/rejects``."""
    changes = read_topic_stream(spark, source, schemas.PRODUCTION_CHANGES, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        records = new_records(batch, out, batch_id)
        write_avro(season_changes(records).select(*SEASON_CHANGE_COLUMNS), batch_path(f"{out}/results", batch_id))
        reject_changes(records).write.mode("overwrite").parquet(batch_path(f"{out}/rejects", batch_id))

    return run(each_batch(changes, checkpoint, handle), available_now=available_now)


def greetings_stream(spark: SparkSession, source: str, checkpoint: str,
                     action: Callable, *, available_now: bool = True) -> StreamingQuery:
    """Run ``action(row)`` for every greeting of the player-name stream."""
    players = read_topic_stream(spark, source, schemas.PLAYERS)
    greeted = greet(players.select("partition", "offset", F.col("name").alias("value")))
    writer = (greeted.select("partition", "offset", "dsl", "processor").writeStream
              .option("checkpointLocation", checkpoint).foreach(action))
    return run(writer, available_now=available_now)


def replay_stream(spark: SparkSession, source: str, schema: StructType, starts: Starts, out: str,
                  checkpoint: str, *, max_files_per_trigger: int | None = None,
                  available_now: bool = True) -> StreamingQuery:
    """Copy records at or after the start positions to ``out/records``, each once.

    ``starts`` is as for :func:`keyflow.sources.topics.replay_from`, or ``"latest"`` for all
    partitions.  What ``"latest"`` means is settled at the first start and kept in ``out/starts``:
    later starts go on from there and miss nothing that came while the job was down.
    """
    kept = f"{out}/starts"
    if latest_batch(spark, kept, 1) is None:
        fixed = fixed_starts(read_topic(spark, source, schema), starts)
        rows = [(part, str(start)) for part, start in fixed.items()]
        spark.createDataFrame(rows, "partition int, start string").coalesce(1).write.mode("overwrite").parquet(
            batch_path(kept, 0))
    fixed = {row["partition"]: row["start"] for row in spark.read.parquet(batch_path(kept, 0)).collect()}
    others = EARLIEST if isinstance(starts, str) else None
    stream = replay_from(read_topic_stream(spark, source, schema, max_files_per_trigger), fixed, others)

    def handle(batch: DataFrame, batch_id: int) -> None:
        new_records(batch, out, batch_id).write.mode("overwrite").parquet(batch_path(f"{out}/records", batch_id))

    return run(each_batch(stream, checkpoint, handle), available_now=available_now)


def live_sql_stream(spark: SparkSession, query: str, streams: Mapping[str, DataFrame], tables: Mapping[str, str],
                    out: str, checkpoint: str, *, available_now: bool = True) -> StreamingQuery:
    """Run a user's SQL over new records and write its rows to ``out/results`` as Avro.

    The query can name the one topic in ``streams``, the ``tables`` (Parquet folders by name) and the
    stop-word function.  It sees each record of the topic once, in the batch that brings it, and the
    tables as they are then; so it may filter, join and compute by record, while a sum would be one of a batch.
    """
    (name, stream), = streams.items()

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        register_stop_words_function(session)
        new_records(batch, out, batch_id).createOrReplaceTempView(name)
        for table, path in tables.items():
            session.read.parquet(path).createOrReplaceTempView(table)
        write_avro(session.sql(query), batch_path(f"{out}/results", batch_id))

    return run(each_batch(stream, checkpoint, handle), available_now=available_now)


def season_history_stream(spark: SparkSession, source: str, out: str, checkpoint: str, *,
                          max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Keep all season changes for :func:`season_history`, and rejects in ``out/rejects``.

    A batch writes its own changes only, so it costs the same however long the history is.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        records = new_records(batch, out, batch_id)
        season_changes(records).write.mode("overwrite").parquet(batch_path(f"{out}/changes", batch_id))
        reject_changes(records).write.mode("overwrite").parquet(batch_path(f"{out}/rejects", batch_id))

    changes = read_topic_stream(spark, source, schemas.PRODUCTION_CHANGES, max_files_per_trigger)
    return run(each_batch(changes, checkpoint, handle), available_now=available_now)


def season_history(spark: SparkSession, out: str) -> DataFrame:
    """Every episode count that a season has had, and when; readable between batches."""
    return episode_count_versions(spark.read.parquet(f"{out}/changes"))


def read_results(spark: SparkSession, out: str) -> DataFrame:
    """All Avro result files written by a stream under ``out/results``."""
    return spark.read.format(AVRO_FORMAT).load(f"{out}/results").drop("batch")
