"""The leaderboard kept up continuously over the three topics.

The score, player and game topics are read as one stream (a union tagged by
topic), so one checkpoint holds all source positions.  Each micro-batch:

1. adds its player and game versions to those that scores may still need;
2. enriches its scores, and those still waiting, as of their arrival, so a
   topic may be read ahead of the others; scores that find no version yet
   wait, until both tables have been read past their arrival;
3. folds the scores into the boards, starting from the previous batch's
   board places, emitting one keyed JSON update per enriched score;
4. writes rejects, updates and the new board places under folders named by
   the batch id.

A batch replayed after a failure reads the state of the batch before it and
overwrites its own folders, so no score is counted twice or lost.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyflow import schemas
from keyflow.plans.leaderboard import (approx_game_count, board_places, board_updates, boards, encode_board_updates,
                                       enrich_scores, fold_chunk_seconds, game_sketches, reject_scores)
from keyflow.sources.topics import ARRIVAL_ORDER, read_topic_stream
from keyflow.streaming.runner import batch_path, each_batch, previous_batch, read_until, run

TOPICS = ("score_events", "players", "products")


def leaderboard_stream(spark: SparkSession, sources: dict[str, str], state: str, out: str,
                       checkpoint: str, *, max_files_per_trigger: int | None = None,
                       chunk_seconds: int | None = None, partitions: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Run the leaderboard over topic folders (``sources`` maps topic to folder).

    ``partitions`` is the number of partitions of each topic, which must be
    read in arrival order.  Once all have been read, a batch knows which
    versions no later score can need and which scores will never find one.
    It drops the former, so that its cost follows the current tables and not
    their history, and writes the latter to ``out/lost``.  Without the number
    everything is kept.

    Scores are enriched and folded in chunks of ``chunk_seconds``, by default
    as wide as the busiest player and game of a batch allow.
    """
    streams = [read_topic_stream(spark, sources[t], schemas.TOPICS[t], max_files_per_trigger)
               .withColumn("topic", F.lit(t)) for t in TOPICS]
    merged = streams[0]
    for s in streams[1:]:
        merged = merged.unionByName(s, allowMissingColumns=True)

    def handle(batch: DataFrame, batch_id: int) -> None:
        scores = batch.where(F.col("topic") == "score_events").select(
            *schemas.SCORE_EVENTS.fieldNames())
        versions = {t: batch.where(F.col("topic") == t).select(*schemas.PLAYERS.fieldNames())
                    for t in ("players", "products")}
        read = read_until(batch, "topic", partitions, state, batch_id)
        tables = {}
        for t, new in versions.items():
            earlier = previous_batch(spark, f"{state}/{t}", batch_id)
            tables[t] = new if earlier is None else new.unionByName(earlier.select(*new.columns))

        reject_scores(scores).write.mode("overwrite").parquet(
            batch_path(f"{out}/rejects", batch_id))
        waiting = previous_batch(spark, f"{state}/waiting", batch_id)
        if waiting is not None:
            scores = scores.unionByName(waiting.select(*scores.columns))
        width = chunk_seconds or fold_chunk_seconds(scores)
        looked_up = enrich_scores(scores, tables["players"], tables["products"], chunk_seconds=width,
                                  keep_unmatched=True).persist()
        enriched = looked_up.where("matched").drop("matched")
        unmatched = looked_up.where("NOT matched").select(*scores.columns)
        hopeless = (F.col("record_ts") < F.lit(min(read["players"], read["products"]))
                    if "players" in read and "products" in read else F.lit(False))
        unmatched.where(hopeless).write.mode("overwrite").parquet(batch_path(f"{out}/lost", batch_id))
        kept = batch_path(f"{state}/waiting", batch_id)
        unmatched.where(~hopeless).write.mode("overwrite").parquet(kept)
        oldest = spark.read.parquet(kept).agg(F.min("record_ts")).first()[0]
        needed = min(filter(None, (read["score_events"], oldest))) if "score_events" in read else None
        for t, table in tables.items():
            (table if needed is None else versions_from(table, needed)).write.mode("overwrite").parquet(
                batch_path(f"{state}/{t}", batch_id))
        prev_places = previous_batch(spark, f"{state}/places", batch_id)
        new_rows = enriched.withColumn("_old", F.lit(False))
        if prev_places is not None:
            old = prev_places.select(*enriched.columns).withColumn("_old", F.lit(True))
            rows = old.unionByName(new_rows)
        else:
            rows = new_rows
        rows = rows.persist()
        updates = board_updates(rows, chunk_seconds=width, keep=["_old"]).where(
            ~F.col("_old")).drop("_old")
        (encode_board_updates(updates)
         .select("key", F.col("json").alias("value"), "partition", "offset")
         .write.mode("overwrite").json(batch_path(f"{out}/updates", batch_id)))
        (board_places(rows.drop("_old")).drop("rank")
         .write.mode("overwrite").parquet(batch_path(f"{state}/places", batch_id)))
        sketches = game_sketches(enriched.select(F.col("game_id").alias("product_id")))
        before = previous_batch(spark, f"{state}/sketches", batch_id)
        if before is not None:
            sketches = sketches.unionByName(before.select("games")).agg(F.hll_union_agg("games").alias("games"))
        sketches.write.mode("overwrite").parquet(batch_path(f"{state}/sketches", batch_id))
        rows.unpersist()
        looked_up.unpersist()

    return run(each_batch(merged, checkpoint, handle), available_now=available_now)


def versions_from(table: DataFrame, time: datetime) -> DataFrame:
    """The versions that hold at ``time`` or begin later."""
    columns = [F.col(c) for c in table.columns]
    last = (table.where(F.col("record_ts") <= F.lit(time)).groupBy("key")
            .agg(F.max_by(F.struct(*columns), F.struct(*ARRIVAL_ORDER)).alias("_last")).select("_last.*"))
    return last.unionByName(table.where(F.col("record_ts") > F.lit(time)))


def estimated_games(spark: SparkSession, state: str) -> DataFrame:
    """About how many games have a board, from one small sketch that every batch adds to."""
    return approx_game_count(previous_batch(spark, f"{state}/sketches", 1 << 62))


def current_boards(spark: SparkSession, state: str) -> DataFrame:
    """Boards as of the last completed batch: ``product_id, high_scores``."""
    return boards(previous_batch(spark, f"{state}/places", 1 << 62))
