"""Jobs that follow a topic over restarts, on made-up records."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from keyflow import schemas
from keyflow.functions.text import register_stop_words_function
from keyflow.plans import changes, twin
from keyflow.sources.publish import publish, published
from keyflow.sources.topics import LATEST, load, read_topic_stream, table_path
from keyflow.streaming.jobs import live_sql_stream, read_results, replay_stream, season_history, season_history_stream
from keyflow.streaming.silence import SILENCES_SQL, silence_stream, silences
from tests.oracle import assert_same, duck, rows_of

T0 = dt.datetime(2026, 2, 10)


def _states(spark, rows, path):
    """Append turbine records ``(offset, partition, hours, key)`` to a topic."""
    full = [(offset, part, T0 + dt.timedelta(hours=hours), key, None, None, "ON", "REPORTED")
            for offset, part, hours, key in rows]
    spark.createDataFrame(full, schemas.TURBINE_STATES).coalesce(1).write.mode("append").parquet(path)


def _offsets(df):
    return sorted((r.partition, r.offset) for r in df.select("partition", "offset").collect())


def test_latest_is_settled_at_the_first_start(spark, scratch):
    src, out, ckpt = (f"{scratch}/{d}" for d in ("src", "out", "ckpt"))
    follow = lambda: replay_stream(spark, src, schemas.TURBINE_STATES, LATEST, out, ckpt)
    _states(spark, [(5, 0, 0, "a"), (9, 0, 1, "a"), (3, 1, 0, "b")], src)
    follow()
    assert _offsets(spark.read.parquet(f"{out}/records")) == []
    _states(spark, [(10, 0, 2, "a"), (9, 0, 1, "a"), (4, 1, 2, "b")], src)
    follow()
    # These come while the job is down; partition 2 is new.
    _states(spark, [(12, 0, 3, "a"), (10, 0, 2, "a")], src)
    _states(spark, [(0, 2, 3, "c"), (5, 1, 3, "b")], src)
    follow()
    assert _offsets(spark.read.parquet(f"{out}/records")) == [(0, 10), (0, 12), (1, 4), (1, 5), (2, 0)]


def test_latest_for_some_partitions(spark, scratch):
    src, out, ckpt = (f"{scratch}/{d}" for d in ("src", "out", "ckpt"))
    _states(spark, [(5, 0, 0, "a"), (3, 1, 0, "b"), (7, 3, 0, "d")], src)
    starts = {0: LATEST, 1: "earliest", 2: LATEST}
    replay_stream(spark, src, schemas.TURBINE_STATES, starts, out, ckpt)
    _states(spark, [(6, 0, 1, "a"), (1, 2, 1, "c"), (8, 3, 1, "d")], src)
    replay_stream(spark, src, schemas.TURBINE_STATES, starts, out, ckpt)
    assert _offsets(spark.read.parquet(f"{out}/records")) == [(0, 6), (1, 3), (2, 1)]


def test_silence_raises_ends_and_withdraws_alarms(spark, scratch):
    src, state, out, ckpt = (f"{scratch}/{d}" for d in ("src", "state", "out", "ckpt"))

    def batch(*rows):
        _states(spark, rows, src)
        silence_stream(spark, src, state, out, ckpt)
        events = spark.read.json(f"{out}/alarms").where(F.col("batch") == F.lit(batch.number))
        batch.number += 1
        return sorted((r.event, r.key) for r in events.collect()) if "event" in events.columns else []

    batch.number = 0
    assert batch((1, 0, 0, "quiet"), (1, 1, 0, "slow"), (2, 0, 1, "busy"), (3, 0, 30, "busy")) == [
        ("ended", "busy"), ("raised", "quiet"), ("raised", "slow")]
    # The next record of "slow" is old but read late; "quiet" returns after exactly a day more.
    assert batch((2, 1, 20, "slow"), (4, 0, 48, "quiet"), (5, 0, 49, "busy")) == [
        ("ended", "quiet"), ("raised", "slow"), ("withdrawn", "slow")]
    assert batch((6, 0, 50, "busy"), (6, 0, 50, "busy")) == []
    hours = lambda t: t and (t - T0).total_seconds() / 3600
    assert sorted((r.key, hours(r.last_seen), hours(r.raised_at), hours(r.back_at)) for r in silences(spark, state).collect()) == [
        ("busy", 1, 25, 30), ("quiet", 0, 24, 48), ("slow", 20, 44, None)]
    os.makedirs(f"{scratch}/tables")
    spark.read.parquet(src).coalesce(1).write.parquet(f"{scratch}/all")
    con = duck(f"{scratch}/tables")
    con.execute(f"CREATE VIEW reported_states AS SELECT * FROM '{scratch}/all/*.parquet'")
    assert_same(silences(spark, state), con, SILENCES_SQL)


def test_publishing_appends_each_command_once(spark, odd, scratch):
    topic = f"{scratch}/desired"
    existing = load(spark, odd, "desired_states")
    commands = twin.high_wind_shutdowns(spark, odd).persist()
    half = commands.agg(F.percentile_approx("offset", 0.5)).first()[0]
    first = publish(commands.where(F.col("offset") <= half), topic, twin.STATE_FIELDS, existing)
    # A run that was stopped midway: its files are there, but not its mark of success.
    os.makedirs(f"{topic}/run-stopped")
    with open(f"{topic}/run-stopped/part-0.json", "w") as file:
        file.write('{"key":"x","value":"{}","partition":0,"offset":1,"source_offset":9999999999999999}\n')
    rest = publish(commands, topic, twin.STATE_FIELDS, existing)
    assert 0 < first < commands.count() and first + rest == commands.count()
    assert publish(commands, topic, twin.STATE_FIELDS, existing) == 0
    ends = {r.partition: r.end for r in existing.groupBy("partition").agg(F.max("offset").alias("end")).collect()}
    lines = published(spark, topic).orderBy("partition", "offset").collect()
    for part in {r.partition for r in lines}:
        mine = [r for r in lines if r.partition == part]
        assert [r.offset for r in mine] == list(range(ends.get(part, -1) + 1, ends.get(part, -1) + 1 + len(mine)))
        assert [r.source_offset for r in mine] == sorted(r.source_offset for r in mine)


def _two_runs(spark, folder, src, run):
    """The change topic in two files, later records of each partition second, with some again."""
    rows = load(spark, folder, "production_changes").withColumn("late", F.col("record_ts") >= "2026-02-16")
    for part in (rows.where("NOT late"), rows.where("late OR offset % 4 = 0")):
        part.drop("late").coalesce(1).write.mode("append").parquet(src)
        run()


def test_season_history_in_two_runs(spark, odd, scratch):
    out = f"{scratch}/out"
    _two_runs(spark, odd, f"{scratch}/src", lambda: season_history_stream(spark, f"{scratch}/src", out, f"{scratch}/ckpt"))
    history = season_history(spark, out)
    assert_same(history, duck(odd), changes.EPISODE_COUNT_VERSIONS_SQL)
    current = history.where("valid_to IS NULL").select("title_id", "season_id", "episode_count")
    assert rows_of(current) == rows_of(changes.season_episode_counts(spark, odd).select(*current.columns))


@pytest.mark.parametrize("query, batch", [
    ("SELECT partition, offset, remove_stop_words(title) AS words FROM changed JOIN titles ON id = title_id",
     "SELECT partition, offset, remove_stop_words(title) AS words FROM all_changes JOIN all_titles ON id = title_id"),
    ("SELECT partition, offset, upper(change_type) AS kind FROM changed WHERE after.episode_count > 10",
     "SELECT partition, offset, upper(change_type) AS kind FROM all_changes WHERE after.episode_count > 10")])
def test_any_sql_runs_live(spark, odd, scratch, query, batch):
    src, out = f"{scratch}/src", f"{scratch}/out"
    _two_runs(spark, odd, src, lambda: live_sql_stream(
        spark, query, {"changed": read_topic_stream(spark, src, schemas.PRODUCTION_CHANGES)},
        {"titles": table_path(odd, "titles")}, out, f"{scratch}/ckpt"))
    load(spark, odd, "production_changes").dropDuplicates(["partition", "offset"]).createOrReplaceTempView("all_changes")
    load(spark, odd, "titles").createOrReplaceTempView("all_titles")
    register_stop_words_function(spark)
    assert rows_of(read_results(spark, out)) == rows_of(spark.sql(batch))
