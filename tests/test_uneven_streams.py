"""Streams whose topics are read unevenly, with late and redelivered records, lose nothing."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from keyflow import schemas
from keyflow.operators.topk import board_changelog
from keyflow.plans import changes, leaderboard, twin
from keyflow.sources.keyed_lines import decode_lines
from keyflow.sources.topics import load
from keyflow.streaming.jobs import read_results, season_changes_stream
from keyflow.streaming.leaderboard import current_boards, leaderboard_stream
from keyflow.streaming.runner import previous_batch
from keyflow.streaming.twin import read_twin_updates, twin_stream
from keyflow.streaming.twin_table import current_twin_table, twin_table_stream
from keyflow.streaming.vitals import closed_windows_stream
from tests.oracle import assert_same, duck, rows_of


def _by_partition(spark, folder, table, dest, run):
    """One file and one run for each partition, newest partition first, then some records again."""
    rows = load(spark, folder, table)
    for partition in (3, 2, 1, 0):
        rows.where(F.col("partition") == partition).coalesce(1).write.mode("append").parquet(dest)
        run()
    rows.where("offset % 5 = 0").coalesce(1).write.mode("append").parquet(dest)
    run()


def test_season_changes_stream_keeps_late_records(spark, sf0001, scratch):
    src, out, ckpt = (os.path.join(scratch, d) for d in ("src", "out", "ckpt"))
    _by_partition(spark, sf0001, "production_changes", src, lambda: season_changes_stream(spark, src, out, ckpt))
    got = read_results(spark, out).select(*changes.SEASON_CHANGE_COLUMNS)
    assert rows_of(got) == rows_of(changes.season_changes_job(spark, sf0001))
    rejects = spark.read.parquet(f"{out}/rejects").drop("batch")
    assert rows_of(rejects) == rows_of(changes.change_rejects(spark, sf0001))


def test_twin_stream_keeps_late_records(spark, sf0001, scratch):
    reported, desired, out, ckpt = (os.path.join(scratch, d) for d in ("reported", "desired", "out", "ckpt"))
    for partition in (3, 0, 2, 1):
        for table, dest in (("reported_states", reported), ("desired_states", desired)):
            load(spark, sf0001, table).where(F.col("partition") == partition).coalesce(1).write.mode(
                "append").parquet(dest)
        twin_stream(spark, reported, desired, f"{scratch}/state", out, ckpt)
    columns = ["key", "partition", "offset", "pos"]
    assert rows_of(read_twin_updates(spark, out).select(*columns)) == rows_of(
        twin.twin_state_changelog(spark, sf0001).select(*columns))


def test_twin_table_doesnt_depend_on_how_input_is_cut(spark, sf0001, scratch):
    reported, desired, state, out, ckpt = (os.path.join(scratch, d) for d in (
        "reported", "desired", "state", "out", "ckpt"))
    # Later records first, so the second run brings older ones.
    for late in (True, False):
        for table, dest in (("reported_states", reported), ("desired_states", desired)):
            load(spark, sf0001, table).where((F.col("record_ts") >= "2026-02-12") == late).coalesce(1).write.mode(
                "append").parquet(dest)
        twin_table_stream(spark, reported, desired, state, out, ckpt)
    table = current_twin_table(spark, state, twin.clock_after_records(spark, sf0001))
    assert_same(table, duck(sf0001), twin.TWIN_TABLE_SQL)
    assert table.where("expired_at IS NOT NULL").count() > 0
    assert rows_of(table.where("expired_at IS NULL").drop("expired_at")) == rows_of(twin.digital_twin_job(spark, sf0001))
    for name, query in (("commands", twin.high_wind_shutdowns), ("changes", twin.twin_state_changelog)):
        assert spark.read.json(f"{out}/{name}").count() == query(spark, sf0001).count()
    assert rows_of(spark.read.parquet(f"{out}/rejects").drop("batch")) == rows_of(twin.turbine_rejects(spark, sf0001))
    # Devices that stay silent are told of, though no record of theirs arrives.
    told = {r.key for r in spark.read.json(f"{out}/expired").collect()}
    assert {r.key for r in table.where("expired_at IS NOT NULL").collect()} <= told


@pytest.mark.parametrize("first", ["tables", "scores"])
def test_leaderboard_stream_with_one_topic_ahead(spark, sf0001, scratch, first):
    topics = {t: os.path.join(scratch, t) for t in ("score_events", "players", "products")}
    state, out, ckpt = (os.path.join(scratch, d) for d in ("state", "out", "ckpt"))
    order = [["players", "products"], ["score_events"]]
    for step in order if first == "tables" else order[::-1]:
        for table, dest in topics.items():
            rows = load(spark, sf0001, table)
            (rows if table in step else rows.limit(0)).coalesce(1).write.mode("append").parquet(dest)
        leaderboard_stream(spark, topics, state, out, ckpt)
    assert rows_of(current_boards(spark, state)) == rows_of(leaderboard.leaderboard_job(spark, sf0001))


def test_board_updates_keep_large_ids(spark):
    # Made-up scores; ids beyond the integers that doubles hold exactly, one null.
    big = 2 ** 53 + 1
    rows = [(1, big, 1.0, big), (2, big, 2.0, None), (3, None, 5.0, big + 2)]
    got = board_changelog(spark.createDataFrame(rows, "t long, game long, score double, player long"),
                          "game", "score", ["t"], ["player"], 3, F.lit(0).cast("long"), keep=["t"])
    assert {r.t: (r.game, r.b1_player, r.b2_player, r.b3_player) for r in got.collect()} == {
        1: (big, big, None, None), 2: (big, None, big, None), 3: (None, big + 2, None, None)}


def test_lines_decode_strictly(spark):
    # Made-up lines, some with damage.
    lines = ['{"player_id":"5","score":1.5}', '{"player_id":"abc"}', '{"player_id":7} more', '{"player_id":7}}',
             '{"player_id":7}] {}', '{"player_id":7}, {}', "[1]", '{"score":"x"}', "{}"]
    table = spark.createDataFrame([("f", i, line) for i, line in enumerate(lines)], "source string, line_no long, value string")
    got = decode_lines(table, schemas.SCORE_EVENT, keyed=False).orderBy("line_no").collect()
    assert [r.reject for r in got] == [None, "bad_field", *["bad_json"] * 5, "bad_field", None]
    assert (got[0].player_id, got[0].score) == (5, 1.5)


def test_folded_twin_table_equals_all_records(spark, sf0001, scratch):
    reported, desired, state, out, ckpt = (os.path.join(scratch, d) for d in (
        "reported", "desired", "state", "out", "ckpt"))
    # Partitions are read in arrival order, but one lags behind until the last run.
    days = ("2026-02-08", "2026-02-20", "2027-01-01")
    for i, day in enumerate(days):
        for table, dest in (("reported_states", reported), ("desired_states", desired)):
            until = lambda d: F.when(F.col("partition") == 2, F.lit("2026-02-05" if d < days[2] else d)).otherwise(F.lit(d))
            rows = load(spark, sf0001, table).where(F.col("record_ts") < until(day).cast("timestamp"))
            if i:
                rows = rows.where(F.col("record_ts") >= until(days[i - 1]).cast("timestamp"))
            rows.coalesce(1).write.mode("append").parquet(dest)
        twin_table_stream(spark, reported, desired, state, out, ckpt, partitions=4)
    table = current_twin_table(spark, state, twin.clock_after_records(spark, sf0001))
    assert_same(table, duck(sf0001), twin.TWIN_TABLE_SQL)
    folded, stored = previous_batch(spark, f"{state}/table", 1 << 62), spark.read.parquet(f"{state}/events")
    assert folded.count() < stored.count() / 2


def test_late_pulses_are_counted_with_their_windows(spark, scratch):
    # Made-up pulses of one patient; the second batch brings one for a minute that has closed.
    source, state, out, ckpt = (os.path.join(scratch, d) for d in ("pulses", "state", "out", "ckpt"))
    for batch in ([(1, "2026-02-02T10:00:10Z"), (2, "2026-02-02T10:05:00Z")], [(3, "2026-02-02T10:00:20Z")]):
        rows = [(offset, 0, None, "p", text) for offset, text in batch]
        spark.createDataFrame(rows, schemas.PULSE_EVENTS).coalesce(1).write.mode("append").parquet(source)
        closed_windows_stream(spark, source, state, out, ckpt)
    assert [r["count"] for r in spark.read.parquet(f"{out}/closed_windows").collect()] == [1]
    windows = previous_batch(spark, f"{state}/windows", 2)
    assert sorted((r["count"], r["late_pulses"]) for r in windows.collect()) == [(0, 1), (1, 0)]
    patient = previous_batch(spark, f"{state}/patients", 2).first()
    assert (patient["latest"]["heart_rate"], patient["late_pulses"]) == (1, 1)
