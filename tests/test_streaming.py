"""Continuous jobs fed in two increments with a restart equal their batch form.

Each source table is cut at its median record time.  The first part is
written to a topic folder and the stream runs until caught up and stops;
then the rest is written and the same query restarts from its checkpoint.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import random

from pyspark.sql import functions as F

from keyflow import schemas
from keyflow.operators.event_time import offset_chunk_width, with_parsed_time
from keyflow.plans import changes, leaderboard, twin, vitals
from keyflow.sources.topics import load
from keyflow.streaming.jobs import read_results, season_changes_stream
from keyflow.streaming.leaderboard import current_boards, estimated_games, leaderboard_stream
from keyflow.streaming.runner import previous_batch
from keyflow.streaming.twin import read_twin_updates, twin_stream
from keyflow.streaming.vitals import _timed, alerts_stream, closed_windows_stream, read_alerts, ward_status
from tests.conftest import data_dir
from tests.oracle import rows_of

T0 = dt.datetime(2026, 2, 10, 0, 0, 0)


def _feed(spark, folder, tables, dest, run):
    """Write each table in two parts under ``dest``, running ``run`` after each."""
    us = F.unix_micros("record_ts")
    times = None
    for t in tables:
        part = load(spark, folder, t).select(us.alias("us"))
        times = part if times is None else times.unionByName(part)
    cut = int(times.approxQuantile("us", [0.5], 0.0)[0])
    paths = {t: os.path.join(dest, t) for t in tables}
    for cond in (us < cut, us >= cut):
        for t in tables:
            load(spark, folder, t).where(cond).coalesce(1).write.mode("append").parquet(paths[t])
        run(paths)


def test_season_changes_stream_equals_batch(spark, scratch):
    folder = data_dir("sf0.001")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    _feed(spark, folder, ["production_changes"], os.path.join(scratch, "src"),
          lambda p: season_changes_stream(spark, p["production_changes"], out, ckpt,
                                          max_files_per_trigger=1))
    got = read_results(spark, out).select(*changes.SEASON_CHANGE_COLUMNS)
    assert rows_of(got) == rows_of(changes.season_changes_job(spark, folder))


def test_leaderboard_stream_equals_batch(spark, scratch):
    folder = data_dir("sf0.001")
    state, out = os.path.join(scratch, "state"), os.path.join(scratch, "out")
    ckpt = os.path.join(scratch, "ckpt")
    _feed(spark, folder, ["score_events", "players", "products"], os.path.join(scratch, "src"),
          lambda p: leaderboard_stream(spark, p, state, out, ckpt, max_files_per_trigger=1, partitions=4))
    want = leaderboard.leaderboard_job(spark, folder)
    assert rows_of(current_boards(spark, state)) == rows_of(want)
    assert abs(estimated_games(spark, state).first()[0] / want.count() - 1) < 0.05
    # Only versions that a later score can still need are kept, and scores without a player or game don't wait on.
    kept = previous_batch(spark, f"{state}/players", 1 << 62)
    assert kept.count() < load(spark, folder, "players").count()
    lost = spark.read.parquet(f"{out}/lost").select("partition", "offset")
    waiting = previous_batch(spark, f"{state}/waiting", 1 << 62).select("partition", "offset")
    assert rows_of(lost.unionByName(waiting)) == rows_of(leaderboard.lost_scores(spark, folder).select("partition", "offset"))
    updates = spark.read.json(f"{out}/updates")
    assert updates.count() == leaderboard.scores_enriched(spark, folder).count()


def test_scores_without_a_player_wait_until_the_tables_are_past_them(spark, scratch):
    # Made-up topics of one partition. The score of player 9 comes before anything is known of 9.
    topics = {t: f"{scratch}/{t}" for t in ("score_events", "players", "products")}
    at = lambda seconds: T0 + dt.timedelta(seconds=seconds)

    def batch(scores, players, products):
        for table, rows in zip(topics, (scores, players, products)):
            _write(spark, rows, schemas.TOPICS[table], topics[table])
        leaderboard_stream(spark, topics, f"{scratch}/state", f"{scratch}/out", f"{scratch}/ckpt", partitions=1)
        waiting = previous_batch(spark, f"{scratch}/state/waiting", 1 << 62)
        return waiting.count(), spark.read.parquet(f"{scratch}/out/lost").count()

    first = [(1, 0, at(0), "1", 1, "Ann"), (2, 0, at(1), "1", 1, "Anna")]
    assert batch([(1, 0, at(5), 1, 7, 3.0), (2, 0, at(6), 9, 7, 4.0)], first, [(1, 0, at(0), "7", 7, "Go")]) == (1, 0)
    assert batch([], [(3, 0, at(9), "9", 9, "Ida")], [(2, 0, at(9), "8", 8, "Chess")]) == (0, 1)
    versions = previous_batch(spark, f"{scratch}/state/players", 1 << 62)
    assert sorted(r.name for r in versions.collect()) == ["Anna", "Ida"]
    assert [len(r.high_scores) for r in current_boards(spark, f"{scratch}/state").collect()] == [1]


def test_twin_stream_publishes_every_record(spark, scratch):
    folder = data_dir("sf0.001")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    _feed(spark, folder, ["reported_states", "desired_states"], os.path.join(scratch, "src"),
          lambda p: twin_stream(spark, p["reported_states"], p["desired_states"], f"{scratch}/state", out, ckpt))
    # However the input is cut, the twins are those of one scan over all records.
    columns = ["key", "source", "partition", "offset", "pos", "value"]
    events = twin.with_commands(twin.turbine_records(load(spark, folder, "reported_states"), load(spark, folder, "desired_states")))
    want = twin.encode_twins(twin.live_changelog(events)).withColumnRenamed("json", "value")
    assert rows_of(read_twin_updates(spark, out).select(*columns)) == rows_of(want.select(*columns))


DAY = 86_400


def _write(spark, rows, schema, path):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(path)


def _iso(seconds: float) -> str:
    return (T0 + dt.timedelta(seconds=seconds)).strftime("%Y-%m-%dT%H:%M:%S.%f")[:-3] + "Z"


def test_twin_stream_expires_devices_on_the_append_clock(spark, scratch):
    reported, desired = os.path.join(scratch, "reported"), os.path.join(scratch, "desired")
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")

    def rec(offset, seconds, key, wind, power, kind):
        return (offset, 0, T0 + dt.timedelta(seconds=seconds), key, _iso(seconds), wind, power,
                kind)

    # Made-up turbines: d1 reports once and is silent for eight days, d2
    # reports daily; 7 days is the maximum age.
    first = [rec(1, 0, "d1", 10.0, "ON", "REPORTED"), rec(2, DAY, "d2", 20.0, "ON", "REPORTED")]
    later = [rec(3, 2 * DAY, "d2", 30.0, "ON", "REPORTED")]
    wish = [rec(1, 8 * DAY, "d1", 0.0, "OFF", "DESIRED")]
    _write(spark, first, schemas.TURBINE_STATES, reported)
    _write(spark, [], schemas.TURBINE_STATES, desired)
    twin_stream(spark, reported, desired, f"{scratch}/state", out, ckpt)
    _write(spark, later, schemas.TURBINE_STATES, reported)
    _write(spark, wish, schemas.TURBINE_STATES, desired)
    twin_stream(spark, reported, desired, f"{scratch}/state", out, ckpt)

    got = {(r["key"], r["source"], r["offset"]): json.loads(r["value"])
           for r in read_twin_updates(spark, out).collect()}
    assert set(got) == {("d1", "reported", 1), ("d2", "reported", 2), ("d2", "reported", 3),
                        ("d1", "desired", 1)}
    assert got[("d2", "reported", 3)]["reported"]["wind_speed_mph"] == 30.0
    # d1 was swept before its desired state arrived, so it restarts empty.
    assert got[("d1", "desired", 1)] == {"desired": {
        "timestamp": _iso(8 * DAY), "wind_speed_mph": 0.0, "power": "OFF", "type": "DESIRED"}}


def _replayed(events):
    """The twin after each event, one by one, with the sweeps between them; rows must be in arrival order."""
    sweep, age, twins, out = 300, 7 * DAY, {}, []
    for e in events:
        wall, at = e["record_ts"].timestamp(), e["event_time"].timestamp()
        slots = twins.setdefault(e["key"], {})
        if "REPORTED" in slots and -(-max(slots["REPORTED"][1], slots["REPORTED"][2] + age) // sweep) * sweep < wall:
            slots.clear()
        slots[e["type"]] = (e["offset"], wall, at)
        out.append((e["source"], e["partition"], e["offset"], e["pos"],
                    *(slots[t][0] if t in slots else None for t in ("DESIRED", "REPORTED"))))
    return out


def test_live_twins_equal_a_replay_record_by_record(spark, odd):
    events = twin.with_commands(twin.turbine_records(load(spark, odd, "reported_states"), load(spark, odd, "desired_states")))
    # The time of a state tells which record wrote it, so let it be the offset.
    marked = events.withColumn("timestamp", F.col("offset").cast("string"))
    got = twin.live_changelog(marked, 60).selectExpr(
        "source", "partition", "offset", "pos", "CAST(desired.timestamp AS long)", "CAST(reported.timestamp AS long)")
    want = _replayed(events.orderBy(*twin.ORDER).collect())
    assert sorted(map(str, want)) == sorted(str(tuple(r)) for r in got.collect())


def test_folding_events_keeps_the_twin_table(spark):
    # Made-up turbines that often stay silent for more than a week, some with reports that come days late.
    rng = random.Random(5)
    rows = []
    for n, hour in enumerate(sorted(rng.sample(range(24 * 90), 120))):
        at, late = T0 + dt.timedelta(hours=hour), dt.timedelta(days=rng.choice([0, 0, 0, 6, 8]))
        rows.append((n, 0, at, f"d{rng.randrange(12)}", at.isoformat(), 1.0, "ON", rng.choice(["REPORTED", "DESIRED"]),
                     "reported", 0, at - late, 0))
    events = spark.createDataFrame(rows, "offset long, partition int, record_ts timestamp, key string, timestamp string, "
                                   "wind_speed_mph double, power string, type string, source string, _src int, "
                                   "event_time timestamp, pos int").persist()
    as_of = F.lit(T0 + dt.timedelta(days=91))
    want = rows_of(twin.twin_table(events, as_of))
    kept = events
    for day in (30, 60, 85):
        kept = twin.folded(kept, F.lit(T0 + dt.timedelta(days=day)))
        assert rows_of(twin.twin_table(kept, as_of)) == want
    assert kept.where("deleted_at IS NOT NULL").count() > 5 and kept.count() < 40
    got = [(r.source, r.partition, r.offset, r.pos, r.desired and r.desired.timestamp, r.reported and r.reported.timestamp)
           for r in twin.live_changelog(events).orderBy("offset").collect()]
    stamp = {row[0]: row[4] for row in rows}
    assert got == [(*r[:4], *(stamp.get(n) for n in r[4:])) for r in _replayed(events.orderBy("offset").collect())]


def _monitor(spark, root):
    """Run both monitoring queries over the topic folders under ``root``."""
    closed_windows_stream(spark, f"{root}/pulse_events", f"{root}/windows", f"{root}/out", f"{root}/ck1")
    alerts_stream(spark, f"{root}/out/closed_windows", f"{root}/body_temps", f"{root}/alerts", f"{root}/out2", f"{root}/ck2")


def test_vital_streams_raise_an_alert(spark, scratch):
    # Made-up monitor readings: 120 beats in the first minute, a fever ten
    # seconds after it, and beats ten minutes later that close the window.
    beats = [(i, 0, T0 + dt.timedelta(seconds=i / 2), "p1", _iso(i / 2)) for i in range(120)]
    beats += [(200 + i, 0, T0 + dt.timedelta(seconds=600 + i), "p1", _iso(600 + i))
              for i in range(3)]
    fever = [(1, 0, T0 + dt.timedelta(seconds=70), "p1", _iso(70), 102.2, "F"),
             (2, 0, T0 + dt.timedelta(seconds=71), "p1", _iso(71), 99.0, "F")]
    _write(spark, beats, schemas.PULSE_EVENTS, f"{scratch}/pulse_events")
    _write(spark, fever, schemas.BODY_TEMPS, f"{scratch}/body_temps")
    _monitor(spark, scratch)
    assert [(r.key, json.loads(r.value)) for r in read_alerts(spark, f"{scratch}/out2").collect()] == [
        ("p1", {"heart_rate": 120, "body_temp": {"timestamp": _iso(70), "temperature": 102.2, "unit": "F"}})]
    row = ward_status(spark, f"{scratch}/windows", f"{scratch}/alerts").first()
    assert (row.heart_rate, row.temperature, row.late_pulses, row.alerts) == (120, 99.0, 0, 1)


def test_vital_streams_equal_batch_when_partitions_are_read_unevenly(spark, sf0001, scratch):
    # Partition p is at its offset quantile ``shares[p]`` after the first run; then some records come again.
    shares = {"pulse_events": [0.2, 1.0, 0.6, 0.0], "body_temps": [1.0, 0.0, 0.3, 0.9]}
    for later in (False, True):
        for table, share in shares.items():
            rows = load(spark, sf0001, table)
            cuts = {r.partition: r.cuts for r in rows.groupBy("partition").agg(F.percentile_approx(
                "offset", [i / 10 for i in range(11)]).alias("cuts")).collect()}
            cut = F.element_at(F.create_map(*(F.lit(x) for p, c in cuts.items() for x in (
                p, c[int(share[p] * 10)] if share[p] else -1))), F.col("partition"))
            part = rows.where((F.col("offset") > cut) | (F.col("offset") % 7 == 0) if later else F.col("offset") <= cut)
            part.coalesce(1).write.mode("append").parquet(f"{scratch}/{table}")
        _monitor(spark, scratch)
    names = ["key", "window_start", "heart_rate", "temp_partition", "temp_offset"]
    alerts = read_alerts(spark, f"{scratch}/out2").withColumn("heart_rate", F.get_json_object("value", "$.heart_rate").cast("int"))
    assert rows_of(alerts.select(names)) == rows_of(vitals.vital_alerts_job(spark, sf0001).select(names))
    windows = spark.read.parquet(f"{scratch}/out/closed_windows").drop("batch")
    assert rows_of(windows) == rows_of(vitals.closed_pulse_windows(spark, sf0001))
    rejects = spark.read.parquet(f"{scratch}/out/rejects").withColumn("source", F.lit("pulse")).unionByName(
        spark.read.parquet(f"{scratch}/out2/rejects").withColumn("source", F.lit("temp"))).drop("batch")
    assert rows_of(rejects.select("source", "partition", "offset", "reason")) == rows_of(vitals.vital_rejects(spark, sf0001))
    ward = ward_status(spark, f"{scratch}/windows", f"{scratch}/alerts")
    assert rows_of(ward.select("key", "late_pulses").where("late_pulses > 0")) == rows_of(
        vitals.late_pulses(spark, sf0001).groupBy("key").count())


def test_unread_records_are_timed_once_each(spark, scratch):
    # Made-up readings: copies within a batch and from an earlier one, a record without a time, and a bad time.
    at = "2026-02-10T00:0{}:00Z".format
    first = [(0, 1, "a", at(1)), (0, 1, "a", at(1)), (0, 2, "a", None), (0, 3, "b", "soon")]
    second = [(0, 3, "b", "soon"), (0, 4, "b", None), (0, 4, "b", None), (0, 5, "a", at(3)), (1, 1, "c", None)]
    schema = "partition int, offset long, key string, timestamp string"
    got = []
    for batch_id, rows in enumerate((first, second)):
        timed, clocks = _timed(with_parsed_time(spark.createDataFrame(rows, schema)), scratch, batch_id, keep=[])
        got.append(sorted((r.partition, r.offset, r.event_time and r.event_time.minute, r.time_reject)
                          for r in timed.collect()))
    assert got == [[(0, 1, 1, None), (0, 2, 1, None), (0, 3, None, "bad_timestamp")],
                   [(0, 4, 1, None), (0, 5, 3, None), (1, 1, None, "no_time")]]
    assert {r.partition: r.stream_time and r.stream_time.minute for r in clocks.collect()} == {0: 3, 1: None}


def test_chunk_width_of_few_far_records_is_a_long(spark):
    # Made-up offsets.
    far = spark.createDataFrame([(0, 1), (0, 10 ** 15)], "partition int, offset long")
    assert offset_chunk_width(far) < 2 ** 63
