"""Operators on small rows built here, each checked against a brute-force version.

The inputs include the awkward cases: ties, one hot group spread over many
chunks, nulls, tombstones, events before any version, and equal times.
"""

from __future__ import annotations

import datetime as dt
import random
import re

from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyflow import schemas
from keyflow.operators.changelog import as_of_join, latest_per_key
from keyflow.operators.joins import interval_join, lookup_join
from keyflow.operators.prefix import (LONGEST_CHUNK_SECONDS, busiest_group_seconds, number_bucket, running_last,
                                      running_max, with_position)
from keyflow.operators.topk import board_changelog, first_per_value, top_distinct, top_k
from keyflow.plans.leaderboard import (LEADERBOARD_CHANGELOG_SQL, approx_game_count, game_sketches,
                                      board_updates, boards, enrich_scores)
from keyflow.plans.twin import device_chunk_seconds
from keyflow.plans.vitals import alert_episodes, episodes
from keyflow.sources.topics import load
from tests.conftest import data_dir
from tests.oracle import assert_same, duck, norm

T0 = dt.datetime(2026, 2, 10, 0, 0, 0)


def _ts(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def _scores(n: int, seed: int = 7):
    """Scores for a few groups; group 1 is hot, values repeat often."""
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        g = 1 if rng.random() < 0.5 else rng.randint(2, 6)
        rows.append((g, i, rng.randint(0, 30) * 10.0, f"p{rng.randint(1, 9)}"))
    return rows


SCORE_SCHEMA = "g long, seq long, score double, who string"


def _brute_boards(rows, k):
    """The board after every row, by sequence number, folded in plain Python."""
    boards, out = {}, {}
    for g, seq, score, who in sorted(rows, key=lambda r: r[1]):
        board = boards.setdefault(g, [])
        if all(score != s for s, _ in board):
            board.append((score, who))
            board.sort(key=lambda e: -e[0])
            del board[k:]
        out[seq] = [tuple(e) for e in board]
    return out


def test_board_changelog_matches_fold(spark):
    rows = _scores(400)
    df = spark.createDataFrame(rows, SCORE_SCHEMA)
    k = 3
    # Chunks of 25 rows: the hot group spans many chunks, each with a carry.
    got = board_changelog(df, "g", "score", ["seq"], ["who"], k,
                          number_bucket("seq", 25), keep=["seq"]).collect()
    want = _brute_boards(rows, k)
    assert len(got) == len(rows)
    for r in got:
        board = [(r[f"b{i}_score"], r[f"b{i}_who"]) for i in range(1, k + 1)
                 if r[f"b{i}_score"] is not None]
        assert board == want[r["seq"]], r["seq"]


def test_board_changelog_null_group_is_one_board(spark):
    rows = [(None, 1, 5.0, "a"), (None, 2, 9.0, "b"), (None, 3, 5.0, "c"), (2, 4, 1.0, "d")]
    df = spark.createDataFrame(rows, SCORE_SCHEMA)
    got = {r["seq"]: (r["b1_score"], r["b2_score"]) for r in board_changelog(
        df, "g", "score", ["seq"], ["who"], 3, number_bucket("seq", 2), keep=["seq"]).collect()}
    assert got == {1: (5.0, None), 2: (9.0, 5.0), 3: (9.0, 5.0), 4: (1.0, None)}


def test_first_per_value_and_top_k(spark):
    rows = _scores(300, seed=3)
    df = spark.createDataFrame(rows, SCORE_SCHEMA)
    firsts = first_per_value(df, ["g"], "score", ["seq"])
    got = sorted(norm(r) for r in top_k(firsts, ["g"], "score", 3, ["seq"]).collect())
    seen, best = set(), {}
    for g, seq, score, who in sorted(rows, key=lambda r: r[1]):
        if (g, score) not in seen:
            seen.add((g, score))
            best.setdefault(g, []).append((g, seq, score, who))
    want = []
    for g, items in best.items():
        items.sort(key=lambda r: (-r[2], r[1]))
        want += [(*r, i + 1) for i, r in enumerate(items[:3])]
    assert got == sorted(want)


def _brute_running(rows, include_current):
    """Last non-null ``v`` and running max of ``v`` per group, by ``t``."""
    last, top, out = {}, {}, {}
    for g, t, v in sorted(rows, key=lambda r: (r[0], r[1])):
        if include_current and v is not None:
            last[g] = v
            top[g] = max(top.get(g, v), v)
        out[(g, t)] = (last.get(g), top.get(g))
        if not include_current and v is not None:
            last[g] = v
            top[g] = max(top.get(g, v), v)
    return out


def test_running_last_and_max(spark):
    rng = random.Random(11)
    rows = [(rng.choice(["a", "a", "a", "b", "c"]), t,
             rng.choice([None, None, rng.randint(0, 99)])) for t in range(300)]
    df = spark.createDataFrame(rows, "g string, t long, v long")
    for include in (True, False):
        lasts = running_last(df, ["g"], ["t"], {"last": F.col("v")}, number_bucket("t", 17),
                             include_current=include)
        both = running_max(lasts, ["g"], ["t"], {"top": F.col("v")}, number_bucket("t", 17),
                           include_current=include)
        got = {(r["g"], r["t"]): (r["last"], r["top"]) for r in both.collect()}
        assert got == _brute_running(rows, include)


def test_running_last_descending_gives_next_value(spark):
    rows = [("a", 1, None), ("a", 2, 5), ("a", 3, None), ("a", 4, 8), ("a", 5, None)]
    df = spark.createDataFrame(rows, "g string, t long, v long")
    got = {r["t"]: r["nxt"] for r in running_last(
        df, ["g"], ["t"], {"nxt": F.col("v")}, number_bucket("t", 2), descending=True).collect()}
    assert got == {1: 5, 2: 5, 3: 8, 4: 8, 5: None}


def test_with_position_numbers_rows_in_order(spark):
    rng = random.Random(5)
    rows = [(rng.randint(0, 50), i) for i in range(200)]
    df = spark.createDataFrame(rows, "t long, id long")
    got = {r["id"]: r["seq"] for r in
           with_position(df, ["t", "id"], number_bucket("t", 7)).collect()}
    want = {id_: n + 1 for n, (t, id_) in enumerate(sorted(rows))}
    assert got == want


VERSIONS = [
    # key, record_ts seconds, partition, offset, name (None with id None = tombstone), id
    ("1", 10, 0, 1, "ann", 1),
    ("1", 20, 0, 2, "Ann", 1),
    ("1", 20, 1, 1, "ANN", 1),   # same time, later partition: wins at t=20
    ("1", 30, 0, 3, None, None),  # deleted
    ("1", 40, 0, 4, "ann again", 1),
    ("2", 15, 1, 2, None, 2),    # a value without a name is not a delete
    ("3", 50, 1, 3, "late", 3),
]
VERSION_SCHEMA = "key string, record_ts timestamp, partition int, offset long, name string, id long"


def _versions(spark):
    return spark.createDataFrame([(k, _ts(t), p, o, n, i) for k, t, p, o, n, i in VERSIONS],
                                 VERSION_SCHEMA)


def _brute_as_of(events):
    out = []
    for pid, t, p, o in events:
        cands = [v for v in VERSIONS if v[0] == pid and v[1] <= t]
        if not cands:
            continue
        v = max(cands, key=lambda v: (v[1], v[2], v[3]))
        if v[4] is None and v[5] is None:
            continue
        out.append((pid, p, o, v[4], v[5]))
    return sorted(out, key=repr)


def test_as_of_join_both_plans_match(spark):
    events = [("1", 5, 0, 100), ("1", 10, 0, 101), ("1", 20, 0, 102), ("1", 25, 2, 103),
              ("1", 30, 0, 104), ("1", 45, 0, 105), ("2", 16, 1, 106), ("3", 49, 1, 107),
              ("4", 60, 1, 108), (None, 60, 1, 109)]
    ev = spark.createDataFrame([(k, _ts(t), p, o) for k, t, p, o in events],
                               "pid string, record_ts timestamp, partition int, offset long")
    tomb = F.col("id").isNull() & F.col("name").isNull()
    want = _brute_as_of([e for e in events if e[0] is not None])
    for limit in (None, 1000, 2):  # scan plan, broadcast plan, too big to broadcast
        got = as_of_join(ev, _versions(spark), event_key=F.col("pid"), table_key="key",
                         values={"name": "name", "id": "id"}, tombstone=tomb,
                         bucket_seconds=7, broadcast_max_rows=limit)
        rows = sorted((norm(r) for r in got.select("pid", "partition", "offset", "name", "id")
                       .collect()), key=repr)
        assert rows == want, limit


def test_latest_per_key_applies_deletes(spark):
    tomb = F.col("id").isNull() & F.col("name").isNull()
    got = {r["key"]: (r["name"], r["id"]) for r in latest_per_key(
        _versions(spark), "key", ["record_ts", "partition", "offset"], ["name", "id"],
        tomb).collect()}
    assert got == {"1": ("ann again", 1), "2": (None, 2), "3": ("late", 3)}


def test_interval_join_returns_every_pair_within_bounds(spark):
    rng = random.Random(9)
    left = [(rng.choice("xxy"), i, _ts(rng.randint(0, 600))) for i in range(60)]
    right = [(rng.choice("xyz"), 1000 + i, _ts(rng.randint(0, 600))) for i in range(60)]
    lf = spark.createDataFrame(left, "k string, lid long, lt timestamp")
    rf = spark.createDataFrame(right, "rk string, rid long, rt timestamp")
    within = 45_000
    got = sorted((r["lid"], r["rid"]) for r in
                 interval_join(lf, rf, "k", "rk", "lt", "rt", within).collect())
    want = sorted((a[1], b[1]) for a in left for b in right
                  if a[0] == b[0] and abs((b[2] - a[2]).total_seconds() * 1000) <= within)
    assert got == want and want


def test_lookup_join_same_rows_either_plan(spark):
    facts = spark.range(50).withColumn("k", F.col("id") % 7)
    dim = spark.range(7).select(F.col("id").alias("k"), (F.col("id") * 10).alias("v"))
    small = sorted(tuple(r) for r in lookup_join(facts, dim, "k", broadcast_max_rows=100)
                   .select("id", "v").collect())
    large = sorted(tuple(r) for r in lookup_join(facts, dim, "k", broadcast_max_rows=3)
                   .select("id", "v").collect())
    assert small == large and len(small) == 50


def test_board_changelog_schema(spark):
    df = spark.createDataFrame(_scores(10), SCORE_SCHEMA)
    out = board_changelog(df, "g", "score", ["seq"], ["who"], 2, number_bucket("seq", 5))
    assert out.schema["b2_score"].dataType == T.DoubleType()
    assert out.columns == ["g", "b1_score", "b1_who", "b2_score", "b2_who"]


def test_approx_game_count_is_close(spark):
    # 5,000 distinct game ids repeated unevenly, plus nulls that are not counted.
    ids = spark.range(200_000).select(
        F.when(F.col("id") % 97 == 0, F.lit(None)).otherwise(F.col("id") % 5000)
        .alias("product_id"))
    halves = [game_sketches(ids.where(half)) for half in ("product_id < 3000", "product_id >= 2000")]
    est = approx_game_count(halves[0].unionByName(halves[1])).first()["games_estimate"]
    assert abs(est - 5000) / 5000 <= 0.05


def test_busiest_group_sets_chunk_width(spark):
    # Group "hot" has 1,000 rows over 100 seconds; "cold" has 10 over 1,000.
    rows = [("hot", _ts(i / 10)) for i in range(1000)] + [("cold", _ts(i * 100)) for i in range(10)]
    df = spark.createDataFrame(rows + [(None, _ts(0))] * 50, "g string, t timestamp")
    assert busiest_group_seconds(df, "g", "t", 50, 3600) == 5
    assert busiest_group_seconds(df, "g", "t", 10**9, 3600) == 3600
    assert busiest_group_seconds(df.where("g = 'none'"), "g", "t", 50, 3600) == 3600


def test_leaderboard_changelog_with_minute_chunks_matches_sql(spark):
    folder = data_dir("odd")
    enriched = enrich_scores(load(spark, folder, "score_events"), load(spark, folder, "players"),
                             load(spark, folder, "products"), chunk_seconds=60)
    updates = board_updates(enriched, chunk_seconds=60)
    assert_same(updates, duck(folder), LEADERBOARD_CHANGELOG_SQL)


def test_busiest_group_over_several_keys(spark):
    # "a" is the busiest player (20 rows/s); game 1 only reaches 10 rows/s.
    rows = [("a", 1 + i % 2, _ts(i / 20)) for i in range(200)] + [(None, 3, _ts(0))] * 5
    df = spark.createDataFrame(rows, "player string, game long, t timestamp")
    assert busiest_group_seconds(df, ["player", "game"], "t", 40, 3600) == 2
    assert busiest_group_seconds(df, ["game"], "t", 40, 3600) == 4


def test_running_max_total_is_the_group_maximum(spark):
    rng = random.Random(13)
    rows = [(rng.choice("aab"), t, rng.choice([None, rng.randint(0, 99)])) for t in range(120)]
    df = spark.createDataFrame(rows, "g string, t long, v long")
    out = running_max(df, ["g"], ["t"], {"top": F.col("v")}, number_bucket("t", 9),
                      with_total=True)
    want = {}
    for g, _, v in rows:
        if v is not None:
            want[g] = max(want.get(g, v), v)
    assert {(r["g"], r["top_total"]) for r in out.collect()} == set(want.items())


def test_running_max_shuffles_a_value_once(spark):
    df = spark.createDataFrame([("a", 1, 5), ("a", 2, None), (None, 1, 7), ("a", 2, None)], "g string, t long, v long")
    out = running_max(df, ["g"], ["t"], {"top": F.col("v")}, number_bucket("t", 9), drop_copies=True)
    assert sorted(map(str, map(tuple, out.collect()))) == ["('a', 1, 5, 5)", "('a', 2, None, 5)", "(None, 1, 7, 7)"]
    plan = re.sub(r"#\d+L?", "", out._jdf.queryExecution().optimizedPlan().toString())
    assert "Window" in plan and "v AS " not in plan


def test_alert_episodes_break_after_the_gap(spark):
    minute = lambda m: _ts(60 * m)
    # Windows 0, 5 and 10 follow each other at exactly the gap; 16 starts anew; 5 has two readings.
    rows = [("p", minute(0), 110, 101.0), ("p", minute(5), 120, 100.5), ("p", minute(5), 120, 103.0),
            ("p", minute(10), 105, 101.0), ("p", minute(16), 140, 102.0), ("q", minute(16), 100, 101.5)]
    alerts = spark.createDataFrame(rows, "key string, window_start timestamp, heart_rate int, t double").select(
        "key", "window_start", "heart_rate", F.struct(F.col("t").alias("temperature")).alias("body_temp"))
    got = sorted(tuple(r) for r in episodes(alerts).select(
        "key", "started", "ended", "alerts", "peak_heart_rate", "peak_temperature").collect())
    assert got == [("p", minute(0), minute(11), 4, 120, 103.0), ("p", minute(16), minute(17), 1, 140, 102.0),
                   ("q", minute(16), minute(17), 1, 100, 101.5)]


def test_alert_episodes_work_out_the_alerts_once(spark, scratch):
    # Made-up topics: a fast minute of p and of a patient without a key, each pulse delivered twice.
    text = lambda s: _ts(s).isoformat(timespec="milliseconds") + "Z"
    beats = [(key, text(i / 2)) for i in range(120) for key in ("p", None)] + [("q", text(300)), ("q", None)]
    pulses = [(i, 0, _ts(0), *beat) for i, beat in enumerate(beats)] * 2
    readings = [("p", text(70), 101.0, None), ("p", text(80), float("nan"), "F"), ("p", text(90), None, "F"),
                ("p", "soon", 104.0, "F"), (None, text(70), 103.0, "F")]
    temps = [(i, 0, _ts(0), *reading) for i, reading in enumerate(readings)]

    def found(name, temps):
        for topic, rows in (("pulse_events", pulses), ("body_temps", temps)):
            spark.createDataFrame(rows, schemas.TOPICS[topic]).write.parquet(f"{scratch}/{name}/{topic}.parquet")
        return alert_episodes(spark, f"{scratch}/{name}")

    result = found("some", temps)
    assert not [f for f in result.inputFiles() if "pulse_events" in f or "body_temps" in f]
    assert [tuple(r) for r in result.collect()] == [("p", _ts(0), _ts(60), 1, 120, 101.0)]
    assert found("none", []).count() == 0


def test_games_without_an_id_keep_boards_of_their_own(spark):
    versions = "`key` string, id long, name string, record_ts timestamp, partition int, `offset` long"
    players = spark.createDataFrame([("1", 1, "Ann", _ts(0), 0, 0)], versions)
    games = spark.createDataFrame([("7", None, "Chess", _ts(0), 0, 1), ("8", None, "Go", _ts(0), 0, 2)], versions)
    scores = spark.createDataFrame([(0, i, _ts(1 + i), 1, 7 + i % 2, float(i)) for i in range(4)],
                                   "partition int, `offset` long, record_ts timestamp, player_id long, "
                                   "product_id long, score double")
    enriched = enrich_scores(scores, players, games)
    found = {r.product_id: [(p.product_id, p.game_name, p.score) for p in r.high_scores]
             for r in boards(enriched).collect()}
    assert found == {7: [(None, "Chess", 2.0), (None, "Chess", 0.0)], 8: [(None, "Go", 3.0), (None, "Go", 1.0)]}
    last = {r.product_id: len(r.high_scores) for r in board_updates(enriched).where("`offset` > 1").collect()}
    assert last == {7: 2, 8: 2}


def test_scores_without_a_match_are_kept_apart(spark):
    versions = "`key` string, id long, name string, record_ts timestamp, partition int, `offset` long"
    players = spark.createDataFrame([("1", 11, "Ann", _ts(0), 0, 0), ("2", 2, "Bo", _ts(0), 0, 1),
                                     ("2", None, None, _ts(5), 0, 2)], versions)
    games = spark.createDataFrame([("7", None, "Chess", _ts(0), 0, 0), ("8", 8, None, _ts(6), 0, 1)], versions)
    # Player 2 is deleted at 5, player 3 never comes, game 8 comes at 6; the first score was sent twice.
    sent = [(1, 7, 1.0), (1, 7, 1.0), (2, 7, 2.0), (2, 7, 3.0), (3, 7, 4.0), (1, 8, 5.0), (1, 8, 6.0),
            (None, 7, 7.0), (1, None, 8.0), (1, 7, float("nan")), (1, 7, None)]
    times = [1, 1, 4, 5, 5, 5, 6, 7, 7, 7, 7]
    rows = [(0, max(1, i) + 9, _ts(t), *row) for i, (t, row) in enumerate(zip(times, sent))]
    scores = spark.createDataFrame(rows, "partition int, `offset` long, record_ts timestamp, player_id long, "
                                         "product_id long, score double")
    for broadcast in (100, None):
        rows = enrich_scores(scores, players, games, game_broadcast_rows=broadcast, keep_unmatched=True)
        assert sorted(map(repr, rows.where("matched").drop("matched").collect())) == sorted(
            map(repr, enrich_scores(scores, players, games, game_broadcast_rows=broadcast).collect()))
        assert sorted(tuple(r) for r in rows.where("NOT matched").select(*scores.columns).collect()) == [
            (0, 12, _ts(5), 2, 7, 3.0), (0, 13, _ts(5), 3, 7, 4.0), (0, 14, _ts(5), 1, 8, 5.0)]
        assert rows.where("matched").count() == 4


def test_small_groups_dont_narrow_chunks(spark):
    # Three rows within a second are a high rate, but fit into any chunk.
    df = spark.createDataFrame([("a", _ts(0)), ("a", _ts(0.1)), ("a", _ts(0.2))], "key string, record_ts timestamp")
    assert busiest_group_seconds(df, "key", "record_ts", 50, 3600) == 3600


def test_quiet_devices_are_scanned_in_wide_chunks(spark):
    df = spark.createDataFrame([("a", _ts(i * 3600)) for i in range(48)], "key string, record_ts timestamp")
    assert device_chunk_seconds(df) == LONGEST_CHUNK_SECONDS


def test_top_distinct_keeps_first_arrivals_of_the_highest_scores(spark):
    rows = [(1, 5.0, 3), (1, 5.0, 1), (1, 9.0, 7), (1, 9.0, 8), (1, 9.0, 9), (1, 4.0, 0), (2, 1.0, 2)]
    got = top_distinct(spark.createDataFrame(rows, "g long, score double, seq long"), ["g"], "score", 2, ["seq"])
    assert sorted(tuple(r) for r in got.collect()) == [(1, 5.0, 1, 2), (1, 9.0, 7, 1), (2, 1.0, 2, 1)]
