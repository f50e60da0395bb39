"""Sentiment models, results served from storage, pulls, and outputs of whole jobs."""

import datetime as dt
import os

import pandas as pd

from keyflow import schemas
from keyflow.functions.sentiment import word_list_scorer
from keyflow.operators.serving import read_keys, store_by_key
from keyflow.plans import vitals
from keyflow.plans.titles import after_edits, incremental_pull, sync_titles_index
from keyflow.plans.vitals import key_range_view, range_view, read_count_range, write_counts
from keyflow.sources.keyed_lines import ingest_lines
from keyflow.sources.tables import indexed_documents
from keyflow.sources.topics import load
from keyflow.streaming.jobs import greetings_stream
from tests.oracle import rows_of


def test_word_list_model_tells_good_from_bad(spark):
    # Made-up tweets.
    texts = ["Buy #bitcoin #up up", "sell bitcoin, crash", "bitcoin", "up, bitcoin"]
    rows = spark.createDataFrame([(i, "bitcoin", t) for i, t in enumerate(texts)], "id long, entity string, text string")
    scores = {r.id: round(r.sentiment_score, 3) for r in word_list_scorer()(rows).collect()}
    assert scores == {0: 0.8, 1: 0.25, 2: 0.5, 3: 0.5}


def test_count_range_is_read_by_utc_date(spark, scratch):
    hour = lambda h: dt.datetime(2026, 2, 10, h)
    rows = [("p", hour(h), hour(h) + dt.timedelta(minutes=1), h) for h in (0, 3, 6)]
    counts = spark.createDataFrame(rows, "key string, window_start timestamp, window_end timestamp, count long")
    path = os.path.join(scratch, "counts")
    write_counts(counts, path)
    got = range_view(read_count_range(spark, path, hour(1), hour(6)), hour(1), hour(6))
    assert sorted(r["count"] for r in got.collect()) == [3, 6]
    mine = key_range_view(read_count_range(spark, path, hour(0), hour(4)), "p", hour(0), hour(4))
    assert [tuple(r) for r in mine.collect()] == [("2026-02-10T00:00:00Z", 0), ("2026-02-10T03:00:00Z", 3)]


def test_pulls_meet_at_the_mark(spark):
    titles = spark.createDataFrame([(i, f"t{i}") for i in range(1, 8)], "id long, title string")
    first = incremental_pull(titles.where("id <= 5"), 2).collect()
    assert [(r.id, r.next_mark) for r in first] == [(3, 5), (4, 5), (5, 5)]
    assert [r.id for r in incremental_pull(titles, first[0].next_mark).collect()] == [6, 7]
    assert incremental_pull(titles, 7).count() == 0


def test_lookups_read_one_folder(spark, scratch):
    path = f"{scratch}/by_key"
    store_by_key(spark.range(1000).selectExpr("id", "id * 2 AS twice"), "id", path)
    rows = read_keys(spark, path, "id", [7, 5000])
    assert [tuple(r) for r in rows.collect()] == [(7, 14)]
    assert {r.f.split("/")[-2] for r in rows.selectExpr("input_file_name() AS f").collect()} == {
        r.f.split("/")[-2] for r in spark.read.parquet(path).where("id = 7").selectExpr("input_file_name() AS f").collect()}
    assert "PartitionFilters: [bucket" in rows._jdf.queryExecution().toString()


def test_index_follows_renames_and_deletions(spark, scratch):
    # Made-up titles: 1 is renamed and back, 2 renamed, 3 deleted, 4 loses its title, 5 and 6 are new, 6 goes again.
    titles = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c"), (4, "d")], schemas.TITLES)
    edits = [(1, 1, False, "x"), (2, 2, False, "B"), (3, 1, False, "a"), (4, 3, True, None), (5, 5, False, "e"),
             (6, 6, False, "f"), (7, 4, False, None), (8, 6, True, None)]
    edited = after_edits(titles, spark.createDataFrame(edits, "edit_id long, id long, deleted boolean, title string"))
    index = f"{scratch}/index"
    assert sync_titles_index(spark, titles, index).count() == 4
    assert rows_of(sync_titles_index(spark, edited, index)) == [
        (2, "index", "B", True), (3, "delete", None, True), (4, "index", None, True), (5, "index", "e", False)]
    assert rows_of(indexed_documents(spark, index, schemas.TITLES)) == rows_of(edited)
    assert sync_titles_index(spark, edited, index).count() == 0


def test_rejected_lines_are_kept(spark, scratch):
    # Made-up lines, two of them damaged.
    lines = ['k|{"power":"ON"}', "no separator", 'k|{"power":', 'k|{"wind_speed_mph":"7.5"}']
    spark.createDataFrame([(line,) for line in lines], "value string").coalesce(1).write.text(f"{scratch}/lines")
    good = ingest_lines(spark, f"{scratch}/lines", schemas.TURBINE_STATE, True, f"{scratch}/rejects")
    assert sorted((r.power or "", r.wind_speed_mph) for r in good.collect()) == [("", 7.5), ("ON", None)]
    assert sorted((r.reject, r.value) for r in spark.read.json(f"{scratch}/rejects").collect()) == [
        ("bad_json", lines[2]), ("no_separator", lines[1])]


def test_lines_are_decoded_once(spark, scratch):
    # Made-up lines.
    spark.createDataFrame([('k|{"power":"ON"}',), ("k",)], "value string").write.text(f"{scratch}/lines")
    good = ingest_lines(spark, f"{scratch}/lines", schemas.TURBINE_STATE, True, f"{scratch}/rejects")
    assert [(r.line_no, r.key, r.power) for r in good.collect()] == [(1, "k", "ON")]
    assert "from_json" not in good._jdf.queryExecution().toString()


def test_greetings_run_an_action_for_each_record_and_resume(spark, scratch):
    source, told = f"{scratch}/players", f"{scratch}/told"
    os.makedirs(told)

    def action(row):
        with open(f"{told}/{row.partition}-{row.offset}", "a") as file:
            file.write(row.dsl + "\n")

    for offset, name in ((1, "Ann"), (2, None)):
        row = [(offset, 0, dt.datetime(2026, 2, 10), "k", 1, name)]
        spark.createDataFrame(row, schemas.PLAYERS).write.mode("append").parquet(source)
        greetings_stream(spark, source, f"{scratch}/ckpt", action)
    files = {name: open(f"{told}/{name}").read().splitlines() for name in os.listdir(told)}
    assert files.keys() == {"0-1", "0-2"} and all(len(lines) == 1 for lines in files.values())
    assert "Ann" in files["0-1"][0]


def test_vital_alerts_job_writes_all_outputs(spark, sf0001, scratch):
    paths = vitals.run_vital_alerts_job(spark, sf0001, f"{scratch}/out")
    assert rows_of(spark.read.parquet(paths["rejects"])) == rows_of(vitals.vital_rejects(spark, sf0001))
    closed = spark.read.parquet(paths["closed_windows"])
    assert rows_of(closed.select("key", "window_start", "count")) == rows_of(
        vitals.closed_pulse_windows(spark, sf0001).select("key", "window_start", "count"))
    assert spark.read.text(paths["alerts"]).count() == vitals.vital_alerts_job(spark, sf0001).count()
