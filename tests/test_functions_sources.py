"""Column functions, file round trips and topic helpers on small built rows."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from keyflow.functions.text import entity_tokens, register_stop_words_function, remove_stop_words
from keyflow.functions.time import parse_iso_instant, utc_text, whole_days_between
from keyflow.plans.greetings import greet, labelled_lines
from keyflow.plans.titles import copy_titles_to_index, keep_as_avro_table
from keyflow.schemas import SCORE_EVENT, TURBINE_STATE
from keyflow.sources.keyed_lines import read_keyed_lines
from keyflow.sources.tables import read_indexed_ids
from keyflow.sources.topics import EARLIEST, LATEST, distinct_records, replay_from


def test_remove_stop_words_keeps_spacing_rules(spark):
    texts = ["The cat and THE dog", "over  the  top ", "", "   ", None, "a", "über The market"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(remove_stop_words("t")).collect()]
    assert got == ["cat dog", "  top", "", "", None, "", "über market"]
    custom = [r[0] for r in df.select(remove_stop_words("t", ["The", "über", "market"])).collect()]
    # Custom entries are compared as given; text is lower-cased first.
    assert custom == ["the cat and the dog", "over  the  top", "", "", None, "a", "the"]


def test_stop_words_sql_function(spark):
    name = register_stop_words_function(spark)
    got = spark.sql(f"SELECT {name}('The Bitcoin and the Market') AS a, "
                    f"{name}('The Bitcoin market', array('bitcoin')) AS b").first()
    assert (got["a"], got["b"]) == ("bitcoin market", "the market")


def test_entity_tokens_split_hashtags(spark):
    df = spark.createDataFrame([("#Bitcoin to the MOON #eth",)], "t string")
    assert df.select(entity_tokens("t")).first()[0] == ["", "bitcoin", "to", "the", "moon",
                                                        "", "eth"]


def test_iso_instants_and_day_boundaries(spark):
    rows = [("2026-02-10T01:02:03.456Z",), ("2026-02-10T01:02:03Z",),
            ("2026-02-10T03:02:03.456+02:00",), ("2026-02-10 01:02:03.456Z",),
            ("2026-02-10T01:02:03.456",), ("garbage",), (None,)]
    df = spark.createDataFrame(rows, "t string").select(parse_iso_instant("t").alias("ts"))
    got = [r["ts"] for r in df.collect()]
    base = dt.datetime(2026, 2, 10, 1, 2, 3)
    assert got[:3] == [base.replace(microsecond=456000), base, base.replace(microsecond=456000)]
    assert got[3:] == [None, None, None, None]
    week = spark.sql(
        "SELECT TIMESTAMP'2026-02-17 00:00:00' AS now, TIMESTAMP'2026-02-10 00:00:00' AS a, "
        "TIMESTAMP'2026-02-10 00:00:00.001' AS b").select(
        whole_days_between("now", "a").alias("a"), whole_days_between("now", "b").alias("b"),
        utc_text("now").alias("text")).first()
    assert (week["a"], week["b"], week["text"]) == (7, 6, "2026-02-17T00:00:00Z")


def test_greetings_and_taps_print_null(spark):
    df = spark.createDataFrame([("k", "Ann"), (None, None)], "key string, value string")
    got = greet(df).select("dsl", "processor").collect()
    assert [tuple(r) for r in got] == [("(DSL) Hello, Ann", "(Processor API) Hello, Ann"),
                                       ("(DSL) Hello, null", "(Processor API) Hello, null")]
    lines = [r[0] for r in labelled_lines(df, "tap").select("line").collect()]
    assert lines == ["[tap]: k, Ann", "[tap]: null, null"]


def test_keyed_lines_number_and_reject(spark, scratch):
    keyed = os.path.join(scratch, "keyed")
    os.makedirs(keyed)
    # Made-up device records, including lines that must be rejected.
    with open(os.path.join(keyed, "part-0.txt"), "w") as f:
        f.write('1|{"timestamp":"2026-02-10T00:00:00Z","wind_speed_mph":70.5,'
                '"power":"ON","type":"REPORTED"}\n')
        f.write("no separator here\n")
        f.write("2|{not json}\n")
        f.write('3|{"timestamp":"2026-02-10T00:05:00Z","type":"DESIRED","power":"OFF"}\n')
    rows = read_keyed_lines(spark, keyed, TURBINE_STATE, keyed=True).orderBy("line_no").collect()
    assert [(r["line_no"], r["key"], r["reject"]) for r in rows] == [
        (1, "1", None), (2, None, "no_separator"), (3, "2", "bad_json"), (4, "3", None)]
    assert rows[0]["wind_speed_mph"] == 70.5 and rows[3]["power"] == "OFF"
    bare = os.path.join(scratch, "bare")
    os.makedirs(bare)
    with open(os.path.join(bare, "part-0.txt"), "w") as f:
        f.write('{"player_id": 1, "product_id": 7, "score": 10.0}\n[1, 2]\n')
    got = read_keyed_lines(spark, bare, SCORE_EVENT, keyed=False).orderBy("line_no").collect()
    assert [(r["player_id"], r["reject"]) for r in got] == [(1, None), (None, "bad_json")]


def test_titles_copy_is_incremental(spark, scratch):
    index = os.path.join(scratch, "index")
    first = spark.createDataFrame([(1, "A"), (2, "B")], "id long, title string")
    assert copy_titles_to_index(spark, first, index).count() == 2
    grown = spark.createDataFrame([(1, "A"), (2, "B"), (3, "C")], "id long, title string")
    assert [r["id"] for r in copy_titles_to_index(spark, grown, index).collect()] == [3]
    assert copy_titles_to_index(spark, grown, index).count() == 0
    assert sorted(r["id"] for r in read_indexed_ids(spark, index).collect()) == [1, 2, 3]


def test_titles_avro_round_trip(spark, scratch):
    titles = spark.createDataFrame([(1, "Über"), (2, None), (3, "x" * 5000)],
                                   "id long, title string")
    got = sorted(tuple(r) for r in keep_as_avro_table(
        spark, titles, os.path.join(scratch, "avro")).collect())
    assert got == [(1, "Über"), (2, None), (3, "x" * 5000)]


def test_replay_and_redelivery(spark):
    rows = [(p, o, o * 10) for p in range(4) for o in range(5)] + [(1, 3, 30)]
    df = spark.createDataFrame(rows, "partition int, offset long, v long")
    got = sorted((r[0], r[1]) for r in replay_from(
        df, {0: EARLIEST, 1: 3, 2: LATEST}).select("partition", "offset").collect())
    assert got == [(0, 0), (0, 1), (0, 2), (0, 3), (0, 4), (1, 3), (1, 3), (1, 4)]
    assert distinct_records(df).count() == 20
    assert df.where(F.col("partition") == 3).count() == 5
