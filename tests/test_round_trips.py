"""Queries that publish text (JSON values, bulk index lines) decode back to their inputs.

These outputs are compared as parsed values, not as text: number formatting
is the JSON writer's choice.
"""

from __future__ import annotations

import json
import math

import pyarrow.parquet as pq
import pytest
from keyflow.plans import leaderboard, titles, vitals
from tests.conftest import data_dir
from tests.oracle import rows_of


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request):
    return data_dir(request.param)


def _table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def _present(d):
    return {k: v for k, v in d.items() if v is not None}


def test_score_json_decodes_to_the_score_rows(spark, folder):
    got = {(r["partition"], r["offset"]): (r["key"], json.loads(r["json"]))
           for r in leaderboard.score_json_encode(spark, folder).collect()}
    want = {}
    for r in _table(folder, "score_events"):
        if r["score"] is not None and math.isnan(r["score"]):
            continue
        key = None if r["product_id"] is None else str(r["product_id"])
        want[(r["partition"], r["offset"])] = (key, _present(
            {"player_id": r["player_id"], "product_id": r["product_id"], "score": r["score"]}))
    assert got == want and got


def test_alert_json_decodes_to_the_alerts(spark, folder):
    got = sorted((r["key"], r["window_start"], r["temp_partition"], r["temp_offset"],
                  json.dumps(json.loads(r["json"]), sort_keys=True))
                 for r in vitals.alerts_json_sink(spark, folder).collect())
    want = sorted((r["key"], r["window_start"], r["temp_partition"], r["temp_offset"],
                   json.dumps(_present({"heart_rate": r["heart_rate"],
                                        "body_temp": _present(r["body_temp"].asDict())}),
                              sort_keys=True))
                  for r in vitals.vital_alerts_job(spark, folder).collect())
    assert got == want


def test_index_documents_decode_to_the_titles(spark, folder):
    got = {}
    for r in titles.titles_index_documents(spark, folder).collect():
        assert json.loads(r["action"]) == {"index": {"_index": "titles", "_id": str(r["id"])}}
        doc = json.loads(r["document"])
        got[r["id"]] = (doc["id"], doc.get("title"))
    want = {r["id"]: (r["id"], r["title"]) for r in _table(folder, "titles")}
    assert got == want and got


def test_game_count_estimate_within_five_percent(spark, folder):
    estimate = leaderboard.approx_leaderboard_count(spark, folder).first()["games_estimate"]
    exact = leaderboard.leaderboard_count(spark, folder).first()["games"]
    assert exact > 0 and abs(estimate - exact) / exact <= 0.05


def test_whole_leaderboard_job_writes_its_outputs(spark, folder, scratch):
    paths = leaderboard.run_leaderboard_job(spark, folder, f"{scratch}/leaderboard")
    boards = spark.read.parquet(paths["boards"])
    assert rows_of(boards) == rows_of(leaderboard.leaderboard_job(spark, folder))
    rejects = spark.read.parquet(paths["rejects"])
    assert rows_of(rejects) == rows_of(leaderboard.score_rejects(spark, folder))
    updates = spark.read.json(paths["updates"])
    enriched = leaderboard.scores_enriched(spark, folder)
    assert rows_of(updates.select("partition", "offset")) == rows_of(
        enriched.select("partition", "offset"))
