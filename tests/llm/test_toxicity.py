"""Toxicity learned from whole texts. All texts are made up."""

from __future__ import annotations

import random

from keyflow.llm import toxicity


def test_texts_that_are_toxic_only_at_their_end(spark):
    rng = random.Random(6)
    words = ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 7))) for _ in range(500)]

    def text(bad):
        plain = [rng.choice(words) for _ in range(5000)]
        return " ".join(plain + ["vilebeast", "foulgrub"] * (3 * bad) + plain[:20])

    rows = [(i, text(i % 2)) for i in range(240)]
    assert all("vile" not in t[:20_000] for _, t in rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").persist()
    model = toxicity.learn_toxicity(docs, docs.where("doc_id < 180").selectExpr("doc_id", "doc_id % 2 AS toxic"))
    found = toxicity.score_toxicity(docs.where("doc_id >= 180"), model).collect()
    assert sum((r.score >= 0.5) == r.doc_id % 2 for r in found) >= 0.9 * len(found)
