"""Conversation repair against a search through all repairs. All turns are made up."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from keyflow.llm import conversations

TURNS = "conv_id long, turn long, role string, text string, size int"
FULL = {"u": "user", "a": "assistant"}


def best_repair(turns):
    """Faults, cost, edits and lines of the best of all repairs of ``(role, text)`` turns."""
    seen, faults = set(), []
    for role, text in turns:
        kept = text.strip(" \t\n\v\f\r")
        faults.append("blank" if not kept else "duplicate" if (role, text) in seen
                      else "truncated" if kept[-1] not in ".!?" else None)
        seen.add((role, text))
    inserts = [(5 * len(roles), "I" * len(roles), [(FULL[r], "") for r in roles]) for roles in ("", "u", "a", "ua", "au")]
    ways = []
    for (role, text), fault in zip(turns, faults):
        ways += [inserts, [(2, "D", [])]]
        if fault not in ("blank", "duplicate"):
            extra = 5 * (fault == "truncated")
            ways[-1] += [(extra, "K", [(role, text)])] + [(extra + 1, "R", [(new, text)]) for new in FULL.values()]
    found = []
    for way in itertools.product(*ways, inserts):
        lines = sum((part[2] for part in way), [])
        if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in lines)):
            found.append((sum(part[0] for part in way), "".join(part[1] for part in way), lines))
    return faults, *min(found, key=lambda way: way[:2])


@pytest.mark.parametrize("piece", [1, 2, 4096])
def test_repair_is_the_best_of_all(spark, monkeypatch, piece):
    monkeypatch.setattr(conversations, "PIECE", piece)
    rng = random.Random(5)
    roles, texts = ["system", "user", "assistant", "tool", ""], ["Yes.", "No?\n", "and", " ", "So!", "Well."]
    talks = {i: [(rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 3))] for i in range(40)}
    # Turn numbers rise by one or two, so some are missing.
    rows = [(i, 2 * n + (i % 2) * n, role, text, 0) for i, talk in talks.items() for n, (role, text) in enumerate(talk)]
    rng.shuffle(rows)
    got = {row.conv_id: row for row in conversations.repair_report(spark.createDataFrame(rows, TURNS)).collect()}
    assert got.keys() == talks.keys()
    for i, talk in talks.items():
        faults, cost, audit, lines = best_repair(talk)
        row = got[i]
        assert (row.cost, row.audit) == (cost, audit), talk
        assert row.repaired_sha256 == hashlib.sha256("\n".join(map(":".join, lines)).encode()).hexdigest()
        assert [row[fault] for fault in ("blank", "duplicate", "truncated")] == [
            faults.count(fault) for fault in ("blank", "duplicate", "truncated")]
        assert row.gaps == (1 + i % 2) * (len(talk) - 1)
        assert row.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in itertools.pairwise(talk))


def test_odd_turns(spark):
    """Nulls, equal turn numbers, repeated rows and a turn without a conversation."""
    rows = [(1, None, "user", "Hm.", 0), (1, 3, None, None, 0), (1, 3, "assistant", "Yes.", 0), (1, 3, "assistant", "Yes.", 0),
            (None, 0, "user", "Alone.", 0), (None, None, "user", "Alone.", 0), (2, None, None, None, 0)]
    turns = conversations.repaired_turns(spark.createDataFrame(rows, TURNS)).collect()
    talk = lambda i: [(t.edit, t.role, t.text, t.fault) for t in turns if t.conv_id == i]
    assert talk(1) == [("K", "user", "Hm.", None), ("D", None, "", "blank"), ("K", "assistant", "Yes.", None),
                       ("D", None, "Yes.", "duplicate")]
    assert talk(None) == [("D", None, "Alone.", None), ("D", None, "Alone.", "duplicate")]
    assert talk(2) == [("D", None, "", "blank")]


def test_no_turns(spark):
    assert conversations.repair_report(spark.createDataFrame([], TURNS)).count() == 0


def test_long_conversation_in_many_pieces(spark, monkeypatch):
    monkeypatch.setattr(conversations, "PIECE", 64)
    rows = [(7, n, ["user", "assistant"][n % 2], f"Turn {n}.", 0) for n in range(5000) if n != 2001]
    report = conversations.repair_report(spark.createDataFrame(rows, TURNS)).first()
    # Two user turns meet in the middle, and one of them goes.
    assert (report.gaps, report.illegal, report.cost) == (1, 1, 2)
    assert report.audit.count("D") == 1 and len(report.audit) == len(rows)
