"""Spelling variants against a comparison of all pairs. The words are made up."""

from __future__ import annotations

from collections import Counter
from itertools import islice, permutations
import random
import tracemalloc

import pytest

from keyflow.llm import spelling


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(a == b[:i] + b[i + 1:] for i in range(len(b)))


@pytest.mark.parametrize("cell, leaf", [(8192, 64), (20, 3)])
def test_variants_equal_brute_force(spark, monkeypatch, cell, leaf):
    monkeypatch.setattr(spelling, "CELL", cell)
    monkeypatch.setattr(spelling, "LEAF", leaf)
    monkeypatch.setattr(spelling, "LEAST_SAMPLED", 4)
    rng = random.Random(4)
    counts = Counter({"abababab": 300, "abababa": 30, "babababa": 30, "слово": 9, "словo": 80, "aé" * 400: 20, "aé" * 399 + "a": 2})
    for _ in range(400):
        word = "".join(rng.choice("abéz") for _ in range(rng.randint(5, 9)))
        counts[word] += rng.choice([1, 2, 3, 25, 40])
    counts["wörtern"], counts["wörterns"], counts["wörternes"] = 2, 20, 200
    rows = [(word, 0) for word, n in counts.items() for _ in range(n)] + [(None, 0), ("", 0), ("", 0)]
    rng.shuffle(rows)
    got = spelling.spelling_variants(spark.createDataFrame(rows, "word string, n int").select("word"), shortest=5).collect()

    words = {word: n for word, n in counts.items() if len(word) >= 5 and n >= 2}
    links = {a: [b for b in words if near(a, b)] for a in words}
    forms = {a: min(some, key=lambda b: (-words[b], b)) for a, some in links.items() if some}
    forms = {a: b for a, b in forms.items() if words[b] >= 10 * words[a]}

    def root(word):
        return root(forms[word]) if word in forms else word

    assert any(root(word) != form for word, form in forms.items())
    assert {row.word: (row.form, row.root, row.n, row.n_near, row.form_n) for row in got} == {
        word: (forms.get(word), root(word), n, len(links[word]), words.get(forms.get(word))) for word, n in words.items()}


def test_many_words_of_the_same_letters_take_little_memory():
    words = ["".join(letters) for letters in islice(permutations("abcdefgh"), 3000)]
    cell = spelling.Cell(spelling.codes_of([*words, "abcdefgg"], 8))
    tracemalloc.start()
    found = [(i, j) for asked, here in cell.near(spelling.codes_of(words, 8)) for i, j in zip(asked, here)]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert sorted(found) == [(0, len(words)), (1, len(words))]
    assert peak < 100_000_000


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([(None,), ("once",)], "word string")).count() == 0


def test_letter_runs(spark):
    docs = spark.createDataFrame([(1, "Ein ÄRGER, l'été—2x"), (2, None), (3, "")], "doc_id long, text string")
    assert [tuple(row) for row in spelling.letter_runs(docs).collect()] == [
        (1, "ein"), (1, "Ärger"), (1, "l"), (1, "été"), (1, "x")]
