"""Spelling variants: words that one inserted, deleted or replaced letter turns into each other.

Words become points: how often each letter occurs in them.  One edit moves a
point by at most two, one letter up and one down, so all variants of a word
lie in a small neighbourhood of it.  Words of one length are cut into cells
by a k-d tree; a word is sent to those cells only whose box it can reach by
one edit.  Inside a cell a second k-d tree finds the candidates, and their
letters are then compared in order.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.tables import written

#: Counters of a point. Code points share them by remainder, which keeps all Latin letters apart.
COUNTERS = 160
#: About as many words are sampled to cut the cells by; all words are then dealt to the cells.
SAMPLE = 1 << 17
#: Wanted words in a cell, and in a leaf of the tree inside it.
CELL, LEAF = 8192, 64
#: Words that ask a cell at once, letters compared at once, and pairs returned at once: what bounds a task's memory.
ASKED, LETTERS, PAIRS = 2048, 1 << 20, 1 << 14
#: Fewest sampled words that a cell is cut from.
LEAST_SAMPLED = 16

_WHOLE = 0
_HOME, _EQUAL, _SHORTER = range(3)


def codes_of(words: list[str], length: int) -> np.ndarray:
    """Code points of words of one length, one row each."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), length)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """The point of each word."""
    at = codes % COUNTERS + np.arange(len(codes))[:, None] * COUNTERS
    return np.bincount(at.ravel(), minlength=len(codes) * COUNTERS).astype(np.int32).reshape(-1, COUNTERS)


def grow_tree(points: np.ndarray, leaf: int, number: Iterator[int]) -> tuple | int:
    """A k-d tree: ``(letter, cut, fewer, others)``, or the number of a leaf of at most ``leaf`` points.

    Equal points can't be parted and share a leaf, however many they are.
    """
    if len(points) > leaf:
        letter = int(np.argmax(points.var(0)))
        counts = points[:, letter]
        cut = max(int(np.median(counts)), int(counts.min()) + 1)
        fewer = counts < cut
        if not fewer.all():
            return letter, cut, grow_tree(points[fewer], leaf, number), grow_tree(points[~fewer], leaf, number)
    return next(number)


def reach(tree: tuple | int, points: np.ndarray, more: int, less: int) -> Iterator[tuple[int, np.ndarray]]:
    """Leaves with the indexes of the points that reach their box by ``more`` letters added and ``less`` removed."""
    def walk(node, alive, more, less, low, high):
        if not len(alive):
            return
        if not isinstance(node, tuple):
            yield node, alive
            return
        letter, cut, fewer, others = node
        counts = points[alive, letter]
        # A box gets smaller on one side; only the way to that side gets longer.
        down = less - np.maximum(counts - cut + 1, 0) + np.maximum(counts - high.get(letter, np.inf), 0)
        up = more - np.maximum(cut - counts, 0) + np.maximum(low.get(letter, 0) - counts, 0)
        yield from walk(fewer, alive[down >= 0], more[down >= 0], down[down >= 0], low, high | {letter: cut - 1})
        yield from walk(others, alive[up >= 0], up[up >= 0], less[up >= 0], low | {letter: cut}, high)

    size = len(points)
    yield from walk(tree, np.arange(size), np.full(size, float(more)), np.full(size, float(less)), {}, {})


def one_edit_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether the words in the rows of ``a`` and ``b`` differ by one edit; ``b`` may be one letter longer."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(1) == 1
    front = np.cumprod(a == b[:, :-1], axis=1).sum(1)
    back = np.cumprod(a[:, ::-1] == b[:, :0:-1], axis=1).sum(1)
    return front + back >= a.shape[1]


class Cell:
    """The words of one cell, in a k-d tree of their own."""

    def __init__(self, codes: np.ndarray) -> None:
        self.codes, points = codes, letter_counts(codes)
        self.marks = self._marks(points)
        self.tree = grow_tree(points, LEAF, iter(range(len(points))))
        self.leaves = dict(reach(self.tree, points, 0, 0))

    @staticmethod
    def _marks(points: np.ndarray) -> np.ndarray:
        """64 bits of a point: which counts are odd. One edit turns at most two of them."""
        odd = np.zeros((len(points), 64), np.uint8)
        for start in range(0, COUNTERS, 64):
            part = points[:, start:start + 64]
            odd[:, :part.shape[1]] ^= (part & 1).astype(np.uint8)
        return np.packbits(odd, axis=1).view(np.uint64)[:, 0]

    def near(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Index pairs ``(asked, here)`` of words one edit apart; all asked words are as long or one letter shorter."""
        lots, size = [], 0
        for start in range(0, len(codes), ASKED):
            for asked, here in self._near(codes[start:start + ASKED]):
                lots.append((asked + start, here))
                size += len(here)
                if size >= PAIRS:
                    yield tuple(map(np.concatenate, zip(*lots)))
                    lots, size = [], 0
        if size:
            yield tuple(map(np.concatenate, zip(*lots)))

    def _near(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        points = letter_counts(codes)
        marks = self._marks(points)
        for leaf, asked in reach(self.tree, points, 1, int(codes.shape[1] == self.codes.shape[1])):
            # Words with the same letters share a leaf, however many they are.
            step = max(1, LETTERS // (len(asked) * codes.shape[1]))
            for start in range(0, len(self.leaves[leaf]), step):
                here = self.leaves[leaf][start:start + step]
                i, j = np.nonzero(np.bitwise_count(marks[asked][:, None] ^ self.marks[here]) <= 2)
                found = one_edit_apart(codes[asked[i]], self.codes[here[j]])
                yield asked[i[found]], here[j[found]]


def plan_cells(sample: list[str], words: int) -> dict[int, tuple | int]:
    """A tree of cells for each word length, from a sample of the ``words`` words."""
    lengths: dict[int, list[str]] = {}
    for word in sample:
        lengths.setdefault(len(word), []).append(word)
    size = max(LEAST_SAMPLED, CELL * len(sample) // max(words, 1))
    return {length: grow_tree(letter_counts(codes_of(group, length)), size, iter(range(len(group))))
            for length, group in lengths.items()}


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word, near, near_n``: every two words of ``vocabulary(word, n)`` one edit apart, both ways round.

    Words are distinct and not empty.
    """
    size = vocabulary.count()
    # Chosen by hash where they are read, so that only the sample itself is sent.
    chosen = F.shiftrightunsigned(F.xxhash64("word"), 1) / 2.0 ** 63 * size <= SAMPLE
    trees = plan_cells(list(vocabulary.where(chosen).select("word").toPandas()["word"]), size)

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.utf8_length(batch["word"]).to_numpy(zero_copy_only=False)
            for length in np.unique(lengths).tolist():
                rows = batch.take(pa.array(np.flatnonzero(lengths == length)))
                points = letter_counts(codes_of(rows["word"].to_pylist(), length))
                tree, longer = trees.get(length, _WHOLE), trees.get(length + 1, _WHOLE)
                ways = [(length, cell, _HOME, inside) for cell, inside in reach(tree, points, 0, 0)]
                home = np.empty(len(points), np.int64)
                for _, cell, _, inside in ways:
                    home[inside] = cell
                # Of two words of one length, the one in the earlier cell looks for the other.
                ways += [(length, cell, _EQUAL, near[home[near] < cell]) for cell, near in reach(tree, points, 1, 1)]
                ways += [(length + 1, cell, _SHORTER, near) for cell, near in reach(longer, points, 1, 0)]
                # One batch for all cells: a batch for each would hold a few words only.
                sent = rows.take(pa.array(np.concatenate([which for *_, which in ways])))
                sizes = [len(which) for *_, which in ways]
                target, cell, role = (pa.array(np.repeat(np.array(values, kind), sizes)) for values, kind in zip(
                    zip(*(way[:3] for way in ways)), (np.int32, np.int64, np.int32)))
                yield pa.RecordBatch.from_arrays([target, cell, role, sent["word"], sent["n"]],
                                                 ["length", "cell", "role", "word", "n"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (length, _), parts in groupby(runs(batches), key=lambda part: part[0]):
            words, counts, cell = [], [], None
            for _, role, some, n in parts:
                if role == _HOME:
                    words += some
                    counts += n
                elif words:
                    cell = cell or Cell(codes_of(words, length))
                    for i, j in cell.near(codes_of(some, length - (role == _SHORTER))):
                        yield links(some, i, words, counts, j)
                        yield links(words, j, some, n, i)
            if words:
                cell = cell or Cell(codes_of(words, length))
                for i, j in cell.near(cell.codes):
                    yield links(words, i, words, counts, j)

    return (vocabulary.select("word", F.col("n").cast("long")).mapInArrow(
                dealt, "length int, cell long, role int, word string, n long")
            .repartition("length", "cell").sortWithinPartitions("length", "cell", "role")
            .mapInArrow(compared, "word string, near string, near_n long"))


def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[int, int], int, list[str], list[int]]]:
    """``(length, cell), role, words, counts`` for each run of rows that agree in the first three."""
    for batch in batches:
        keys = np.column_stack([batch[c].to_numpy(zero_copy_only=False) for c in ("length", "cell", "role")])
        edges = np.flatnonzero(np.any(keys[1:] != keys[:-1], axis=1)) + 1
        for start, end in zip([0, *edges], [*edges, len(keys)]):
            if end > start:
                length, cell, role = keys[start].tolist()
                rows = batch.slice(start, end - start)
                yield (length, cell), role, rows["word"].to_pylist(), rows["n"].to_pylist()


def links(words: list[str], i: np.ndarray, others: list[str], counts: list[int], j: np.ndarray) -> pa.RecordBatch:
    """Rows that tell words ``i`` of their near words ``j``."""
    return pa.RecordBatch.from_arrays(
        [pa.array([words[k] for k in i], pa.string()), pa.array([others[k] for k in j], pa.string()),
         pa.array([counts[k] for k in j], pa.int64())], ["word", "near", "near_n"])


def roots_of(forms: DataFrame) -> DataFrame:
    """``word, root`` for ``forms(word, form)``: the last word that the forms lead to.

    Each pass doubles the way that is followed, so a chain of a thousand takes ten.
    Chains must end.
    """
    hops = written(forms.select("word", F.col("form").alias("root")), "hops")
    while True:
        further = hops.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        hops = written(hops.select("word", "root").join(further, "root", "left").select(
            "word", F.coalesce("_next", "root").alias("root"), F.col("_next").isNotNull().alias("moved")), "hops")
        if hops.where("moved").isEmpty():
            return hops.select("word", "root")


def spelling_variants(words: DataFrame, shortest: int = 7, fewest: int = 2, ratio: float = 10) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for the words in the rows of ``words(word)``.

    Words of at least ``shortest`` letters that occur ``fewest`` times or more
    are compared; nulls are no words.  ``n`` counts a word's rows and
    ``n_near`` its near words, those one edit apart.  ``form`` is the most
    frequent near word (of equal ones the first in code point order), if it is
    at least ``ratio`` (over 1) times as frequent, and ``root`` the last word
    that forms lead to, or the word itself.
    """
    vocabulary = written(words.where(F.length("word") >= max(shortest, 1)).groupBy("word")
                         .agg(F.count("*").alias("n")).where(F.col("n") >= fewest), "vocabulary")
    near = near_words(vocabulary).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("top"))
    near = near.select("word", "n_near", F.col("top.near").alias("top"), (-F.col("top.rank")).alias("top_n"))
    frequent = F.col("top_n") >= F.col("n") * float(ratio)
    formed = written(vocabulary.join(near, "word", "left").select(
        "word", F.when(frequent, F.col("top")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(frequent, F.col("top_n")).alias("form_n")), "forms")
    roots = roots_of(formed.where("form IS NOT NULL"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def letter_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, word``: every run of Latin letters in the texts of ``docs``, with A-Z in lower case."""
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return docs.select("doc_id", F.explode(F.regexp_extract_all(
        lower, F.lit(r"[a-z\u00C0-\u00FF]+"), F.lit(0))).alias("word"))
