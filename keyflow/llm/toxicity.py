"""Toxicity by compression distance.

Two zstandard dictionaries are trained, one on toxic and one on ordinary
text, each on the stretches that mark its class.  A window of text that a
dictionary knows compresses shorter with it than without, so the lengths of a
text's windows show which class it resembles.  How many windows must get how
much shorter is calibrated on texts that the dictionaries haven't seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
import zstandard

from keyflow.llm.language import held_out
from keyflow.llm.tables import sample_ids, table, written

#: Labelled texts of each class that the model is fitted on. They are read as a whole.
LEARN_TEXTS = 4000
#: Most telling pieces, and most frequent stretches of text, that a dictionary is trained on.
LEARN_PIECES, LEARN_STRETCHES = 20_000, 5_000
#: How often a stretch counts at most.
LEARN_REPEATS = 200
#: Bytes of a window, and bytes that it shares with the next, so that no word is split in both.
WINDOW, OVERLAP = 120, 12
#: Bytes of each dictionary.
DICTIONARY = 3072
#: Bytes of the pieces that tell classes apart; a piece marks a class if this share
#: of its texts has it, and this many times the share of the other's.
PIECE, LEAST_SHARE, LEAST_RATIO = 5, 0.01, 10
#: Shortening of a window in bytes from which it is no longer told apart.
MOST_GAIN = 5


def windows(text: str) -> list[bytes]:
    """Overlapping windows of a whole text in lower case, each white space one blank."""
    data = f" {' '.join(text.lower().split())} ".encode("utf-8", "replace")
    return [data[i:i + WINDOW + OVERLAP] for i in range(0, len(data), WINDOW)]


def _pieces(data: bytes) -> np.ndarray:
    wide = np.frombuffer(data, np.uint8).astype(np.uint64)
    count = max(0, len(wide) - PIECE + 1)
    codes = np.zeros(count, np.uint64)
    for i in range(PIECE):
        codes = (codes << np.uint64(8)) | wide[i:i + count]
    return codes


def plain(text: str) -> bytes:
    """A whole text as its windows show it."""
    return b"".join(window[:WINDOW] for window in windows(text))


def telling_pieces(sample: DataFrame) -> dict[int, np.ndarray]:
    """For each class, the pieces that many of its texts have and few of the other's.

    ``sample(toxic, text)`` is counted in tasks, every piece once for a text.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label in (0, 1):
                texts = batch.filter(pc.equal(batch["toxic"], label))["text"].to_pylist()
                if texts:
                    pieces, counts = np.unique(np.concatenate([np.unique(_pieces(plain(t))) for t in texts]),
                                               return_counts=True)
                    columns = [counts if label == other else np.zeros_like(counts) for other in (0, 1)]
                    yield pa.RecordBatch.from_arrays([pa.array(pieces.astype(np.int64)), *map(pa.array, columns)],
                                                     ["piece", "n0", "n1"])

    sizes = {row["toxic"]: row["count"] for row in sample.groupBy("toxic").count().collect()}
    counts = written(sample.mapInArrow(counted, "piece long, n0 long, n1 long").groupBy("piece").agg(
        F.sum("n0").alias("n0"), F.sum("n1").alias("n1")), "pieces")
    marks = {}
    for own, other in ((0, 1), (1, 0)):
        share = F.col(f"n{own}") / sizes.get(own, 1)
        ratio = share / ((F.col(f"n{other}") + 1) / sizes.get(other, 1))
        rows = counts.where((share >= LEAST_SHARE) & (ratio >= LEAST_RATIO)).orderBy(F.desc(ratio), "piece")
        marks[own] = np.sort(rows.limit(LEARN_PIECES).toPandas()["piece"].to_numpy(np.uint64))
    return marks


def stretches_of(text: bytes, marks: np.ndarray) -> list[bytes]:
    """Stretches of a text made of pieces in ``marks``."""
    at = np.flatnonzero(np.isin(_pieces(text), marks))
    runs = np.split(at, np.flatnonzero(np.diff(at) > PIECE) + 1)
    # A stretch much longer than the dictionary teaches nothing more as one piece.
    return [text[i:min(i + WINDOW, run[-1] + PIECE)] for run in runs if len(run)
            for i in range(run[0], run[-1] + PIECE, WINDOW)]


def marking_stretches(sample: DataFrame, marks: dict[int, np.ndarray]) -> dict[int, list[bytes]]:
    """For each class, the stretches that mark its texts in ``sample(toxic, text)``, repeated as often as they occur."""
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label, text in zip(batch["toxic"].to_pylist(), batch["text"].to_pylist()):
                some = stretches_of(plain(text), marks[label])
                yield pa.RecordBatch.from_arrays([pa.array([label] * len(some), pa.int32()), pa.array(some, pa.binary())],
                                                 ["toxic", "stretch"])

    counts = written(sample.mapInArrow(found, "toxic int, stretch binary").groupBy("toxic", "stretch").count(), "stretches")
    result = {}
    for label in (0, 1):
        rows = counts.where(F.col("toxic") == label).orderBy(F.desc("count"), "stretch").limit(LEARN_STRETCHES).collect()
        often = [(row["stretch"], i) for row in rows for i in range(min(row["count"], LEARN_REPEATS))]
        # Mixed, as they are in texts, but always in the same way.
        often.sort(key=lambda one: zlib.crc32(bytes(one[0]) + bytes([one[1]])))
        result[label] = [bytes(stretch) for stretch, _ in often]
    return result


def train_dictionary(stretches: list[bytes]) -> bytes:
    """Content of a dictionary for the stretches; blank if there are too few to train one."""
    samples = [b"".join(stretches[i:i + 8]) for i in range(0, len(stretches), 8)]
    try:
        return zstandard.train_dictionary(DICTIONARY, samples, d=6, k=16).as_bytes()
    except zstandard.ZstdError:
        return bytes(64)


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    options = zstandard.ZstdCompressionParameters(
        window_log=12, chain_log=12, hash_log=12, search_log=4, min_match=5, target_length=0,
        strategy=zstandard.STRATEGY_DFAST, write_content_size=False, write_checksum=False, write_dict_id=False)
    known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(dict_data=known, compression_params=options)


@dataclass
class ToxicityModel:
    """Dictionaries of both classes and the weights of what they show."""

    toxic: bytes
    ordinary: bytes
    weights: np.ndarray | None = None

    def __post_init__(self) -> None:
        self._coders = None

    def __getstate__(self) -> dict:
        return {**self.__dict__, "_coders": None}

    def evidence(self, text: str) -> np.ndarray:
        """Windows by how much either dictionary shortens them, on a logarithmic scale."""
        if self._coders is None:
            self._coders = [_compressor(c).compress for c in (bytes(64), self.toxic, self.ordinary)]
        pieces = windows(text)
        plain, toxic, ordinary = (np.fromiter((len(coder(p)) for p in pieces), np.int64, len(pieces))
                                  for coder in self._coders)
        shorter = [np.bincount(np.clip(plain - known, 0, MOST_GAIN), minlength=MOST_GAIN + 1)[1:]
                   for known in (toxic, ordinary)]
        return np.concatenate([np.log1p(np.concatenate([*shorter, [len(pieces)]])), [1.0]])

    def score(self, text: str | None) -> float:
        """Estimated probability that a text is toxic."""
        return float(1 / (1 + np.exp(-self.evidence(text or "") @ self.weights)))


def fit_weights(evidence: np.ndarray, toxic: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method; ``counts`` says how many texts a row stands for."""
    weights = np.zeros(evidence.shape[1])
    for _ in range(50):
        chance = 1 / (1 + np.exp(-np.clip(evidence @ weights, -30, 30)))
        slope = evidence.T @ (counts * (toxic - chance)) - 0.1 * weights
        bend = (evidence * (counts * chance * (1 - chance))[:, None]).T @ evidence + 0.1 * np.eye(len(weights))
        weights += np.linalg.solve(bend, slope)
    return weights


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a model to ``docs(doc_id, text)`` and ``labels(doc_id, toxic)`` from a bounded sample of each class.

    Two thirds of the sample train the dictionaries, the rest the weights.  Texts stay in the
    tasks: only telling pieces, frequent stretches and a few numbers for each text are sent.
    Unlabelled rows teach nothing; without labels every text scores one half,
    and with one class alone its texts' scores lean to that class.
    """
    labels = labels.where("toxic IN (0, 1)")
    sizes = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    # At most LEARN_TEXTS ids for each class. Of equal texts one is enough.
    text = F.coalesce("text", F.lit(""))
    sample = written(docs.select("doc_id", text.alias("text")).join(
        F.broadcast(sample_ids(labels, "toxic", LEARN_TEXTS)), "doc_id").select(F.col("toxic").cast("int"), "text")
        .distinct(), "learned")
    third = F.pmod(F.xxhash64("text"), F.lit(3)) == 0
    seen, rest = sample.where(~third), sample.where(third)
    stretches = marking_stretches(seen, telling_pieces(seen))
    both = seen.select("toxic").distinct().count() == 2
    model = ToxicityModel(*(train_dictionary(stretches[label]) if both else bytes(64) for label in (1, 0)))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def shown(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            evidence = [shared.value.evidence(text) for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array(evidence, pa.list_(pa.float64()))],
                                             ["toxic", "evidence"])

    rows = rest.mapInArrow(shown, "toxic int, evidence array<double>").orderBy("toxic", "evidence").collect()
    if not rows:
        model.weights = np.zeros(len(model.evidence("")))
        return model
    toxic = np.array([row["toxic"] for row in rows])
    share = np.array([sizes[label] / np.count_nonzero(toxic == label) for label in toxic])
    model.weights = fit_weights(np.array([row["evidence"] for row in rows]), toxic, share / share.mean())
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id, score`` for every row, from its whole text alone; null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [shared.value.score(t.as_py()) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def document_toxicity(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Toxicity of every document, learned from three quarters of the labelled ones."""
    docs = table(spark, folder, "documents")
    labels = table(spark, folder, "labels").where(~held_out(4, 2)).select("doc_id", "toxic")
    model = learn_toxicity(docs, labels)
    return score_toxicity(docs, model).select(
        "doc_id", held_out(4, 2).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
