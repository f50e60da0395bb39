"""Top-k of distinct values per group, as a final table and as a changelog.

A board keeps the k highest *distinct* scores of a group.  A score equal to
one already seen is ignored, whoever sends it, so the first arrival holds
the place; a score that falls off the board can never return because the
board's minimum only rises.  The final board is therefore: first arrival
per (group, score), then the k highest scores.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def first_per_value(df: DataFrame, group: Sequence[str], value: str,
                    order: Sequence[str]) -> DataFrame:
    """Keep the first row, by ``order``, of every distinct ``(group, value)``.

    A ``min_by`` aggregate: partial results are combined map-side, so heavy
    repetition of one score in a hot group shrinks before the shuffle.
    """
    cols = df.columns
    row = F.struct(*[F.col(c) for c in cols])
    first = (df.groupBy(*group, value)
             .agg(F.min_by(row, F.struct(*[F.col(c) for c in order])).alias("_r")))
    return first.select(*[F.col(f"_r.{c}").alias(c) for c in cols])


def top_distinct(df: DataFrame, group: Sequence[str], score: str, k: int, order: Sequence[str],
                 rank_col: str = "rank") -> DataFrame:
    """The first rows, by ``order``, of the k highest distinct scores per group, ranked.

    Lower scores are left out first, before the shuffle, so first arrivals are
    only looked for among the few rows that hold a place.
    """
    w = Window.partitionBy(*group).orderBy(F.col(score).desc())
    high = df.withColumn("_place", F.dense_rank().over(w)).where(F.col("_place") <= k).drop("_place")
    return top_k(first_per_value(high, group, score, order), group, score, k, order, rank_col)


def top_k(df: DataFrame, group: Sequence[str], score: str, k: int,
          order: Sequence[str] = (), rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k per group by ``score`` descending (ties by ``order``).

    ``row_number() <= k`` is planned with a partial window-group limit before
    the shuffle, so each map task ships at most k rows per group.
    """
    w = Window.partitionBy(*group).orderBy(F.col(score).desc(), *[F.col(c) for c in order])
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= k))


def ranked_array(df: DataFrame, group: Sequence[str], rank_col: str,
                 fields: Sequence[str], name: str) -> DataFrame:
    """Collect at most k ranked rows per group into one array, best first."""
    ranked = F.sort_array(F.collect_list(F.struct(
        F.col(rank_col).alias("_rank"), F.struct(*[F.col(f) for f in fields]).alias("_e"))))
    return (df.groupBy(*group).agg(ranked.alias("_a"))
            .select(*group, F.transform("_a", lambda x: x["_e"]).alias(name)))


def _batch(rows: list[tuple], schema: T.StructType) -> pa.RecordBatch:
    """Rows as an Arrow batch of the declared types, so that nullable integers stay exact."""
    kinds = {T.LongType(): pa.int64(), T.IntegerType(): pa.int32(), T.DoubleType(): pa.float64(),
             T.StringType(): pa.string(), T.BooleanType(): pa.bool_()}
    columns = zip(*rows) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, kinds[f.dataType]) for c, f in zip(columns, schema)], schema.fieldNames())


def _board_merge(board: list[tuple], entries: list[tuple], k: int) -> list[tuple]:
    """Add entries (in arrival order) to a board of (score, payload) tuples."""
    for entry in entries:
        if any(entry[0] == held[0] for held in board):
            continue
        board.append(entry)
        board.sort(key=lambda e: -e[0])
        del board[k:]
    return board


def board_changelog(df: DataFrame, group: str, score: str, order: Sequence[str],
                    payload: Sequence[str], k: int, chunk: Column,
                    keep: Sequence[str] = ()) -> DataFrame:
    """The group's board right after every row, in ``order``.

    Output: ``group``, the ``keep`` columns of each input row, and one column
    per board slot field named ``b{slot}_{field}`` for slots 1..k (null when
    the board is shorter).  ``payload`` names the fields stored per place; the
    score is always stored.

    The fold is ordered, so it runs in Python, but never over a whole group:
    rows are cut into chunks (``chunk`` must grow with ``order``), the board
    carried into each chunk is folded from the small table of per-chunk top-k
    candidates, and each chunk then folds its own rows starting from its
    carry.  Both folds stream through hash-partitioned, sorted partitions with
    ``mapInArrow``, so Python sees Arrow batches, never a whole group, and
    the largest unit of work is one chunk of one group.
    """
    fields = [score, *payload]
    base = df.withColumn("_chunk", chunk)
    partitions = df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    n_parts = int(partitions) if partitions and partitions.isdigit() else 200

    # Per-chunk candidates: the chunk's own top-k distinct scores.
    cands = top_distinct(base.select(group, "_chunk", *order, *fields), [group, "_chunk"], score, k, order,
                         rank_col="_rank")

    carry_schema = T.StructType([base.schema[group], T.StructField("_chunk", T.LongType()),
                                 *[base.schema[c] for c in order],
                                 *[base.schema[f] for f in fields]])
    carry_cols = carry_schema.fieldNames()

    def carry_fold(batches):
        # Rows arrive sorted by (group, chunk, order); a board is folded per group.
        current, board, chunk_id, pending = object(), [], None, []
        for batch in batches:
            out = []
            for d in batch.to_pylist():
                g, c = d[group], d["_chunk"]
                if g != current or c != chunk_id:
                    board = _board_merge(board, pending, k) if g == current else []
                    pending = []
                    current, chunk_id = g, c
                    for entry in board:
                        out.append((g, c, *entry[1]))
                pending.append((d[score], (*[d[o] for o in order], *[d[f] for f in fields])))
            yield _batch(out, carry_schema)

    carry = (cands.select(*carry_cols)
             .repartition(n_parts, group)
             .sortWithinPartitions(group, "_chunk", *order)
             .mapInArrow(carry_fold, carry_schema))

    keep_cols = list(keep)
    row_cols = list(dict.fromkeys([group, "_chunk", *order, *fields, *keep_cols]))
    rows = base.select(*row_cols)
    tagged = rows.withColumn("_kind", F.lit(1)).unionByName(
        carry.withColumn("_kind", F.lit(0)), allowMissingColumns=True)
    slot_fields = [T.StructField(f"b{i}_{f}", base.schema[f].dataType)
                   for i in range(1, k + 1) for f in fields]
    slot_schema = T.StructType(slot_fields)
    out_schema = T.StructType([base.schema[group], *[base.schema[c] for c in keep_cols],
                               *slot_fields])

    empty_slots = (None,) * (len(fields) * k)

    def chunk_fold(batches):
        # Rows arrive sorted by (group, chunk, kind, order): carried places first.
        # Only rows that can enter the board are looked at one by one; once it has
        # filled, the next one is searched for, and all rows before it share the board.
        current, board, slots = None, [], empty_slots
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            codes = batch[group].dictionary_encode().indices.fill_null(-1).to_numpy(zero_copy_only=False)
            chunks = batch["_chunk"].to_numpy(zero_copy_only=False)
            scores = batch[score].to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero((codes[1:] != codes[:-1]) | (chunks[1:] != chunks[:-1])) + 1
            versions, held = [slots], np.zeros(n, dtype=np.int64)
            for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), n]):
                at = (batch[group][start].as_py(), chunks[start])
                if at != current:
                    current, board = at, []
                    versions.append(empty_slots)
                i = start
                while i < end:
                    if len(board) == k:
                        higher = scores[i:end] > board[-1][0]
                        ahead = int(higher.argmax())
                        if not higher[ahead]:
                            break
                        held[i:i + ahead] = len(versions) - 1
                        i += ahead
                    s = scores[i]
                    if all(s != other[0] for other in board):
                        pos = len(board)
                        while pos > 0 and board[pos - 1][0] < s:
                            pos -= 1
                        board.insert(pos, (s, tuple(batch[f][i].as_py() for f in fields)))
                        del board[k:]
                        filled = tuple(x for _, entry in board for x in entry)
                        versions.append(filled + empty_slots[len(filled):])
                    held[i] = len(versions) - 1
                    i += 1
                held[i:end] = len(versions) - 1
            slots = versions[-1]
            new = batch["_kind"].to_numpy(zero_copy_only=False) == 1
            boards = _batch(versions, slot_schema).take(pa.array(held[new]))
            kept = [batch[c].filter(pa.array(new)) for c in [group, *keep_cols]]
            yield pa.RecordBatch.from_arrays([*kept, *boards.columns], out_schema.fieldNames())

    return (tagged.repartition(n_parts, group, "_chunk")
            .sortWithinPartitions(group, "_chunk", "_kind", *order)
            .mapInArrow(chunk_fold, out_schema))
