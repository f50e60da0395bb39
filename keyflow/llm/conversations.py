"""Repair of conversations whose turns were lost, repeated, cut or mislabelled.

A repaired conversation is empty, or an optional system turn and then pairs of
a user and an assistant turn.  Turns are kept, relabelled, deleted or
inserted at the least total cost; of equally cheap repairs the one whose
edits, written as letters, come first in ASCII order is taken.

Where a repair stands after a turn is one of four states.  As in Hirschberg's
alignment, the costs of reaching each state from the front and of finishing
from the back meet in the middle, the best crossing splits the task in two,
and each half is solved alike, so no table of choices is ever kept.  Long
conversations are cut into pieces first: what a piece costs between any two
states is a small table, the same search over these tables finds the states
between the pieces, and then every piece is repaired on its own.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator, Sequence
import hashlib
from io import StringIO
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from keyflow.llm.tables import written

KEEP, RELABEL, DELETE, INSERT = "K", "R", "D", "I"
#: What an edit costs, and what a turn that is cut short and stays costs more.
COST = {KEEP: 0, RELABEL: 1, DELETE: 2, INSERT: 5}
CUT_SHORT = 5
#: Turns in a piece of a conversation.
PIECE = 4096

#: ASCII white space.
BLANK = " \t\n\v\f\r"
#: Columns that order the turns of a conversation; turns that agree in all are equal.
ORDER = ["turn", "role", "lead", "digest"]

_START, _SYSTEM, _USER, _ASSISTANT = STATES = range(4)
_ROLE_OF = {_SYSTEM: "s", _USER: "u", _ASSISTANT: "a"}
#: The state that an inserted turn leads to.
_INSERTED = {_START: _USER, _SYSTEM: _USER, _USER: _ASSISTANT, _ASSISTANT: _USER}
#: Turns to insert at the end of a conversation, by state.
_CLOSING = {_START: 0, _SYSTEM: 2, _USER: 1, _ASSISTANT: 0}

#: Ways through some turns: ``ways[before][after]`` is ``(cost, rank)``, or missing. The rank
#: orders the edits of all ways with the same ``before``.
Ways = Sequence[dict[int, tuple[int, int]]]


def edits_of(turn: str) -> list[dict[int, tuple[int, str]]]:
    """Cheapest cost and edits of one turn between any two states.

    A turn is the first letter of its role (``s``, ``u``, ``a``, or ``o`` for any other), in
    upper case if the turn is cut short, or ``b`` for a blank and ``d`` for a repeated one,
    which have to go.
    """
    found = []
    for before in STATES:
        ways = {before: (COST[DELETE], DELETE)}
        for after in (_SYSTEM, _USER, _ASSISTANT) if turn not in "bd" else ():
            same = turn.lower() == _ROLE_OF[after]
            inserts = 0 if after == _INSERTED[before] or before == _START and after == _SYSTEM else 1
            if after == before or after == _SYSTEM and (before != _START or not same):
                continue
            cost = inserts * COST[INSERT] + COST[KEEP if same else RELABEL] + CUT_SHORT * turn.isupper()
            ways[after] = cost, INSERT * inserts + (KEEP if same else RELABEL)
        found.append(ways)
    return found


EDITS = {turn: edits_of(turn) for turn in "suaoSUAObd"}
TURN_WAYS: dict[str, Ways] = {turn: [
    {after: (cost, sorted(e for _, e in ways.values()).index(edit)) for after, (cost, edit) in ways.items()}
    for ways in edits] for turn, edits in EDITS.items()}


def forward(reached: dict[int, tuple[int, int]], steps: Sequence[Ways]) -> dict[int, tuple[int, int]]:
    """Cost and rank of the best way to each state after ``steps``.

    Two ways of the same cost are told apart by where they stood before the
    last step, and if there they are one, by that step.
    """
    for ways in steps:
        best: dict[int, tuple[int, int, int]] = {}
        for before, (spent, rank) in reached.items():
            for after, (cost, order) in ways[before].items():
                way = spent + cost, rank, order
                if after not in best or way < best[after]:
                    best[after] = way
        ranks = {way: i for i, way in enumerate(sorted(w[1:] for w in best.values()))}
        reached = {state: (way[0], ranks[way[1:]]) for state, way in best.items()}
    return reached


def backward(steps: Sequence[Ways], finish: dict[int, int]) -> dict[int, int]:
    """Least cost from each state before ``steps`` to the end; ``finish`` is that after them."""
    for ways in reversed(steps):
        costs = {before: [cost + finish[after] for after, (cost, _) in ways[before].items() if after in finish]
                 for before in STATES}
        finish = {before: min(some) for before, some in costs.items() if some}
    return finish


def crossing(reached: dict[int, tuple[int, int]], finish: dict[int, int]) -> int:
    """The state in which the best way crosses, first by cost and then by its edits so far."""
    return min((spent + finish[state], rank, state) for state, (spent, rank) in reached.items() if state in finish)[2]


def states_after(steps: Sequence[Ways], before: int, after: int) -> Iterator[int]:
    """The state after each of ``steps`` on the best way from one state to another."""
    if len(steps) == 1:
        yield after
    elif steps:
        middle = len(steps) // 2
        meet = crossing(forward({before: (0, 0)}, steps[:middle]), backward(steps[middle:], {after: 0}))
        yield from states_after(steps[:middle], before, meet)
        yield from states_after(steps[middle:], meet, after)


def repair(steps: Sequence[Ways]) -> list[int]:
    """The state after each step of the cheapest repair of a whole conversation."""
    closing = {state: COST[INSERT] * inserts for state, inserts in _CLOSING.items()}
    return list(states_after(steps, _START, crossing(forward({_START: (0, 0)}, steps), closing)))


def piece_ways(turns: str) -> Ways:
    """The ways through a piece of a conversation."""
    steps = [TURN_WAYS[turn] for turn in turns]
    return [forward({before: (0, 0)}, steps) for before in STATES]


def piece_edits(turns: str, before: int, after: int, last: bool) -> Iterator[tuple[str, str]]:
    """Edits of each turn, and the first letters of the roles that they lead to (``-`` for none)."""
    states = states_after([TURN_WAYS[turn] for turn in turns], before, after)
    for i, (turn, state) in enumerate(zip(turns, states), 1):
        edits = EDITS[turn][before][state][1]
        closing = INSERT * _CLOSING[state] if last and i == len(turns) else ""
        roles = ""
        for edit in edits[:-1]:
            before = _INSERTED[before]
            roles += _ROLE_OF[before]
        roles, before = roles + ("-" if edits[-1] == DELETE else _ROLE_OF[state]), state
        for _ in closing:
            before = _INSERTED[before]
            roles += _ROLE_OF[before]
        yield edits + closing, roles


def with_order(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text`` and the other columns of ``ORDER``; null roles and texts become empty."""
    text = F.coalesce("text", F.lit(""))
    return turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
        text.alias("text"), F.left(text, F.lit(16)).alias("lead"), F.unhex(F.md5(text)).alias("digest"))


def turn_letters(turns: DataFrame) -> DataFrame:
    """``conv_id, place, letter`` and ``ORDER``: each turn of ``turns`` as a letter of :func:`edits_of`.

    ``place`` rises along each conversation, and does so by one almost everywhere.
    """
    kept = F.rtrim("text", F.lit(BLANK))
    letter = F.when(F.left("role", F.lit(1)).isin("s", "u", "a"), F.left("role", F.lit(1))).otherwise("o")
    letter = (F.when(kept == "", "b").when(F.right(kept, F.lit(1)).isin(".", "!", "?"), letter)
              .otherwise(F.upper(letter)))
    same = F.unhex(F.md5(F.to_json(F.struct("conv_id", "role", F.hex("digest")))))
    # Sorted over the whole table, so a long conversation is the work of many tasks.
    rows = written(turns.select("conv_id", *ORDER, letter.alias("letter"), same.alias("same"))
                   .repartitionByRange("conv_id", *ORDER).sortWithinPartitions("conv_id", *ORDER)
                   .withColumn("place", F.monotonically_increasing_id()), "turns")
    firsts = (rows.groupBy("same").agg(F.min("place").alias("first"), F.count("*").alias("n"))
              .where("n > 1").drop("n"))
    again = (F.col("letter") != "b") & (F.col("place") > F.col("first"))
    return rows.join(firsts, "same", "left").select(
        "conv_id", "place", *ORDER, F.when(again, "d").otherwise(F.col("letter")).alias("letter"))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """The edits of all turns of ``turns(conv_id, role, text, *ORDER)``, in rows of up to ``PIECE`` turns.

    Each row holds ``conv_id``, ``place`` and the ``ORDER`` columns of its first turn, and for its
    turns in order their letters ``turns``, their ``edits`` and the ``roles`` these lead to.
    """
    letters = F.array_sort(F.collect_list(F.struct("place", "letter")))
    pieces = written(
        turn_letters(turns).groupBy("conv_id", F.floor(F.col("place") / PIECE).alias("piece"))
        .agg(F.min("place").alias("place"), F.min_by(F.struct(*ORDER), "place").alias("start"),
             F.array_join(F.transform(letters, lambda one: one["letter"]), "").alias("turns"))
        .drop("piece"), "pieces")
    conv_id = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}"
    ways = map_rows(pieces.select("conv_id", "place", "turns"), pieces_with_ways,
                    f"{conv_id}, place long, ways array<array<long>>")
    states = map_rows(ways.repartition("conv_id").sortWithinPartitions("conv_id", "place"), meeting_states,
                      "place long, before int, after int, last boolean")
    return map_rows(pieces.join(states, "place"), pieces_with_edits,
                    f"{conv_id}, place long, start struct<turn long, role string, lead string, digest binary>, "
                    "turns string, edits array<string>, roles array<string>").select(
        "conv_id", "place", "start.*", "turns", "edits", "roles")


def map_rows(df: DataFrame, function: Callable[[Iterator[dict]], Iterator[dict]], schema: str) -> DataFrame:
    """``function`` over the rows of each partition, in their order."""
    names = [part.name for part in StructType.fromDDL(schema)]

    def mapped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = function(row for batch in batches for row in batch.to_pylist())
        for some in batched(rows, 1024):
            yield pa.RecordBatch.from_arrays([pa.array([row[name] for row in some], types[name]) for name in names],
                                             names)

    types = {part.name: to_arrow_type(part.dataType) for part in StructType.fromDDL(schema)}
    return df.mapInArrow(mapped, schema)


def pieces_with_ways(pieces: Iterator[dict]) -> Iterator[dict]:
    """Adds the ways through each piece, as rows of state before, state after, cost and rank."""
    for piece in pieces:
        yield piece | {"ways": [[before, after, *way] for before, ways in enumerate(piece_ways(piece["turns"]))
                                for after, way in ways.items()]}


def meeting_states(pieces: Iterator[dict]) -> Iterator[dict]:
    """The states before and after each piece in the best repair of its conversation."""
    for _, group in groupby(pieces, key=lambda piece: piece["conv_id"]):
        places, steps = [], []
        for piece in group:
            places.append(piece["place"])
            steps.append([{after: (cost, rank) for start, after, cost, rank in piece["ways"] if start == before}
                          for before in STATES])
        before = _START
        for i, (place, after) in enumerate(zip(places, repair(steps)), 1):
            yield {"place": place, "before": before, "after": after, "last": i == len(places)}
            before = after


def pieces_with_edits(pieces: Iterator[dict]) -> Iterator[dict]:
    """Adds the edits of each turn of a piece."""
    for piece in pieces:
        edits, roles = zip(*piece_edits(piece["turns"], piece["before"], piece["after"], piece["last"]))
        yield piece | {"edits": edits, "roles": roles}


FAULTS = {"b": "blank", "d": "duplicate"}
ROLES = {"u": "user", "a": "assistant"}


def edited(rows: Iterator[dict]) -> Iterator[dict]:
    """Turns after their edits; a row with edits stands before the first turn that it is about."""
    waiting: deque[tuple[str, str, str]] = deque()
    for row in rows:
        if row["edits"] is not None:
            waiting.extend(zip(row["turns"], row["edits"], row["roles"]))
            continue
        letter, edits, roles = waiting.popleft()
        fault = FAULTS.get(letter, "truncated" if letter.isupper() else None)
        for edit, role in zip(edits, roles):
            if edit == INSERT:
                yield {"conv_id": row["conv_id"], "edit": edit, "role": ROLES[role], "text": "",
                       "turn": None, "fault": None, "old_role": None}
            else:
                new = row["role"] if edit == KEEP else ROLES[role] if edit == RELABEL else None
                yield {"conv_id": row["conv_id"], "edit": edit, "role": new, "text": row["text"],
                       "turn": row["turn"], "fault": fault, "old_role": row["role"]}


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The cheapest repair of every conversation in ``turns(conv_id, turn, role, text)``.

    Returns a row for each edit: ``conv_id``, ``edit`` (a letter of ``COST``), ``role`` (null if
    deleted), ``text``, and the turn's own ``turn``, ``old_role`` and ``fault`` (``blank``,
    ``duplicate``, ``truncated`` or null), which are null for inserted turns.  Rows of a
    conversation are in one partition and in order.  Turns are taken by ``turn``, null first, and
    equal ones by role and text.  Null roles and texts count as empty, and turns without a
    ``conv_id`` as one conversation.  Texts are only read past, never gathered.
    """
    turns = with_order(turns)
    plan = plan_repairs(turns)
    rows = turns.unionByName(plan, allowMissingColumns=True)
    # A plan row sorts before the turn it starts with: it has no text.
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", *ORDER, F.col("edits").isNull(), "place")
    conv_id = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}"
    return map_rows(ordered.select("conv_id", "turn", "role", "text", "turns", "edits", "roles"), edited,
                    f"{conv_id}, edit string, role string, text string, turn long, fault string, old_role string")


def summed(rows: Iterator[dict]) -> Iterator[dict]:
    """One row for each conversation of :func:`repaired_turns`."""
    for conv_id, group in groupby(rows, key=lambda row: row["conv_id"]):
        counts = dict.fromkeys(["blank", "duplicate", "truncated", "illegal", "cost"], 0)
        last = role = None
        audit, gaps, text = StringIO(), 0, hashlib.sha256()
        joint = b""
        for row in group:
            audit.write(row["edit"])
            counts["cost"] += COST[row["edit"]]
            if row["role"] is not None:
                text.update(joint + f"{row['role']}:{row['text']}".encode())
                joint = b"\n"
                counts["cost"] += CUT_SHORT * (row["fault"] == "truncated")
            if row["edit"] == INSERT:
                continue
            if row["fault"]:
                counts[row["fault"]] += 1
            counts["illegal"] += role is not None and role + row["old_role"][:1] not in ("su", "ua", "au")
            role = row["old_role"][:1]
            if row["turn"] is not None:
                gaps += 0 if last is None else max(row["turn"] - last - 1, 0)
                last = row["turn"]
        yield counts | {"conv_id": conv_id, "gaps": gaps, "audit": audit.getvalue(),
                        "repaired_sha256": text.hexdigest()}


def repair_report(turns: DataFrame) -> DataFrame:
    """What was wrong with each conversation of ``turns`` and what its repair costs.

    Returns ``conv_id``; ``gaps``, the missing turn numbers between the first and the last;
    the numbers of ``blank``, ``duplicate`` and ``truncated`` turns and of ``illegal``
    neighbours by role; ``cost`` and ``audit``, the edits in order; and ``repaired_sha256``,
    of the repaired ``role:text`` lines.
    """
    repaired = repaired_turns(turns)
    conv_id = f"conv_id {repaired.schema['conv_id'].dataType.simpleString()}"
    return map_rows(repaired, summed,
                    f"{conv_id}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                    "audit string, repaired_sha256 string")
