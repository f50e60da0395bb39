"""JSON payloads: decoding raw values into typed columns and publishing rows.

Decoding keeps the producer's leniency where it matters (quoted integers,
``\\u`` escapes, absent optional flags) and sets undecodable records aside
with a reason instead of failing the job.  Publishing writes snake_case JSON
objects that omit null fields.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Integer text accepted for a 64-bit field, quoted or not.
INTEGER_TEXT = r"^-?[0-9]+$"


def to_long(text: Column) -> Column:
    """Integer text (optionally quoted in the JSON) to bigint, else null."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def json_object(text: Column) -> Column:
    """The fields of a text that is one whole JSON object, as texts by name; null for any other text.

    One parse tells all: put into a list inside an object, the text has to be the list's only
    element and the list the object's only field.
    """
    wrapped = F.from_json(F.concat(F.lit('{"v":['), text, F.lit("]}")), "map<string, array<map<string, string>>>")
    return F.when((F.size(wrapped) == 1) & (F.size(wrapped["v"]) == 1), wrapped["v"][0])


def encode_json(df: DataFrame, key: Column | None, fields: Sequence[str | Column],
                keep: Sequence[str] = ()) -> DataFrame:
    """One JSON object per row from ``fields``; null fields are omitted.

    Returns ``keep`` columns, ``key`` (when given) and ``json``.
    """
    cols = [F.col(c) if isinstance(c, str) else c for c in fields]
    out = [*[F.col(c) for c in keep]]
    if key is not None:
        out.append(key.alias("key"))
    out.append(F.to_json(F.struct(*cols)).alias("json"))
    return df.select(*out)
