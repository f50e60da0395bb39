"""Changelog tables and temporal (as-of) lookups into them.

A changelog topic carries versions of table rows: the latest version per
key is the table, and a version whose payload is a tombstone deletes the
key.  Events look a key up *as of their own arrival*: the last version at or
before the event, so a later rename never rewrites earlier output and an
event that arrives before its key exists finds nothing.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.operators.prefix import running_last, time_bucket


def latest_per_key(changelog: DataFrame, key: str, order: Sequence[str],
                   values: Sequence[str], tombstone: Column) -> DataFrame:
    """Reduce a changelog to its table: the last version per key, deletes applied.

    The reduce is a ``max_by`` aggregate, which Spark pre-aggregates on the
    map side, so a key with a third of all versions costs one partial row per
    input partition.  Tombstones are dropped *after* the reduce, so a delete
    hides older versions and a later version restores the key.
    """
    version = F.struct(tombstone.alias("_tomb"), *[F.col(v) for v in values])
    latest = (changelog.groupBy(key)
              .agg(F.max_by(version, F.struct(*[F.col(c) for c in order])).alias("_v")))
    return (latest.where(~F.col("_v._tomb"))
            .select(key, *[F.col(f"_v.{v}").alias(v) for v in values]))


def _count_at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows, reading no more than needed."""
    return df.limit(limit + 1).count() <= limit


def as_of_join(events: DataFrame, table: DataFrame, *, event_key: Column,
               table_key: str, values: Mapping[str, str], tombstone: Column,
               time_col: str = "record_ts", tiebreak: Sequence[str] = ("partition", "offset"),
               bucket_seconds: int = 3600, broadcast_max_rows: int | None = None,
               state: str | None = None) -> DataFrame:
    """Inner join of each event with the table version current at its time.

    A version applies to an event when its ``time_col`` is at or before the
    event's; among those the last by ``(time_col, *tiebreak)`` wins.  Events
    whose current version is a tombstone, or that precede every version of
    their key, are dropped.  ``values`` maps output column names to table
    columns.  With ``state`` named, such events stay, and that column says
    whether their key was ``found``, ``deleted`` or ``unknown``.

    Two physical plans give the same rows:

    * If ``broadcast_max_rows`` is set and the table has at most that many
      versions (checked with a bounded count), each version becomes a
      validity interval ``[time, next time)`` and the intervals are
      broadcast; events are joined where they sit, without a shuffle.
    * Otherwise versions and events are merged into one ordered stream per
      key and a chunked running "last version" scan
      (:func:`keyflow.operators.prefix.running_last`) labels every event.
      Chunks are ``bucket_seconds`` of event time, so a hot key is spread
      over many tasks.
    """
    ev_cols = events.columns
    value_struct = F.struct(tombstone.alias("_tomb"),
                            *[F.col(src).alias(dst) for dst, src in values.items()])
    keyed = events.withColumn("_k", event_key).where(F.col("_k").isNotNull())

    if broadcast_max_rows is not None and _count_at_most(table, broadcast_max_rows):
        w = Window.partitionBy(table_key).orderBy(time_col, *tiebreak)
        intervals = table.select(
            F.col(table_key).alias("_tk"), F.col(time_col).alias("_from"),
            F.lead(time_col).over(w).alias("_to"), value_struct.alias("_ver"))
        iv = F.broadcast(intervals)
        cond = ((keyed["_k"] == iv["_tk"]) & (keyed[time_col] >= iv["_from"])
                & (iv["_to"].isNull() | (keyed[time_col] < iv["_to"])))
        matched = keyed.join(iv, cond, "left" if state else "inner")
    else:
        ev_type = F.struct(*[F.col(c) for c in ev_cols])
        ver_type = value_struct
        ev = keyed.select(
            "_k", F.col(time_col).alias("_t"), F.lit(1).alias("_kind"),
            *[F.col(c).alias(f"_o{i}") for i, c in enumerate(tiebreak)],
            ev_type.alias("_ev"), F.lit(None).cast(_struct_type(table, ver_type)).alias("_ver"))
        tb = table.where(F.col(table_key).isNotNull()).select(
            F.col(table_key).alias("_k"), F.col(time_col).alias("_t"), F.lit(0).alias("_kind"),
            *[F.col(c).alias(f"_o{i}") for i, c in enumerate(tiebreak)],
            F.lit(None).cast(_struct_type(keyed, ev_type)).alias("_ev"), ver_type.alias("_ver"))
        merged = ev.unionByName(tb)
        order = ["_t", "_kind", *[f"_o{i}" for i in range(len(tiebreak))]]
        scanned = running_last(merged, ["_k"], order, {"_match": F.col("_ver")},
                               time_bucket("_t", bucket_seconds))
        matched = (scanned.where(F.col("_kind") == 1)
                   .select(*[F.col(f"_ev.{c}").alias(c) for c in ev_cols],
                           F.col("_match").alias("_ver")))
    columns = [*[F.col(c) for c in ev_cols], *[F.col(f"_ver.{dst}").alias(dst) for dst in values]]
    if state:
        found = F.when(F.col("_ver").isNull(), "unknown").when(F.col("_ver._tomb"), "deleted").otherwise("found")
        return matched.select(*columns, found.alias(state))
    return matched.where(F.col("_ver").isNotNull() & ~F.col("_ver._tomb")).select(*columns)


def _struct_type(df: DataFrame, expr: Column):
    """The data type of a struct expression over ``df`` (for typed null literals)."""
    return df.select(expr.alias("_x")).schema["_x"].dataType
