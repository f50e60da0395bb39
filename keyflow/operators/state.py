"""Keyed device state: derived commands, slot state and time-based expiry.

State per key has named slots (for turbines: ``desired`` and ``reported``).
Each record overwrites the slot its type names; the whole state is emitted
after every record.  Arrival order decides, never event times.  A rule may
follow a record with a generated command that is applied right after it.

Expiry deletes a key whose reported slot is at least a given age at a
periodic sweep.  Because the slot only changes when a record of that type
arrives, each such record starts one "version" whose expiry time is known
in advance: the first sweep at or after both its arrival and its time plus
the age limit.  The version expires if that sweep comes before the next
record of the same type, so expiry needs no sequential replay.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.operators.prefix import running_last


def emit_with_command(df: DataFrame, condition: Column, command: Mapping[str, Column],
                      pos: str = "pos") -> DataFrame:
    """Follow each row matching ``condition`` with a generated command row.

    The original row gets ``pos`` 0 and its command ``pos`` 1 with the
    ``command`` columns replaced; order by (row order, ``pos``) keeps the
    command right after its record.  One narrow ``posexplode``, no shuffle.
    """
    cols = df.columns
    original = F.struct(*[F.col(c) for c in cols])
    replaced = F.struct(*[command.get(c, F.col(c)).alias(c) for c in cols])
    variants = F.when(condition, F.array(original, replaced)).otherwise(F.array(original))
    exploded = df.select(F.posexplode(variants).alias(pos, "_row"))
    return exploded.select(*[F.col(f"_row.{c}").alias(c) for c in cols],
                           F.col(pos).cast("int").alias(pos))


def slot_state(records: DataFrame, key: str, order: Sequence[str], slot: Column,
               slots: Mapping[str, str], value: Column, bucket: Column) -> DataFrame:
    """State after every record: for each slot, the last value written to it.

    ``slot`` evaluates to the slot name a record writes (matched against the
    values of ``slots``, which maps output column to slot name); ``value``
    is what it writes.  Computed with chunked running scans per key.
    """
    writes = {out: F.when(slot == F.lit(name), value) for out, name in slots.items()}
    return running_last(records, [key], order, writes, bucket)


def sweep_after(ts: Column, period_seconds: int) -> Column:
    """The first sweep time (a multiple of ``period_seconds``) at or after ``ts``."""
    period_us = period_seconds * 1_000_000
    return F.timestamp_micros(
        (F.ceil(F.unix_micros(ts) / F.lit(period_us)) * F.lit(period_us)).cast("long"))


def version_expiry(versions: DataFrame, *, wall: str, slot_time: str, next_wall: str,
                   max_age_ms: int, period_seconds: int, as_of: Column) -> DataFrame:
    """When each slot version is swept, or null if it never is before ``as_of``.

    ``wall`` is the version's arrival on the sweep clock, ``slot_time`` the
    time the age is measured from, ``next_wall`` the arrival of the next
    version of the same key (null if none).  Sweeps run every
    ``period_seconds`` and once more at ``as_of``; a record arriving exactly
    at a sweep is applied before it.
    """
    due = F.col(slot_time) + F.expr(f"INTERVAL {max_age_ms} MILLISECONDS")
    first_sweep = sweep_after(F.greatest(F.col(wall), due), period_seconds)
    swept = (F.when(F.col(next_wall).isNotNull(),
                    F.when(first_sweep < F.col(next_wall), first_sweep))
             .when(first_sweep <= as_of, first_sweep)
             .when(due <= as_of, as_of))
    return versions.withColumn("swept_at", swept)
