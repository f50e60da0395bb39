"""Tumbling event-time windows with a grace period, counted exactly in batch.

A record is late, and not counted, when its window's end plus the grace
period is at or before the stream time at its arrival.  A window is closed
once the end plus grace is at or before the partition's final stream time;
closed windows are final, open ones may still change.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.operators.event_time import final_stream_time


def window_start(ts: str, size_seconds: int):
    """Epoch-aligned start of the half-open window holding ``ts``."""
    size_us = size_seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(size_us)) * F.lit(size_us))


def mark_late(timed: DataFrame, size_seconds: int, grace_seconds: int) -> DataFrame:
    """Add ``window_start``, ``window_end`` and ``late`` to timed records."""
    start = window_start("event_time", size_seconds)
    end = start + F.expr(f"INTERVAL {size_seconds} SECONDS")
    close = end + F.expr(f"INTERVAL {grace_seconds} SECONDS")
    return timed.withColumns({"window_start": start, "window_end": end}).withColumn(
        "late", close <= F.col("stream_time"))


def window_counts(timed: DataFrame, keys: Sequence[str] = ("key",), *,
                  size_seconds: int = 60, grace_seconds: int = 5) -> DataFrame:
    """Count counted (not late) records per key and window, with a ``closed`` flag.

    The aggregate is keyed by (key, window), so a hot key spreads over its
    windows and Spark combines counts map-side.  The partition's final
    stream time comes with the records from :func:`with_event_time`; for
    other input it is a one-row-per-partition table broadcast to them.
    """
    marked = mark_late(timed.where(F.col("event_time").isNotNull()), size_seconds, grace_seconds)
    counted = marked.where(~F.col("late"))
    if "final_stream_time" not in timed.columns:
        counted = counted.join(F.broadcast(final_stream_time(timed)), "partition")
    grace = F.expr(f"INTERVAL {grace_seconds} SECONDS")
    counted = counted.withColumn("_closed",
                                 F.col("window_end") + grace <= F.col("final_stream_time"))
    return counted.groupBy(*keys, "window_start", "window_end").agg(
        F.count("*").alias("count"), F.max("event_time").alias("latest_pulse"),
        F.max("_closed").alias("closed"))
