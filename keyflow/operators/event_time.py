"""Event time from payload text, with the partition-time fallback, and stream time.

A record's event time is its payload instant.  A record without one takes
the highest event time of earlier records in its topic partition (offset
order); with none earlier it cannot be timed and is dropped.  Stream time
is the highest event time of the partition up to and including a record;
the grace rule compares window ends against it.

Both are prefix maxima over a topic partition.  A topic has few
partitions, so a window per partition would run the whole topic on a
handful of tasks; instead the offsets are cut into chunks and the maxima
are combined with :func:`keyflow.operators.prefix.running_max`.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from keyflow.functions.time import parse_iso_instant
from keyflow.operators.prefix import number_bucket, running_max

#: Target number of records per offset chunk of a partition.
ROWS_PER_CHUNK = 200_000


def offset_chunk_width(df: DataFrame, rows_per_chunk: int = ROWS_PER_CHUNK) -> int:
    """Offset range per chunk so a chunk holds about ``rows_per_chunk`` records.

    One scalar aggregate over the offset column (min, max, count).
    """
    stats = df.agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"),
                   F.count("*").alias("n"), F.countDistinct("partition").alias("p")).first()
    if not stats["n"]:
        return 1
    per_partition = max(1, stats["n"] // max(1, stats["p"]))
    span = stats["hi"] - stats["lo"] + 1
    # A few records with offsets far apart would otherwise ask for more than a long holds.
    return min(1 << 62, max(1, math.ceil(span / per_partition * rows_per_chunk)))


def with_parsed_time(records: DataFrame, text: str = "timestamp") -> DataFrame:
    """Add the instant that ``text`` holds, as ``parsed``, and whether there is no text, as ``fallback``."""
    return records.withColumns({"parsed": parse_iso_instant(text), "fallback": F.col(text).isNull()})


def with_event_time(records: DataFrame, text: str = "timestamp", *,
                    chunk_width: int | None = None,
                    rows_per_chunk: int = ROWS_PER_CHUNK, carried: DataFrame | None = None,
                    drop_copies: bool = False) -> DataFrame:
    """Add ``parsed``, ``event_time``, ``fallback``, ``stream_time``, ``time_reject``
    and ``final_stream_time`` (the partition's highest event time overall).

    ``time_reject`` is ``bad_timestamp`` (text that is not an ISO-8601
    instant) or ``no_time`` (no text and nothing earlier in the partition);
    such records have a null ``event_time``.  ``carried(partition, stream_time)``
    holds the highest event times of records before these.  With
    ``drop_copies`` redelivered records are left out.  Records that come
    from :func:`with_parsed_time` are not parsed again.
    """
    width = chunk_width or offset_chunk_width(records, rows_per_chunk)
    parsed = records if "parsed" in records.columns else with_parsed_time(records, text)
    scanned = running_max(parsed, ["partition"], ["offset"],
                          {"_prev": F.col("parsed")}, number_bucket("offset", width),
                          include_current=False, with_total=True, drop_copies=drop_copies)
    if carried is not None:
        # One row for each topic partition.
        before = F.broadcast(carried.select("partition", F.col("stream_time").alias("_carried")))
        scanned = scanned.join(before, "partition", "left").withColumns(
            {c: F.greatest(c, "_carried") for c in ("_prev", "_prev_total")}).drop("_carried")
    event_time = F.when(F.col("fallback"), F.col("_prev")).otherwise(F.col("parsed"))
    reject = (F.when(~F.col("fallback") & F.col("parsed").isNull(), "bad_timestamp")
              .when(F.col("fallback") & F.col("_prev").isNull(), "no_time"))
    return scanned.withColumns({
        "event_time": event_time,
        "stream_time": F.greatest(F.col("_prev"), F.col("parsed")),
        "time_reject": reject,
        "final_stream_time": F.col("_prev_total"),
    }).drop("_prev", "_prev_total")


def final_stream_time(timed: DataFrame) -> DataFrame:
    """Highest event time per topic partition (one row per partition)."""
    return timed.groupBy("partition").agg(F.max("parsed").alias("final_stream_time"))
