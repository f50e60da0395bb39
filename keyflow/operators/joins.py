"""Joins beyond plain equality: interval joins and size-checked broadcast lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def interval_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                  left_time: str, right_time: str, within_ms: int,
                  bucket_ms: int | None = None) -> DataFrame:
    """Inner join on equal keys where the two times differ by at most ``within_ms``.

    Bounds are inclusive and every pair is returned.  Both sides are also
    matched on a time bucket (default: ``within_ms`` wide): each left row
    is copied to the buckets its range touches, each right row sits in one
    bucket, so a key with many rows on both sides compares only rows that
    are near in time, and a hot key spreads across buckets.
    """
    width = bucket_ms or within_ms
    lt = F.unix_millis(F.col(left_time))
    lo = F.floor((lt - F.lit(within_ms)) / F.lit(width))
    hi = F.floor((lt + F.lit(within_ms)) / F.lit(width))
    l_b = left.withColumn("_bucket", F.explode(F.sequence(lo, hi)))
    r_b = right.withColumn("_bucket", F.floor(F.unix_millis(F.col(right_time)) / F.lit(width)))
    cond = ((l_b[left_key] == r_b[right_key]) & (l_b["_bucket"] == r_b["_bucket"])
            & (F.abs(F.unix_millis(r_b[right_time]) - F.unix_millis(l_b[left_time]))
               <= F.lit(within_ms)))
    return l_b.join(r_b, cond, "inner").drop(l_b["_bucket"]).drop(r_b["_bucket"])


def lookup_join(facts: DataFrame, dim: DataFrame, on, *, broadcast_max_rows: int,
                how: str = "inner") -> DataFrame:
    """Join a dimension, broadcasting it only when its row count is within bounds.

    The count is bounded (``limit``), so checking a huge table stays cheap;
    beyond the bound the join is left to a shuffle join.
    """
    small = dim.limit(broadcast_max_rows + 1).count() <= broadcast_max_rows
    return facts.join(F.broadcast(dim) if small else dim, on, how)
