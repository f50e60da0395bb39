"""Chunked prefix scans: running values over an ordered group, skew-safe.

Many stream operators are folds over the records of one key in arrival
order: the table row current at an event, the highest event time seen so
far in a partition, the last desired state of a device.  A plain window
``partitionBy(key).orderBy(order)`` puts every row of a key into one task,
so one hot key (or one of only four topic partitions) serialises the job.

These scans split each group into chunks by a bucket that grows with the
order (for example the hour of the record time).  They run in three
distributed steps:

1. a running window inside each ``(group, chunk)``;
2. one summary row per ``(group, chunk)`` (an aggregate with map-side
   partial aggregation), from which a window over the small chunk table
   gives each chunk the value carried in from all earlier chunks;
3. an equi-join of the carry back onto the rows, which are already hashed on
   ``(group, chunk)``, and a combine of carry and in-chunk value.

The largest task holds one chunk of one group instead of a whole group, and
the carry table has one row per chunk, not per record.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_CHUNK = "_chunk"

#: Widest chunk of time that a scan is sized to.  Every chunk costs a summary row for each group in it.
LONGEST_CHUNK_SECONDS = 30 * 86_400


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def _carry_join(rows: DataFrame, carry: DataFrame, keys: Sequence[str]) -> DataFrame:
    # A plain equi-join on exactly the window's partition keys lets Spark
    # reuse the hash partitioning of ``rows`` instead of shuffling it again.
    return rows.join(carry, on=list(keys), how="left")


def time_bucket(col: str | Column, width_seconds: int) -> Column:
    """Bucket number of a timestamp column: whole ``width_seconds`` since epoch."""
    c = F.col(col) if isinstance(col, str) else col
    return F.floor(F.unix_micros(c) / F.lit(width_seconds * 1_000_000)).cast("long")


def busiest_group_seconds(df: DataFrame, groups: str | Sequence[str], time_col: str,
                          rows_per_chunk: int, longest: int) -> int:
    """Chunk width in seconds that gives the busiest group about
    ``rows_per_chunk`` rows per chunk on average, at most ``longest``.

    A group of no more than ``rows_per_chunk`` rows fits into any chunk, so it never narrows them.

    ``groups`` names one grouping column or several, each grouped on its
    own; the width suits the busiest group of any of them.  One scan and one
    grouped count (grouping sets, with map-side partial aggregation, so a
    hot group costs one partial row per input partition), then a scalar
    maximum over the per-group rates.  Narrower chunks split a hot group
    over more tasks.
    """
    keys = [groups] if isinstance(groups, str) else list(groups)
    t = F.unix_seconds(F.col(time_col))
    per_group = df.groupingSets([[k] for k in keys], *keys).agg(
        F.count("*").alias("n"), F.min(t).alias("lo"), F.max(t).alias("hi"),
        F.grouping_id().alias("_set"))
    # A row belongs to the set of the one key not aggregated away; null keys are skipped.
    own_key = F.lit(False)
    for i, k in enumerate(keys):
        bit = 1 << (len(keys) - 1 - i)
        own_key = own_key | ((F.col("_set").bitwiseAND(F.lit(bit)) == 0) & F.col(k).isNotNull())
    rate = (per_group.where(own_key & (F.col("n") > rows_per_chunk))
            .agg(F.max(F.col("n") / F.greatest(F.col("hi") - F.col("lo") + 1, F.lit(1))).alias("r"))
            .first()["r"])
    if not rate:
        return longest
    return int(max(1, min(longest, rows_per_chunk // rate)))


def number_bucket(col: str | Column, width: int) -> Column:
    """Bucket number of an integral column (for example a topic offset)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.floor(c / F.lit(width)).cast("long")


def running_last(df: DataFrame, by: Sequence[str], order: Sequence[str],
                 values: Mapping[str, Column], bucket: Column, *,
                 include_current: bool = True, descending: bool = False) -> DataFrame:
    """Add, for each named value, the last non-null value so far in its group.

    ``by`` names the group columns, ``order`` a total order inside a group and
    ``bucket`` an expression that never decreases along ``order`` within a
    group.  With ``include_current=False`` the current row is excluded (the
    value strictly before it).  With ``descending=True`` the scan runs from
    the end of the order, giving the *next* non-null value instead.
    Non-null values must be non-null as a whole (wrap nullable payloads in a
    struct) because nulls mean "no value here".  Group columns and the
    bucket must not be null.
    """
    tmp = {name: f"_v_{name}" for name in values}
    base = df.withColumn(_CHUNK, bucket).withColumns(
        {tmp[n]: expr for n, expr in values.items()})
    order_cols = [F.col(c).desc() if descending else F.col(c).asc() for c in order]
    end = Window.currentRow if include_current else -1
    w_in = (Window.partitionBy(*by, _CHUNK).orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, end))
    in_chunk = base.withColumns(
        {f"_in_{n}": F.last(tmp[n], ignorenulls=True).over(w_in) for n in values})

    # One summary row per (group, chunk): its last non-null value of each kind.  Only rows
    # with a value are compared for it; the others just tell which chunks need a carry.
    position = F.struct(*_cols(order))
    pick = F.min_by if descending else F.max_by
    some = F.coalesce(*[F.when(F.col(tmp[n]).isNotNull(), True) for n in values], F.lit(False))
    summary = base.where(some).groupBy(*by, _CHUNK).agg(*[
        pick(F.col(tmp[n]), F.when(F.col(tmp[n]).isNotNull(), position)).alias(f"_s_{n}")
        for n in values])
    chunks = base.select(*by, _CHUNK).distinct().withColumn("_needs", F.lit(True))
    w_carry = (Window.partitionBy(*by)
               .orderBy(F.col(_CHUNK).desc() if descending else F.col(_CHUNK).asc())
               .rangeBetween(Window.unboundedPreceding, -1))
    carry = summary.unionByName(chunks, allowMissingColumns=True).select(*by, _CHUNK, "_needs", *[
        F.last(f"_s_{n}", ignorenulls=True).over(w_carry).alias(f"_c_{n}") for n in values]).where(
        "_needs").drop("_needs")

    out = _carry_join(in_chunk, carry, [*by, _CHUNK])
    return out.withColumns(
        {n: F.coalesce(F.col(f"_in_{n}"), F.col(f"_c_{n}")) for n in values}
    ).drop(_CHUNK, *tmp.values(), *[f"_in_{n}" for n in values],
           *[f"_c_{n}" for n in values])


def running_max(df: DataFrame, by: Sequence[str], order: Sequence[str],
                values: Mapping[str, Column], bucket: Column, *,
                include_current: bool = True, with_total: bool = False,
                drop_copies: bool = False) -> DataFrame:
    """Add, for each named value, the running maximum so far in its group.

    Same chunked plan as :func:`running_last`; nulls are ignored and a group
    with no value yet gives null.  With ``with_total`` each row also gets
    ``{name}_total``, the maximum over its whole group, taken from the same
    per-chunk summary table, so it costs no further pass over the rows.
    With ``drop_copies`` only the first of rows equal in ``by`` and ``order``
    stays; they lie side by side in the scan, so no other shuffle finds them.
    """
    # A value that is a column already is not copied into another one, which would be shuffled too.
    base = df.withColumn(_CHUNK, bucket)
    end = Window.currentRow if include_current else -1
    w_in = (Window.partitionBy(*by, _CHUNK).orderBy(*_cols(order))
            .rowsBetween(Window.unboundedPreceding, end))
    scanned = {f"_in_{n}": F.max(expr).over(w_in) for n, expr in values.items()}
    if drop_copies:
        position = F.struct(*_cols(order))
        scanned["_before"] = F.lag(position).over(Window.partitionBy(*by, _CHUNK).orderBy(*_cols(order)))
    in_chunk = base.withColumns(scanned)
    if drop_copies:
        in_chunk = in_chunk.where(~F.col("_before").eqNullSafe(position)).drop("_before")

    summary = base.groupBy(*by, _CHUNK).agg(*[F.max(expr).alias(f"_s_{n}") for n, expr in values.items()])
    w_carry = (Window.partitionBy(*by).orderBy(_CHUNK)
               .rowsBetween(Window.unboundedPreceding, -1))
    carry_cols = [F.max(f"_s_{n}").over(w_carry).alias(f"_c_{n}") for n in values]
    if with_total:
        w_all = Window.partitionBy(*by)
        carry_cols += [F.max(f"_s_{n}").over(w_all).alias(f"{n}_total") for n in values]
    carry = summary.select(*by, _CHUNK, *carry_cols)

    out = _carry_join(in_chunk, carry, [*by, _CHUNK])
    # greatest() skips nulls, so a missing side leaves the other.
    return out.withColumns(
        {n: F.greatest(F.col(f"_in_{n}"), F.col(f"_c_{n}")) for n in values}
    ).drop(_CHUNK, *[f"_in_{n}" for n in values],
           *[f"_c_{n}" for n in values])


def with_position(df: DataFrame, order: Sequence[str], bucket: Column,
                  name: str = "seq", by: Sequence[str] = ()) -> DataFrame:
    """Add the 1-based position of each row in a total ``order`` over the table, or over each ``by`` group.

    A global ``row_number()`` would sort everything in one task.  Here rows
    are numbered inside each bucket (``bucket`` must grow with ``order``) and
    each bucket is offset by the number of rows in earlier buckets, taken
    from the small bucket-count table.
    """
    base = df.withColumn(_CHUNK, bucket)
    numbered = base.withColumn("_n", F.row_number().over(
        Window.partitionBy(*by, _CHUNK).orderBy(*_cols(order))))
    sizes = base.groupBy(*by, _CHUNK).agg(F.count("*").alias("_size"))
    starts = sizes.select(*by, _CHUNK, F.coalesce(F.sum("_size").over(
        Window.partitionBy(*by).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_start"))
    return (numbered.join(starts, [*by, _CHUNK])
            .withColumn(name, (F.col("_start") + F.col("_n")).cast("long"))
            .drop(_CHUNK, "_n", "_start"))
