"""Parsing and rendering of event times carried as text.

Instants are parsed strictly (the whole text must match) and independently
of the session time zone; rendering produces UTC text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: An ISO-8601 instant: date 'T' time, optional fraction, 'Z' or an offset.
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})$"

#: Wall-clock pattern of change records, read as UTC.
CHANGE_TIME_PATTERN = "yyyy-MM-dd HH:mm:ss"

MS_PER_DAY = 86_400_000


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_instant(text) -> Column:
    """ISO-8601 instant text to a timestamp cut to milliseconds; null if malformed."""
    t = _col(text)
    parsed = F.when(t.rlike(ISO_INSTANT), t.try_cast("timestamp"))
    return F.timestamp_millis(F.unix_millis(parsed))


def parse_utc_pattern(text, pattern: str = CHANGE_TIME_PATTERN) -> Column:
    """Wall-clock text in ``pattern``, read as UTC; null unless it matches exactly.

    A fixed ``+00:00`` offset is appended before parsing, so the result does
    not depend on the session time zone.
    """
    t = _col(text)
    return F.try_to_timestamp(F.concat(t, F.lit(" +00:00")), F.lit(pattern + " XXX"))


def utc_text(ts) -> Column:
    """A timestamp as ``yyyy-MM-dd'T'HH:mm:ss'Z'`` text in UTC (whole seconds)."""
    wall = F.convert_timezone(F.current_timezone(), F.lit("UTC"), _col(ts).cast("timestamp_ntz"))
    return F.date_format(wall, "yyyy-MM-dd'T'HH:mm:ss'Z'")


def utc_date(ts) -> Column:
    """The UTC calendar day of a timestamp, whatever the session time zone."""
    wall = F.convert_timezone(F.current_timezone(), F.lit("UTC"), _col(ts).cast("timestamp_ntz"))
    return F.to_date(wall)


def whole_days_between(later, earlier) -> Column:
    """Whole days from ``earlier`` to ``later``, by millisecond difference."""
    return F.floor((F.unix_millis(_col(later)) - F.unix_millis(_col(earlier))) / F.lit(MS_PER_DAY)).cast("long")
