"""Date and time arithmetic on zoneless (wall-clock) timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def _epoch() -> Column:
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def _as_date(as_of) -> Column:
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, Column):
        return as_of.cast("date")
    return F.lit(str(as_of)[:10]).cast("date")


def years_since(c, as_of=None) -> Column:
    """Calendar-year boundaries crossed from ``c`` to ``as_of`` (default today).

    This is ``year(as_of) - year(c)``: 1980-12-31 gives 44 at 2024-01-01.
    """
    c = F.col(c) if isinstance(c, str) else c
    return (F.year(_as_date(as_of)) - F.year(c)).cast("int")


def _whole_seconds(c: Column) -> Column:
    micros = F.timestamp_diff("MICROSECOND", _epoch(), c.cast("timestamp_ntz"))
    return (micros - F.pmod(micros, F.lit(1_000_000))) / F.lit(1_000_000)


def seconds_between(start, end) -> Column:
    """Second boundaries between two wall-clock times.

    Both are truncated to the second first, so 00:00:00.9 to 00:00:01.1 is 1.
    Independent of the session time zone. NULL if either side is NULL.
    """
    start = F.col(start) if isinstance(start, str) else start
    end = F.col(end) if isinstance(end, str) else end
    return (_whole_seconds(end) - _whole_seconds(start)).cast("bigint")


def month_label(c) -> Column:
    """Year and month of a wall-clock time as 'yyyy-MM' (no zone shift)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.date_format(c.cast("timestamp_ntz"), "yyyy-MM")
