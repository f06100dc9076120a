"""Date and timestamp range predicates.

Reports take a period as two dates. Facts are stamped either with a date or
with a timestamp, and the sources differ on whether the last day of the
period counts in full; each rule has its own helper so the choice is visible.
All predicates compare a bare column with literals, which Spark pushes into
the Parquet scan.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def check_period(start: date, end: date) -> None:
    if start > end:
        raise ValueError(f"period start {start} is after its end {end}")


def date_lit(d: date) -> Column:
    return F.lit(d).cast(T.DateType())


def midnight(d: date) -> Column:
    """Timestamp literal, without time zone, for 00:00 of day ``d``."""
    stamp = datetime(d.year, d.month, d.day)
    return F.lit(stamp.isoformat(sep=" ")).cast(T.TimestampNTZType())


def date_in(c: Column, start: date, end: date) -> Column:
    """Date column within ``start..end`` inclusive."""
    return c.between(date_lit(start), date_lit(end))


def day_of_timestamp_in(ts: Column, start: date, end: date) -> Column:
    """The date of ``ts`` lies within ``start..end``: the whole last day counts.

    Written as a half-open timestamp range so the scan can prune on it.
    """
    return (ts >= midnight(start)) & (ts < midnight(end + timedelta(days=1)))


def timestamp_between_midnights(ts: Column, start: date, end: date) -> Column:
    """``start 00:00 <= ts <= end 00:00``: on the last day only midnight counts."""
    return ts.between(midnight(start), midnight(end))


def interval_touches(lo: Column, hi: Column, start: date, end: date) -> Column:
    """A validity interval ``lo..hi`` touches the period.

    Four tests: either bound inside the period, or either period bound inside
    the interval. A NULL bound makes its tests unknown, so an interval with a
    NULL end qualifies only through its start.
    """
    s, e = date_lit(start), date_lit(end)
    return (lo.between(s, e) | hi.between(s, e)
            | s.between(lo, hi) | e.between(lo, hi))


def first_of_month(d: Column) -> Column:
    return F.trunc(d, "month")
