"""Time functions that do not depend on the session time zone.

Windows, hours and dates here are all taken in UTC on the epoch-based
instant, so a job gives the same answer whatever zone its session runs in.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS = 1_000_000


def floor_time(ts: Column, seconds: int) -> Column:
    """Start of the ``seconds``-long, epoch-aligned bucket holding ``ts``."""
    step = seconds * _MICROS
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(step)).cast("long") * F.lit(step))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400 * _MICROS)).cast("int"))


def epoch_millis_to_timestamp(millis: Column) -> Column:
    """Instant from epoch milliseconds; null when the value is out of range."""
    return F.timestamp_micros(F.try_multiply(millis, F.lit(1000)))


def years_between(start: Column, as_of: dt.date | Column) -> Column:
    """Completed years from ``start`` to ``as_of`` as an int.

    A 29 February start is reached on 1 March in other years, and an ``as_of``
    before ``start`` gives a negative count truncated toward zero.
    """
    end = as_of if isinstance(as_of, Column) else F.lit(as_of)
    return F.timestamp_diff("YEAR", start, end).cast("int")
