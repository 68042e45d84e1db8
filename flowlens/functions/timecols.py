"""Epoch-time arithmetic shared by batch and streaming operators.

Batch windows are computed with integer arithmetic on epoch values, which
keeps them inside whole-stage code generation and needs no row expansion.
``pmod`` keeps negative times (clock resets before 1970) in the right window.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_SECOND = 1000
MS_PER_MINUTE = 60 * MS_PER_SECOND
MS_PER_HOUR = 60 * MS_PER_MINUTE
US_PER_MS = 1000
US_PER_SECOND = 1_000_000


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def window_start(epoch: str | Column, size: int) -> Column:
    """Start of the epoch-aligned tumbling window ``[start, start + size)``."""
    e = col_of(epoch)
    return e - F.pmod(e, F.lit(size))


def window_end(epoch: str | Column, size: int) -> Column:
    """End (exclusive) of the epoch-aligned tumbling window holding ``epoch``."""
    return window_start(epoch, size) + F.lit(size)


US_PER_DAY = 86_400 * US_PER_SECOND
MS_PER_DAY = 86_400 * MS_PER_SECOND


def utc_day(ts: str | Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col_of(ts)) / F.lit(US_PER_DAY)).cast("int"))


def utc_day_of_ms(epoch_ms: str | Column) -> Column:
    """The UTC calendar date of an epoch-millisecond value."""
    return F.date_from_unix_date(F.floor(col_of(epoch_ms) / F.lit(MS_PER_DAY)).cast("int"))


def utc_yyyymmdd(ts: str | Column) -> Column:
    """``yyyyMMdd`` text of the UTC date of a timestamp."""
    return F.date_format(utc_day(ts), "yyyyMMdd")
