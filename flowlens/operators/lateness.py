"""Which readings a watermark drops, under two rules for when it advances.

A reading is late when its window ended at or before ``M - delay``, where ``M``
is the greatest event time among readings that arrived earlier.

* :func:`flag_late_rows`: the watermark advances with every arrival, so ``M``
  covers all that arrived strictly earlier.  :func:`flag_late_windows` gives the same
  verdicts at less cost, where the watermark itself isn't needed.
* :func:`flag_late_batches`: it advances between micro-batches, each of which
  holds the arrivals of one interval.  ``M`` covers the batches before the last one.

Both can start from what earlier rows have left, so a stream that calls them on
one slice after the other gets the same answer as one call on all.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowlens.functions.timecols import window_end
from flowlens.operators.ordered import exclusive_prefix
from flowlens.operators.ranges import latest_before
from flowlens.session import stored


class Clock(NamedTuple):
    """The greatest event times that earlier readings have left: of all, and of all but the last micro-batch."""

    latest: int | None = None
    latest_but_last: int | None = None


def _flagged(rows: DataFrame, watermark: Column, event_ms: str, size_ms: int) -> DataFrame:
    rows = rows.withColumn("window_end", window_end(event_ms, size_ms)).withColumn("watermark", watermark)
    return rows.withColumn("late", F.coalesce(F.col("window_end") <= F.col("watermark"), F.lit(False)))


def flag_late_rows(df: DataFrame, event_ms: str = "timestamp", arrived_at: str = "arrived_at", size_ms: int = 1000,
                   delay_ms: int = 5000, clock: Clock = Clock()) -> DataFrame:
    """Add ``window_end`` (ms), ``watermark`` (ms, null when nothing arrived
    earlier) and ``late`` (boolean) to every row.  Rows without an arrival time are left out."""
    rows = df.withColumn("__arrival_us", F.unix_micros(F.col(arrived_at)))
    rows = latest_before(rows, "__arrival_us", event_ms, "__seen", clock.latest)
    return _flagged(rows, F.col("__seen") - F.lit(delay_ms), event_ms, size_ms).drop("__arrival_us", "__seen")


def flag_late_windows(df: DataFrame, event_ms: str = "timestamp", arrived_at: str = "arrived_at", size_ms: int = 1000,
                      delay_ms: int = 5000, clock: Clock = Clock()) -> DataFrame:
    """As :func:`flag_late_rows`, without ``watermark``; no row is sorted.

    A window closes when the first row arrives whose event time is at least ``delay_ms``
    past its end, and all that arrive after that row are late.  So one
    time for each window's end, found by partial aggregation, judges every row.
    """
    us = F.unix_micros(F.col(arrived_at))
    rows = df.where(F.col(arrived_at).isNotNull()).withColumn("window_end", window_end(event_ms, size_ms))
    closes = F.floor((F.col(event_ms) - F.lit(delay_ms)) / F.lit(size_ms)).cast("bigint") * F.lit(size_ms)
    first = rows.where(F.col(event_ms).isNotNull()).groupBy("window_end", closes.alias("__closes")).agg((-F.min(us)).alias("__sooner"))
    ends = first.select(F.explode(F.array(
        F.struct(F.col("__closes").alias("end"), "__sooner"),
        F.struct(F.col("window_end").alias("end"), F.lit(None).cast("bigint").alias("__sooner")))).alias("e"))
    ends = stored(ends.groupBy((-F.floor(F.col("e.end") / F.lit(size_ms))).cast("bigint").alias("__nth")).agg(
        F.max("e.__sooner").alias("__sooner")), "window-ends")
    # a row that closes a window closes all earlier ones too
    later = exclusive_prefix(ends, [], "__nth", "__sooner", "max", "__by_later")
    closed = stored(ends.join(later, "__nth").select(
        (-F.col("__nth") * F.lit(size_ms)).alias("window_end"), (-F.greatest("__sooner", "__by_later")).alias("__closed_us")), "closed-windows")
    late = (us > F.col("__closed_us")) if clock.latest is None else (
        F.coalesce(us > F.col("__closed_us"), F.lit(False)) | (F.col("window_end") <= F.lit(clock.latest - delay_ms)))
    joined = rows.join(closed, "window_end", "left")
    return joined.select(*df.columns, "window_end", F.coalesce(late, F.lit(False)).alias("late"))


def flag_late_batches(df: DataFrame, interval_us: int, event_ms: str = "timestamp", arrived_at: str = "arrived_at",
                      size_ms: int = 1000, delay_ms: int = 5000, clock: Clock = Clock()) -> tuple[DataFrame, Clock]:
    """As :func:`flag_late_rows`, with one watermark per interval of arrival, and the clock for what follows.

    The watermark is never below 0, and 0 for the first two micro-batches.
    Intervals without readings are no micro-batches.  ``df`` must hold its intervals whole.
    """
    batch = F.floor(F.unix_micros(F.col(arrived_at)) / F.lit(interval_us)).cast("bigint")
    rows = df.withColumn("__batch", batch)
    batches = rows.where(F.col("__batch").isNotNull()).groupBy("__batch").agg(F.max(event_ms).alias("__latest"))
    before = exclusive_prefix(batches, [], "__batch", "__latest", "max", "__before")
    batches = stored(batches.join(before, "__batch"), "arrival-batches")
    but_one = exclusive_prefix(batches, [], "__batch", "__before", "last", "__before_previous")
    first = F.col("__before").isNull()
    watermarks = stored(batches.join(but_one, "__batch").select(
        "__batch", F.when(first, F.lit(clock.latest_but_last)).otherwise(
            F.greatest(F.lit(clock.latest), F.col("__before_previous"))).cast("bigint").alias("__seen")), "watermarks")
    latest, but_last = batches.agg(F.max("__latest"), F.max_by("__before", "__batch")).first()
    greatest = lambda *values: max((v for v in values if v is not None), default=None)
    # without arrivals, the last micro-batch is still the one before
    after = Clock(greatest(clock.latest, latest), greatest(clock.latest, but_last)) if latest is not None else clock
    watermark = F.greatest(F.coalesce(F.col("__seen") - F.lit(delay_ms), F.lit(0)), F.lit(0))
    return _flagged(rows.join(watermarks, "__batch"), watermark, event_ms, size_ms).drop("__batch", "__seen"), after
