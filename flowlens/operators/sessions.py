"""Gap-based sessions per key, balanced for hot keys.

A session starts at a key's first row and at every row whose gap from the
previous row is at least ``gap``; equal times never split.  The rows of a
key are cut into time buckets:

* inside a bucket (one window pass over ``(key, bucket)``), each row's
  predecessor gives the bucket's *internal* session starts, and a running
  maximum gives the latest internal start up to the row;
* per bucket, a summary keeps the first and last time and the latest
  internal start; across buckets (one summary row per bucket, two-level
  prefix) the previous bucket's last time decides whether the bucket's first
  row starts a session, and the latest start of the earlier buckets is
  carried in;
* the summary is joined back on ``(key, bucket)``, which is how the rows are
  already partitioned.

So a key holding a third of the rows is spread over its buckets, and only the
per-bucket summaries are windowed per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowlens.operators.ordered import exclusive_prefix, with_bucket


def assign_sessions(
    df: DataFrame,
    keys: Sequence[str],
    order_value: str,
    gap: int,
    bucket_width: int,
    out: str = "session_start",
) -> DataFrame:
    """Add ``out``: the ``order_value`` of the first row of the row's session.

    ``order_value`` is an integral column (epoch ms or µs); ``gap`` and
    ``bucket_width`` are in the same unit.  Keys must be non-null.
    """
    keys = list(keys)
    t = F.col(order_value)
    rows = with_bucket(df, order_value, bucket_width, "__sb")
    in_bucket = Window.partitionBy(*keys, "__sb").orderBy(order_value)
    rows = rows.withColumn("__lag", F.lag(order_value).over(in_bucket))
    rows = rows.withColumn(
        "__istart", F.when(F.col("__lag").isNotNull() & (t - F.col("__lag") >= F.lit(gap)), t)
    )
    upto = in_bucket.rangeBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumn("__run", F.max("__istart").over(upto))

    summary = rows.groupBy(*keys, "__sb").agg(
        F.min(order_value).alias("__first"), F.max(order_value).alias("__last"),
        F.max("__istart").alias("__imax"),
    )
    prev_last = exclusive_prefix(summary, keys, "__sb", "__last", "max", "__prev_last")
    summary = summary.join(prev_last, [*keys, "__sb"])
    first_starts = F.col("__prev_last").isNull() | (F.col("__first") - F.col("__prev_last") >= F.lit(gap))
    summary = summary.withColumn("__first_start", F.when(first_starts, F.col("__first")))
    summary = summary.withColumn("__bstart", F.greatest("__imax", "__first_start"))
    carried = exclusive_prefix(summary, keys, "__sb", "__bstart", "max", "__carried")
    summary = summary.join(carried, [*keys, "__sb"]).select(*keys, "__sb", "__first_start", "__carried")

    joined = rows.join(summary, [*keys, "__sb"])
    start = F.greatest("__run", "__first_start", "__carried")
    return joined.withColumn(out, start).drop("__sb", "__lag", "__istart", "__run", "__first_start", "__carried")
