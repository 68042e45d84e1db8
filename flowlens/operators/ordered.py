"""Order-dependent operators that stay balanced when one key is huge.

"The previous row of this key", "the running count of this key" and "the
largest value seen before this row" are usually written as window functions
partitioned by the key.  That sends every row of a key to one task, so a key
holding a third of the data becomes one enormous task.

These helpers split each key's ordered rows into time buckets:

* inside a bucket, an ordinary window partitioned by ``(key, bucket)``
  handles the rows (a bucket is a short span of time, so it stays small);
* across buckets, a tiny per-``(key, bucket)`` summary (one row per bucket,
  built with partial aggregation before the shuffle) carries the value in
  from earlier buckets.  That prefix is itself two-level (blocks of
  buckets), so no window over the summary holds more than ``BLOCK`` rows or
  one row per block of the time span, whatever the data volume or span;
* the summary is joined back on ``(key, bucket)``.  The big side is already
  hash-partitioned on exactly those columns by the in-bucket window, so the
  join adds no second shuffle of the data.

The caller adds the bucket column once (:func:`with_bucket`) so that several
helpers in a row reuse the same partitioning.  Keys and buckets should be
non-null (filter or fill them first); ``null_safe=True`` also matches null
keys but costs a second shuffle of the rows.  Each helper costs one shuffle
of the rows by ``(key, bucket)`` (shared by consecutive helpers) and one
column-pruned pass over its input for the per-bucket summary, which is
reduced by partial aggregation before its own small shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_bucket(df: DataFrame, order_value: str | Column, width: int, name: str = "_bucket") -> DataFrame:
    """Add ``name = floor(order_value / width)`` (a long)."""
    v = F.col(order_value) if isinstance(order_value, str) else order_value
    return df.withColumn(name, F.floor(v / F.lit(width)).cast("bigint"))


BLOCK = 4096  # buckets per block in the two-level prefix over bucket summaries


def _by_key(keys: Sequence[str], *cols: str) -> Window:
    """A window per key (or over everything) and ``cols``."""
    parts = [*keys, *cols]
    return Window.partitionBy(*parts)


def exclusive_prefix(summary: DataFrame, keys: Sequence[str], bucket: str, value: str, kind: str,
                      out: str, null_safe: bool = False) -> DataFrame:
    """For each (key, bucket) row, combine ``value`` over the key's earlier buckets.

    ``kind`` is ``sum``, ``max`` or ``last`` (the value of the nearest earlier
    bucket).  Two levels keep every window small: buckets are grouped into
    blocks of ``BLOCK``; a window inside each block covers the block's
    earlier buckets, and a window over the per-block totals (one row per
    block) covers the earlier blocks.  A window partition therefore never
    holds more than ``BLOCK`` rows, or one row per block of the time span.
    """
    keys = list(keys)
    s = summary.withColumn("__block", F.floor(F.col(bucket) / F.lit(BLOCK)))
    inner = _by_key(keys, "__block").orderBy(bucket)
    outer_order = Window.orderBy("__block") if not keys else Window.partitionBy(*keys).orderBy("__block")
    earlier_inner = inner.rowsBetween(Window.unboundedPreceding, -1)
    earlier_outer = outer_order.rowsBetween(Window.unboundedPreceding, -1)
    if kind == "sum":
        s = s.withColumn("__in", F.sum(value).over(earlier_inner))
        blocks = s.groupBy(*keys, "__block").agg(F.sum(value).alias("__tot"))
        blocks = blocks.select(*keys, "__block", F.sum("__tot").over(earlier_outer).alias("__out"))
    elif kind == "max":
        s = s.withColumn("__in", F.max(value).over(earlier_inner))
        blocks = s.groupBy(*keys, "__block").agg(F.max(value).alias("__tot"))
        blocks = blocks.select(*keys, "__block", F.max("__tot").over(earlier_outer).alias("__out"))
    elif kind == "last":
        s = s.withColumn("__in", F.lag(value).over(inner))
        blocks = s.groupBy(*keys, "__block").agg(F.max_by(value, bucket).alias("__tot"))
        blocks = blocks.select(*keys, "__block", F.lag("__tot").over(outer_order).alias("__out"))
    else:
        raise ValueError(kind)
    joined = _join_on(s, blocks, [*keys, "__block"], "left", null_safe)
    if kind == "sum":
        combined = F.coalesce("__in", F.lit(0)) + F.coalesce("__out", F.lit(0))
    elif kind == "max":
        combined = F.greatest("__in", "__out")
    else:
        combined = F.coalesce("__in", "__out")
    return joined.select(*keys, bucket, combined.alias(out))


def _join_on(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str,
             null_safe: bool = False) -> DataFrame:
    """Equi-join on ``cols``.

    A plain equi-join keeps the ``(key, bucket)`` hash partitioning the
    in-bucket window already produced, so the big side is not shuffled
    again.  ``null_safe`` matches null keys too, at the price of that extra
    shuffle (the join keys become ``coalesce``/``isnull`` expressions).
    """
    if not null_safe:
        return left.join(right, on=list(cols), how=how)
    renamed = right
    for c in cols:
        renamed = renamed.withColumnRenamed(c, f"__r_{c}")
    cond = [left[c].eqNullSafe(renamed[f"__r_{c}"]) for c in cols]
    joined = left.join(renamed, on=cond, how=how)
    return joined.drop(*[f"__r_{c}" for c in cols])


def previous_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    carry: Sequence[str],
    bucket: str = "_bucket",
    out: str = "_prev",
    null_safe: bool = False,
) -> DataFrame:
    """Add ``out``: a struct of ``carry`` from the previous row of the same key.

    Rows are ordered by ``order_cols`` (make them unique for a deterministic
    answer).  The first row of a key gets null.
    """
    keys = list(keys)
    order = [F.col(c) for c in order_cols]
    payload = F.struct(*[F.col(c) for c in carry])
    in_bucket = Window.partitionBy(*keys, bucket).orderBy(*order)
    rows = df.withColumn("__prev_in", F.lag(payload).over(in_bucket))

    last = df.groupBy(*keys, bucket).agg(
        F.max_by(payload, F.struct(*order)).alias("__last")
    )
    carried = exclusive_prefix(last, keys, bucket, "__last", "last", "__prev_bucket", null_safe)

    joined = _join_on(rows, carried, [*keys, bucket], "left", null_safe)
    return joined.withColumn(out, F.coalesce("__prev_in", "__prev_bucket")).drop(
        "__prev_in", "__prev_bucket"
    )


def running_count(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    bucket: str = "_bucket",
    out: str = "_running",
    null_safe: bool = False,
) -> DataFrame:
    """Add ``out``: 1, 2, ... per key in ``order_cols`` order (ties by order)."""
    keys = list(keys)
    in_bucket = Window.partitionBy(*keys, bucket).orderBy(*[F.col(c) for c in order_cols])
    rows = df.withColumn("__rn", F.row_number().over(in_bucket))

    counts = df.groupBy(*keys, bucket).agg(F.count(F.lit(1)).alias("__n"))
    before = exclusive_prefix(counts, keys, bucket, "__n", "sum", "__before", null_safe)
    joined = _join_on(rows, before, [*keys, bucket], "left", null_safe)
    return joined.withColumn(out, (F.col("__before") + F.col("__rn")).cast("bigint")).drop(
        "__rn", "__before"
    )


def running_max(
    df: DataFrame,
    keys: Sequence[str],
    order_value: str,
    value: str,
    bucket: str = "_bucket",
    strict: bool = True,
    out: str = "_running_max",
    null_safe: bool = False,
) -> DataFrame:
    """Add ``out``: the largest ``value`` among the key's rows ordered up to this one.

    With ``strict`` only rows whose ``order_value`` is strictly smaller count;
    otherwise rows with an equal ``order_value`` count too (ties always see
    each other).  Null when nothing qualifies.  ``order_value`` must be an
    integral column.
    """
    keys = list(keys)
    upper = -1 if strict else Window.currentRow
    frame = (Window.partitionBy(*keys, bucket).orderBy(F.col(order_value))
             .rangeBetween(Window.unboundedPreceding, upper))
    rows = df.withColumn("__max_in", F.max(value).over(frame))

    maxima = df.groupBy(*keys, bucket).agg(F.max(value).alias("__bmax"))
    before = exclusive_prefix(maxima, keys, bucket, "__bmax", "max", "__max_before", null_safe)
    joined = _join_on(rows, before, [*keys, bucket], "left", null_safe)
    return joined.withColumn(out, F.greatest("__max_in", "__max_before")).drop(
        "__max_in", "__max_before"
    )
