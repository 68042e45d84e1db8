"""Event-time window aggregates over epoch-millisecond columns (batch form).

Windows are epoch-aligned and half-open, ``[start, start + size)``.  The batch
forms use integer arithmetic for window bounds, so they stay in generated
code, and aggregate with Spark's partial (map-side) aggregation, so a hot
sensor never reaches one task as raw rows.  Empty windows give no row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowlens.functions.timecols import window_end, window_start

SPAN_WINDOWS = 360  # length of the spans in which sliding windows are built, in windows


def tumbling_mean(
    df: DataFrame,
    key: str,
    epoch_ms: str,
    value: str | Column,
    size_ms: int = 1000,
    end_name: str = "timestamp",
    mean_name: str = "temperature",
    count_name: str | None = "readings",
) -> DataFrame:
    """Per key and tumbling window: mean of non-null ``value`` and row count.

    The window is reported by its end in epoch milliseconds.
    """
    v = F.col(value) if isinstance(value, str) else value
    aggs = [F.avg(v).alias(mean_name)]
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    return (df.groupBy(F.col(key).alias(key), window_end(epoch_ms, size_ms).alias(end_name))
              .agg(*aggs))


def tumbling_stats(df: DataFrame, key: str, epoch_ms: str, value: str | Column, size_ms: int) -> DataFrame:
    """Per key and window: start/end timestamps, row count, min, max and mean."""
    v = F.col(value) if isinstance(value, str) else value
    start = window_start(epoch_ms, size_ms)
    grouped = df.groupBy(F.col(key).alias(key), start.alias("__start")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.min(v).alias("min_c"),
        F.max(v).alias("max_c"),
        F.avg(v).alias("mean_c"),
    )
    return grouped.select(
        key,
        F.timestamp_millis("__start").alias("window_start"),
        F.timestamp_millis(F.col("__start") + F.lit(size_ms)).alias("window_end"),
        "readings", "min_c", "max_c", "mean_c",
    )


def sliding_mean(
    df: DataFrame,
    key: str,
    epoch_ms: str,
    value: str | Column,
    size_ms: int = 10_000,
    slide_ms: int = 1000,
) -> DataFrame:
    """Per key, mean and row count over windows of ``size_ms`` sliding by ``slide_ms``.

    Rows are first summed per key and slide-sized step (partial aggregation).
    The steps are then put in order within spans of time, where each gives the windows
    of which it is the last step.  So the windows, up to ``size/slide`` times as many as
    the steps, are neither shuffled nor grouped.  A step that has windows in two spans is in both.
    """
    if size_ms % slide_ms:
        raise ValueError("window size must be a multiple of the slide")
    v = F.col(value) if isinstance(value, str) else value
    steps = df.groupBy(F.col(key).alias(key), window_start(epoch_ms, slide_ms).alias("__step")).agg(
        F.sum(v).alias("__sum"),
        F.count(v).alias("__n"),
        F.count(F.lit(1)).alias("__rows"),
    )
    span_ms = SPAN_WINDOWS * size_ms
    spans = F.sequence(*(F.floor((F.col("__step") + F.lit(ms)) / F.lit(span_ms)).cast("bigint") for ms in (slide_ms, size_ms)))
    in_span = Window.partitionBy(key, "__span").orderBy("__step")
    recent = F.collect_list(F.struct("__step", "__sum", "__n", "__rows")).over(in_span.rangeBetween(slide_ms - size_ms, 0))
    ordered = steps.withColumn("__span", F.explode(spans)).select(
        key, "__step", "__span", F.lead("__step").over(in_span).alias("__next"), recent.alias("__recent"))
    end = F.col("window_end")
    windows = ordered.withColumn("__after", F.explode(F.sequence(F.lit(slide_ms), F.lit(size_ms), F.lit(slide_ms)))).select(
        key, (F.col("__step") + F.col("__after")).alias("window_end"), "__span", "__next", "__recent",
    ).where((F.floor(end / F.lit(span_ms)) == F.col("__span")) & (F.col("__next").isNull() | (end <= F.col("__next"))))

    def add(so_far: Column, step: Column) -> Column:
        return F.when(step["__step"] >= end - F.lit(size_ms), F.struct(
            (so_far["total"] + F.coalesce(step["__sum"], F.lit(0.0))).alias("total"),
            (so_far["n"] + step["__n"]).alias("n"), (so_far["readings"] + step["__rows"]).alias("readings"),
        )).otherwise(so_far)

    nothing = F.struct(F.lit(0.0).alias("total"), F.lit(0).cast("bigint").alias("n"), F.lit(0).cast("bigint").alias("readings"))
    summed = windows.select(key, "window_end", F.aggregate("__recent", nothing, add).alias("__w"))
    return summed.select(
        key, "window_end", F.when(F.col("__w.n") > 0, F.col("__w.total") / F.col("__w.n")).alias("temperature"), "__w.readings")
