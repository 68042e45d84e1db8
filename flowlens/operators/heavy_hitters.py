"""Frequent items from a small summary that tasks build on their own and merge."""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, column: str, share: float = 0.01, tracked: int = 10_000,
                  report_fraction: float = 0.95) -> DataFrame:
    """Items holding at least ``share`` of the non-null rows, with estimated counts.

    Spark's frequent-items sketch keeps ``tracked`` counters per task and is off
    by at most ``3.5 / tracked`` of all rows.  Items whose estimate reaches
    ``report_fraction * share`` of them are reported, so with the defaults every
    item at or above 1% is reported and no item below 0.9% is.
    """
    most = ceil(1 / (share * report_fraction)) + 1  # no more items can hold such a share
    rows = df.select(F.col(column).alias("__item")).where(F.col("__item").isNotNull())
    found = rows.agg(F.expr(f"approx_top_k(__item, {most}, {tracked})").alias("__top"), F.count(F.lit(1)).alias("__n"))
    items = found.select("__n", F.inline("__top").alias("item", "count"))
    return items.where(F.col("count") >= F.lit(report_fraction * share) * F.col("__n")).select(
        F.col("item").alias(column), F.col("count").cast("bigint").alias("estimate"))
