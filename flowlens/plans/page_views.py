"""Page-view jobs over the page-view topic: totals, running totals, windows, heavy hitters.

The message value is the app id as plain text, taken exactly as sent
(spaces, newlines and case matter; the empty text is an app id).  Null
values are not page views.  Message order is ``(timestamp, partition, offset)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators.heavy_hitters import heavy_hitters
from flowlens.operators.ranges import running_count
from flowlens.sources.topics import message_text, read_topic_dump

TOPIC = "page_view_log"


def views(spark: SparkSession, folder: str) -> DataFrame:
    """Page views: the topic's messages with ``app_id``; null values left out."""
    df = read_topic_dump(spark, folder, TOPIC).withColumn("app_id", message_text("value"))
    return df.filter(F.col("app_id").isNotNull()).drop("value")


def count_per_app(df: DataFrame) -> DataFrame:
    """Views per app; Spark counts per task before the shuffle (partial aggregation)."""
    return df.groupBy("app_id").agg(F.count(F.lit(1)).alias("pv"))


def page_view_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total page views per app over the whole topic."""
    return count_per_app(views(spark, folder))


PAGE_VIEW_TOTALS_SQL = """
SELECT decode(value) AS app_id, count(*) AS pv FROM page_view_log WHERE value IS NOT NULL GROUP BY 1
"""


def page_view_running_history(spark: SparkSession, folder: str) -> DataFrame:
    """For every view, its app's running total up to and including it.

    A per-app window would put a hot app into one task; here every task counts a
    stretch of time (see :mod:`flowlens.operators.ranges`).
    """
    rows = views(spark, folder).select("partition", "offset", "timestamp", "app_id")
    return running_count(rows, "app_id", ["timestamp", "partition", "offset"], out="pv")


PAGE_VIEW_RUNNING_HISTORY_SQL = """
SELECT partition, "offset", "timestamp", decode(value) AS app_id,
       row_number() OVER (PARTITION BY decode(value) ORDER BY "timestamp", partition, "offset") AS pv
FROM page_view_log WHERE value IS NOT NULL
"""


def page_view_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Views per app in one-hour tumbling windows of producer time."""
    df = views(spark, folder)
    w = F.window("timestamp", "1 hour")
    return (df.groupBy("app_id", w.alias("w")).agg(F.count(F.lit(1)).alias("pv"))
              .select("app_id", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "pv"))


PAGE_VIEW_HOURLY_COUNTS_SQL = """
SELECT decode(value) AS app_id, time_bucket(INTERVAL 1 HOUR, "timestamp") AS window_start,
       time_bucket(INTERVAL 1 HOUR, "timestamp") + INTERVAL 1 HOUR AS window_end, count(*) AS pv
FROM page_view_log WHERE value IS NOT NULL GROUP BY 1, 2
"""


def page_view_heavy_hitters_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Apps holding at least 1% of all views, estimated from per-task summaries."""
    hh = heavy_hitters(views(spark, folder), "app_id", share=0.01)
    return hh.select("app_id", F.col("estimate").alias("pv_estimate"))
