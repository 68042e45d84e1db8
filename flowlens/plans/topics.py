"""Checks over whole message topics, whatever their messages hold."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.operators.ordered import previous_in_order, with_bucket
from flowlens.sources.tables import read_table

TOPICS = ("visit_log", "page_view_log", "metric_log", "student_log", "mobile_visit_log", "fleet_metric_log")
OFFSETS_PER_BUCKET = 1 << 16


def topic_audit(spark: SparkSession, folder: str, topics: tuple[str, ...] = TOPICS) -> DataFrame:
    """Per topic and partition: lost offsets, empty messages and steps back in time, to check before a replay.

    A message steps back when its timestamp is earlier than that of the
    message before it by offset.  A partition is cut into ranges of offsets,
    so one that holds most of a topic is still spread over many tasks.
    """
    messages = reduce(
        DataFrame.unionByName,
        [
            read_table(spark, folder, name).select(
                F.lit(name).alias("topic"), "partition", "offset", "timestamp",
                (F.coalesce(F.octet_length("value"), F.lit(0)) == 0).alias("is_empty"),
            )
            for name in topics
        ],
    )
    placed = with_bucket(messages, "offset", OFFSETS_PER_BUCKET)
    rows = previous_in_order(placed, ["topic", "partition"], ["offset", "timestamp"], ["offset", "timestamp"], out="before")
    span = F.max("offset") - F.min("offset")
    return rows.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset"),
        (span - F.count_if(F.col("before.offset") < F.col("offset"))).alias("missing"),
        F.count_if("is_empty").alias("empty"),
        F.min("timestamp").alias("first_timestamp"),
        F.max("timestamp").alias("last_timestamp"),
        F.count_if(F.col("timestamp") < F.col("before.timestamp")).alias("steps_back"),
    )


TOPIC_AUDIT_SQL = """
WITH m AS (
  SELECT 'visit_log' AS topic, partition, "offset", "timestamp", value FROM visit_log
  UNION ALL SELECT 'page_view_log', partition, "offset", "timestamp", value FROM page_view_log
  UNION ALL SELECT 'metric_log', partition, "offset", "timestamp", value FROM metric_log
  UNION ALL SELECT 'student_log', partition, "offset", "timestamp", value FROM student_log
  UNION ALL SELECT 'mobile_visit_log', partition, "offset", "timestamp", value FROM mobile_visit_log
  UNION ALL SELECT 'fleet_metric_log', partition, "offset", "timestamp", value FROM fleet_metric_log),
p AS (SELECT *, lag("timestamp") OVER (PARTITION BY topic, partition ORDER BY "offset") AS before FROM m)
SELECT topic, partition, count(*) AS messages, min("offset") AS first_offset, max("offset") AS last_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing,
       count(*) FILTER (WHERE value IS NULL OR octet_length(value) = 0) AS empty,
       min("timestamp") AS first_timestamp, max("timestamp") AS last_timestamp,
       count(*) FILTER (WHERE "timestamp" < before) AS steps_back
FROM p GROUP BY 1, 2
"""
