"""Line-feed jobs: word counts per arrival hour, and lines to parallel custom writers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowlens.functions.text import explode_tokens
from flowlens.sources.tables import read_table

TABLE = "text_feed"


def hourly_word_counts(lines: DataFrame) -> DataFrame:
    """Word occurrences per one-hour window of ``received_at`` (batch or stream)."""
    words = lines.select("received_at", explode_tokens("value").alias("token"))
    counted = words.groupBy(F.window("received_at", "1 hour").alias("w"), "token").agg(
        F.count(F.lit(1)).alias("count")
    )
    return counted.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                          "token", "count")


def text_feed_hourly_word_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Word counts per arrival hour over the whole feed."""
    return hourly_word_counts(read_table(spark, folder, TABLE))


TEXT_FEED_HOURLY_WORD_COUNTS_SQL = """
WITH t AS (SELECT time_bucket(INTERVAL 1 HOUR, received_at) AS ws,
                  unnest(regexp_split_to_array(lower(replace(value, 'İ', 'i̇')), '[^a-zA-Z0-9_]+')) AS token FROM text_feed)
SELECT ws AS window_start, ws + INTERVAL 1 HOUR AS window_end, token, count(*) AS count
FROM t WHERE length(token) > 0 GROUP BY 1, 2, 3
"""


def tagged_lines(lines: DataFrame, tag: str) -> DataFrame:
    """``value + ' ' + tag`` for every line, the value kept exactly."""
    return lines.select(F.concat(F.col("value"), F.lit(" "), F.lit(tag)).alias("line"))
